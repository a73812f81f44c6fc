"""huddle: play-by-play football analytics on Spark.

Loads plays, rosters, schedules and injury reports into a season-partitioned
Parquet lake with fixed column types, derives per-game team and player
statistics (including PPR fantasy points), and answers season, week, position
and player questions over them. Every transform is a plain
``DataFrame -> DataFrame`` function on Spark's public API, so the work stays in
Catalyst and whole-stage code generation and scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
