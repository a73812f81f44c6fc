"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from huddle.operators import analytics, approx, players, teams
from huddle.sources.feeds import read_feed

from helpers import spark_rows


def test_distinct_players_within_five_percent(spark, mid_dir):
    plays = read_feed(spark, mid_dir, "plays")
    got = {(r.season, r.role): r.approx_players
           for r in approx.approx_distinct_players(plays).collect()}
    reg = plays.where(F.col("season_type") == "REG")
    for role, col in [("passer", "passer_player_id"), ("receiver", "receiver_player_id"),
                      ("rusher", "rusher_player_id")]:
        for r in reg.groupBy("season").agg(F.count_distinct(col).alias("n")).collect():
            if r.n:
                assert abs(got[(r.season, role)] - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    plays = read_feed(spark, mid_dir, "plays")
    kpis = players.player_game_kpis(plays, read_feed(spark, mid_dir, "rosters"),
                                    teams.team_game_stats(plays))
    totals = analytics.weekly_points(kpis).toPandas()
    for r in approx.approx_points_quantiles(kpis).collect():
        grp = totals[(totals.season == r.season)
                     & (totals.position.isna() if r.position is None
                        else totals.position == r.position)]
        values = sorted(grp.points)
        n = len(values)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_and_near_fraction(spark, mid_dir):
    plays = read_feed(spark, mid_dir, "plays")
    scan = spark.read.parquet(f"{mid_dir}/plays.parquet")
    a = approx.sample_rows(scan, 0.05, 3)
    once = spark_rows(a)
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    try:
        spark.conf.set(size, "300k")  # more splits of the same file
        again = approx.sample_rows(spark.read.parquet(f"{mid_dir}/plays.parquet"), 0.05, 3)
        assert again.rdd.getNumPartitions() > a.rdd.getNumPartitions() and spark_rows(again) == once
    finally:
        spark.conf.set(size, usual)
    n = plays.groupBy("season").count().collect()
    k = {r.season: r["count"] for r in a.groupBy("season").count().collect()}
    for r in n:
        expected = 0.05 * r["count"]
        assert abs(k.get(r.season, 0) - expected) <= 4 * expected ** 0.5 + 1
