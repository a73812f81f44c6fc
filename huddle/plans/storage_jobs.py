"""Jobs that write to the lake or store tables, returning what they stored.

Each takes ``(spark, data_dir)``; the lake or table location is a parameter
and, when omitted, a new folder under the session's shared work folder
(``spark.checkpoint.dir``) is used for the run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import analytics, deliveries, players, quality, staging, teams
from huddle.session import fresh_path, shared_dir
from huddle.sources import lake as lk
from huddle.sources.feeds import Feeds, read_feed

STAGED_DAY_OUTPUT = staging.STAGED_PLAY_OUTPUT + ["game_day"]


def _latest_season(df: DataFrame) -> int:
    row = df.agg(F.max("season").alias("s")).first()
    return int(row["s"]) if row and row["s"] is not None else 0


def _ingest(spark: SparkSession, data_dir: str, dataset: str, season: int | None,
            lake: str | None) -> DataFrame:
    raw = read_feed(spark, data_dir, dataset)
    season = _latest_season(raw) if season is None else season
    lake = lake or fresh_path(spark, "lake")
    lk.ingest_season(raw, lake, dataset, season)
    return lk.read_lake(spark, lake, dataset, [season])


def ingest_plays_season(spark: SparkSession, data_dir: str, season: int | None = None,
                        lake: str | None = None) -> DataFrame:
    """Load one season of plays (default: the latest) and read it back."""
    return quality.play_output(_ingest(spark, data_dir, "plays", season, lake))


def ingest_rosters_season(spark: SparkSession, data_dir: str, season: int | None = None,
                          lake: str | None = None) -> DataFrame:
    """Load one season of rosters (default: the latest) and read it back."""
    return _ingest(spark, data_dir, "rosters", season, lake)


def ingest_injuries_season(spark: SparkSession, data_dir: str, season: int | None = None,
                           lake: str | None = None) -> DataFrame:
    """Load one season of injury reports (default: the latest; none before 2009) and read it back."""
    return _ingest(spark, data_dir, "injuries", season, lake)


def ingest_schedules_season(spark: SparkSession, data_dir: str, season: int | None = None,
                            lake: str | None = None) -> DataFrame:
    """Load one season of schedules (default: the latest) and read it back."""
    return _ingest(spark, data_dir, "schedules", season, lake)


def backfill_seasons(spark: SparkSession, data_dir: str, datasets: list[str] | None = None,
                     lake: str | None = None) -> DataFrame:
    """Load every missing season of each dataset; rows loaded per (dataset, season)."""
    lake = lake or fresh_path(spark, "lake")
    loaded = [lk.backfill_seasons(spark, read_feed(spark, data_dir, d), lake, d)
              for d in (datasets or lk.DATASETS)]
    out = loaded[0]
    for more in loaded[1:]:
        out = out.unionByName(more)
    return out


def register_lake_tables(spark: SparkSession, data_dir: str, lake: str | None = None
                         ) -> DataFrame:
    """Backfill a lake (when none is given) and expose its datasets as named tables."""
    if lake is None:
        lake = fresh_path(spark, "lake")
        for d in lk.DATASETS:
            lk.backfill_seasons(spark, read_feed(spark, data_dir, d), lake, d).collect()
    return lk.register_lake_tables(spark, lake)


def partition_plays_by_day(spark: SparkSession, data_dir: str, path: str | None = None
                           ) -> DataFrame:
    """Store staged plays partitioned by game day and read the table back."""
    path = path or fresh_path(spark, "plays_by_day")
    lk.partition_plays_by_day(staging.stage_plays(Feeds(spark, data_dir).plays()), path)
    back = spark.read.parquet(path)
    return back.select([F.col(f"`{c}`") for c in STAGED_DAY_OUTPUT])


def merge_play_revisions(spark: SparkSession, data_dir: str, lake: str | None = None
                         ) -> DataFrame:
    """Write plays with the corrections applied, by season, and read the merged table back.

    In a lake that was merged before, the corrections go into the stored plays, and only the seasons
    they name are written anew.
    """
    feeds = Feeds(spark, data_dir)
    lake, revisions = lake or fresh_path(spark, "merged_plays"), feeds.play_revisions()
    if not lk.has_load(spark, lake, "plays"):
        lk.write_load(quality.merge_play_revisions(feeds.plays(), revisions), lake, "plays", replaces=lk.ALL, in_place=True)
    elif seasons := [r["season"] for r in revisions.select("season").distinct().collect()]:
        merged = quality.apply_revisions(lk.read_lake(spark, lake, "plays", seasons), revisions)
        lk.write_load(merged, lake, "plays", replaces=seasons, in_place=True)
    return quality.play_output(lk.read_lake(spark, lake, "plays"))


def validate_plays(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write clean plays and quarantined plays (with reasons); report the failures."""
    path = path or fresh_path(spark, "validated_plays")
    clean, failed = quality.split_valid_plays(Feeds(spark, data_dir).plays())
    lk.store_table(clean, f"{path}/clean")
    lk.store_table(failed, f"{path}/quarantine")
    return quality.failure_report(spark.read.parquet(f"{path}/quarantine"))


def facts_from_plays(plays: DataFrame, rosters: DataFrame) -> DataFrame:
    return players.player_game_kpis(plays, rosters, teams.team_game_stats(plays))


FACTS = "player_game_kpis"


def store_facts(facts: DataFrame, lake: str) -> None:
    """Store the player fact table by season in place of the one that ``lake`` holds."""
    lk.write_load(facts, lake, FACTS, replaces=lk.ALL)


def read_player_facts(spark: SparkSession, lake: str) -> DataFrame:
    return lk.read_lake(spark, lake, FACTS)


def shared_lake(feeds: Feeds, sources: list[str], label: str) -> str:
    """The lake for tables derived from the files that the feeds ``sources`` have now."""
    return f"{shared_dir(feeds.spark)}/{label}-{lk.files_version(feeds.spark, *map(feeds.path, sources))}"


def built_once(spark: SparkSession, lake: str, dataset: str, build: Callable[[], DataFrame],
               in_place: bool = False) -> DataFrame:
    """The dataset as ``lake`` holds it, built in full if it holds none.

    Jobs that start together may each build it; all of them then read one of these tables.
    """
    if not lk.has_load(spark, lake, dataset):
        lk.write_load(build(), lake, dataset, replaces=lk.ALL, in_place=in_place)
    return lk.read_lake(spark, lake, dataset)


def shared_table(spark: SparkSession, data_dir: str, dataset: str, sources: list[str],
                 build: Callable[[Feeds], DataFrame], label: str, in_place: bool = False) -> DataFrame:
    """A table derived from a folder of feeds, stored by season for all jobs that need it.

    It is built anew whenever a file of the feeds ``sources`` has changed.
    """
    feeds = Feeds(spark, data_dir)
    return built_once(spark, shared_lake(feeds, sources, label), dataset, lambda: build(feeds), in_place)


FACT_SOURCES, FACT_LAKE = ["plays", "rosters"], "player-facts"


def player_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored player fact table of a folder of feeds, which all reports over them read."""
    return shared_table(spark, data_dir, FACTS, FACT_SOURCES,
                        lambda feeds: facts_from_plays(feeds.plays(), feeds.rosters()), FACT_LAKE)


def unique_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored latest version of each play."""
    return shared_table(spark, data_dir, "plays", ["plays"],
                        lambda feeds: quality.dedupe_plays(feeds.plays()), "unique-plays", in_place=True)


def unique_play_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored latest version of each play's credits."""
    return shared_table(spark, data_dir, "play_credits", ["play_credits"],
                        lambda feeds: quality.dedupe_plays(feeds.play_credits()), "unique-credits", in_place=True)


def refresh_season(spark: SparkSession, lake: str, rosters: DataFrame, season: int,
                   snapshot: DataFrame) -> None:
    """Replace season ``season`` of the lake's plays and rebuild only that season's facts.

    Fact rows never combine different games, so rebuilding one season from its
    own plays (a partition-pruned read) equals a full rebuild restricted to
    that season. An empty snapshot empties both the plays and the facts of the
    season; rerunning with the same snapshot changes nothing.
    """
    lk.write_season(lk.prepare(snapshot, "plays"), lake, "plays", season)
    facts = facts_from_plays(lk.read_lake(spark, lake, "plays", [season]), rosters)
    lk.write_season(facts, lake, FACTS, season)


def refresh_season_job(spark: SparkSession, data_dir: str, season: int | None = None,
                       lake: str | None = None) -> DataFrame:
    """Load all plays, store the facts, then refresh one season (default: the latest) with a
    corrected snapshot: that season's plays with the corrections feed applied. Returns the stored
    facts after the refresh."""
    feeds = Feeds(spark, data_dir)
    lake = lake or fresh_path(spark, "refresh")
    plays, rosters = feeds.plays(), feeds.rosters()
    lk.backfill_seasons(spark, plays, lake, "plays").collect()
    store_facts(facts_from_plays(lk.read_lake(spark, lake, "plays"), rosters), lake)
    season = _latest_season(plays) if season is None else season
    corrected = quality.merge_play_revisions(plays.where(F.col("season") == season),
                                             feeds.play_revisions()
                                             .where(F.col("season") == season))
    refresh_season(spark, lake, rosters, season, corrected)
    return read_player_facts(spark, lake)


def apply_stat_corrections(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Store the player facts with the corrections applied; whose weekly fantasy points changed.

    Fact rows never combine different games, so only games with corrections are computed anew. The
    corrections always go into the plays as delivered, so applying them again changes nothing.
    """
    feeds = Feeds(spark, data_dir)
    lake = lake or fresh_path(spark, "corrected")
    plays, revisions, rosters = unique_plays(spark, data_dir), feeds.play_revisions(), feeds.rosters()
    before = shared_table(spark, data_dir, FACTS, ["plays", "rosters"], lambda _: facts_from_plays(plays, rosters),
                          "unique-play-facts")
    games = revisions.select("game_id").distinct()
    corrected = quality.merge_play_revisions(plays.join(games, "game_id", "left_semi"), revisions)
    store_facts(before.join(games, "game_id", "left_anti").unionByName(facts_from_plays(corrected, rosters)), lake)
    return analytics.changed_week_points(before, read_player_facts(spark, lake))


def rebuild_warehouse(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Build the lake, the staged and team views and the player facts: rows per table and season.

    A run that was stopped and is started again on its lake loads what is missing.
    """
    feeds = Feeds(spark, data_dir)
    lake = lake or fresh_path(spark, "warehouse")
    for dataset in lk.DATASETS:
        lk.backfill_seasons(spark, read_feed(spark, data_dir, dataset), lake, dataset)
    tables = {d: lk.read_lake(spark, lake, d) for d in lk.DATASETS}
    for name, stage in (("plays", staging.stage_plays), ("rosters", staging.stage_rosters),
                        ("injuries", staging.stage_injuries)):
        staging.publish_view(stage(tables[name]), f"stg_{name}")
    tables["team_game_stats"] = staging.publish_view(teams.team_game_stats(tables["plays"]),
                                                     "team_game_stats")
    store_facts(facts_from_plays(tables["plays"], tables["rosters"]), lake)
    tables[FACTS] = read_player_facts(spark, lake)
    counts = [t.groupBy("season").agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("table_name"), "season", "rows") for name, t in tables.items()]
    return reduce(DataFrame.unionAll, counts)


#: What a stored report is made with, from the player facts, and the column that adds up to their points.
DASHBOARD = {
    "points_by_week_position": (analytics.points_by_week_position, "points"),
    "points_distribution": (analytics.points_distribution, None),
    "week_over_week_points": (analytics.week_over_week_points, "points"),
    "points_vs_target_share": (analytics.points_vs_target_share, "total_points"),
}


def refresh_dashboard(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Publish the player facts and all dashboard reports as named tables: rows and points per table and season.

    The facts are stored once. Then all reports are made from them at the same time, so they agree. They
    lie in a folder of their own for each state of the feeds: a rerun on the same feeds finds them there,
    and after a change the names move to the new tables only when all of these are complete.
    """
    feeds = Feeds(spark, data_dir)
    lake = shared_lake(feeds, FACT_SOURCES, FACT_LAKE)
    facts = built_once(spark, lake, FACTS, lambda: facts_from_plays(feeds.plays(), feeds.rosters()))

    def publish(name: str) -> None:
        built_once(spark, lake, name, lambda: DASHBOARD[name][0](facts))

    with ThreadPoolExecutor(len(DASHBOARD)) as together:
        list(together.map(publish, DASHBOARD))
    lk.register_lake_tables(spark, lake, prefix, [FACTS, *DASHBOARD])

    def told(name: str, points: str | None) -> DataFrame:
        table = spark.table(f"{prefix}{name}")
        counted = F.lit(None) if points is None else F.col(points)
        if "season_total" in table.columns:
            counted = F.when(~F.col("season_total"), counted)
        return table.groupBy("season").agg(F.count("*").alias("rows"), F.sum(counted.cast("double")).alias("points")).select(
            F.lit(name).alias("table_name"), "season", "rows", "points")

    columns = {FACTS: "fantasy_points_ppr", **{name: points for name, (_, points) in DASHBOARD.items()}}
    return reduce(DataFrame.unionAll, [told(*item) for item in columns.items()])


def load_daily_deliveries(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Bring the days' deliveries that ``lake`` lacks into its plays; the log of what each delivery changed."""
    return deliveries.load_deliveries(Feeds(spark, data_dir).plays(), lake or fresh_path(spark, "deliveries"))
