"""Lake round trips: season replacement, reruns, backfill restarts and refresh."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from huddle.plans import jobs, storage_jobs
from huddle.sources import lake as lk
from huddle.sources.feeds import files_by_type, read_feed

from helpers import spark_rows


def test_ingest_replaces_only_its_season(spark, mid_dir, scratch):
    plays = read_feed(spark, mid_dir, "plays")
    season = plays.agg(F.max("season")).first()[0]
    other = plays.withColumn("season", F.lit(season - 1))
    lk.ingest_season(other, scratch, "plays", season - 1)
    lk.ingest_season(plays, scratch, "plays", season)
    first = spark_rows(lk.read_lake(spark, scratch, "plays").where(F.col("season") == season))
    lk.ingest_season(plays, scratch, "plays", season)
    again = spark_rows(lk.read_lake(spark, scratch, "plays").where(F.col("season") == season))
    assert first == again
    fewer = plays.where(F.col("week") <= 2)
    lk.ingest_season(fewer, scratch, "plays", season)
    now = lk.read_lake(spark, scratch, "plays")
    assert now.where(F.col("season") == season).count() == fewer.count()
    assert now.where(F.col("season") == season - 1).count() == plays.count()


def test_ingest_before_first_season_writes_nothing(spark, mid_dir, scratch):
    injuries = read_feed(spark, mid_dir, "injuries").withColumn("season", F.lit(2008))
    assert lk.ingest_season(injuries, scratch, "injuries", 2008) is False
    assert lk.lake_seasons(spark, scratch, "injuries") == []


def test_ingest_clears_nan(spark, mid_dir, scratch):
    out = storage_jobs.ingest_plays_season(spark, mid_dir, lake=scratch)
    assert out.where(F.isnan("epa") | F.isnan("cpoe")).count() == 0


def test_backfill_skips_loaded_seasons_and_restarts(spark, small_dir, scratch):
    plays = read_feed(spark, small_dir, "plays")
    season = plays.agg(F.max("season")).first()[0]
    shifted = plays.unionByName(plays.withColumn("season", F.lit(season - 1)))
    lk.ingest_season(shifted, scratch, "plays", season)
    loaded = lk.backfill_seasons(spark, shifted, scratch, "plays").collect()
    assert [(r.season, r.rows) for r in loaded] == [(season - 1, plays.count())]
    assert lk.backfill_seasons(spark, shifted, scratch, "plays").count() == 0
    assert lk.lake_seasons(spark, scratch, "plays") == [season - 1, season]


def test_register_picks_up_new_seasons(spark, small_dir, scratch):
    plays = read_feed(spark, small_dir, "plays")
    season = plays.agg(F.max("season")).first()[0]
    lk.ingest_season(plays, scratch, "plays", season)
    first = {(r.dataset, r.season): r.rows
             for r in lk.register_lake_tables(spark, scratch, prefix="t_").collect()}
    assert first == {("plays", season): plays.count()}
    lk.write_season(plays.withColumn("season", F.lit(season - 1)), scratch, "plays", season - 1)
    second = {(r.dataset, r.season): r.rows
              for r in lk.register_lake_tables(spark, scratch, prefix="t_").collect()}
    assert second[("plays", season - 1)] == plays.count()


def test_refresh_equals_full_rebuild_and_empty_snapshot(spark, small_dir, scratch):
    rosters = read_feed(spark, small_dir, "rosters")
    plays = read_feed(spark, small_dir, "plays")
    season = plays.agg(F.max("season")).first()[0]
    lake = os.path.join(scratch, "lake")
    earlier = plays.withColumns({"season": F.lit(season - 1), "game_id": F.concat(F.lit("earlier"), "game_id")})
    lk.backfill_seasons(spark, plays.unionByName(earlier), lake, "plays")
    storage_jobs.store_facts(storage_jobs.facts_from_plays(lk.read_lake(spark, lake, "plays"), rosters), lake)
    last_year = spark_rows(storage_jobs.read_player_facts(spark, lake).where(F.col("season") == season - 1))
    assert last_year
    snapshot = plays.where(F.col("week") != 1)
    storage_jobs.refresh_season(spark, lake, rosters, season, snapshot)
    stored = spark_rows(storage_jobs.read_player_facts(spark, lake))
    rebuilt = spark_rows(storage_jobs.facts_from_plays(lk.read_lake(spark, lake, "plays"),
                                                       rosters))
    assert stored == rebuilt
    storage_jobs.refresh_season(spark, lake, rosters, season, snapshot)
    assert spark_rows(storage_jobs.read_player_facts(spark, lake)) == stored
    storage_jobs.refresh_season(spark, lake, rosters, season, plays.limit(0))
    assert lk.read_lake(spark, lake, "plays").where(F.col("season") == season).count() == 0
    assert spark_rows(storage_jobs.read_player_facts(spark, lake)) == last_year


def test_a_stopped_load_is_not_seen_and_is_repeated(spark, small_dir, scratch):
    rosters = read_feed(spark, small_dir, "rosters")
    season = rosters.agg(F.max("season")).first()[0]
    lk.backfill_seasons(spark, rosters, scratch, "rosters")
    before = spark_rows(lk.read_lake(spark, scratch, "rosters"))
    lk.write_season(rosters.limit(3), scratch, "rosters", season)
    newest = lk.subfolders(spark, f"{scratch}/rosters")[-1]
    os.remove(f"{scratch}/rosters/{newest}/_SUCCESS")  # as if the job had been stopped before its end
    assert spark_rows(lk.read_lake(spark, scratch, "rosters")) == before
    first = lk.subfolders(spark, f"{scratch}/rosters")[0]
    os.remove(f"{scratch}/rosters/{first}/_SUCCESS")
    assert lk.lake_seasons(spark, scratch, "rosters") == []
    lk.backfill_seasons(spark, rosters, scratch, "rosters")
    assert spark_rows(lk.read_lake(spark, scratch, "rosters")) == before


def test_compaction_keeps_rows_and_repeats(spark, small_dir, scratch):
    rosters = read_feed(spark, small_dir, "rosters")
    for _ in range(3):
        lk.write_load(rosters.repartition(4), scratch, "rosters")
    before = spark_rows(lk.read_lake(spark, scratch, "rosters"))
    told = lk.compact(spark, scratch, "rosters").collect()
    assert all(r["files_after"] < r["files_before"] for r in told)
    assert sum(r["rows"] for r in told) == len(before) == 3 * rosters.count()
    assert spark_rows(lk.read_lake(spark, scratch, "rosters")) == before
    again = lk.compact(spark, scratch, "rosters").collect()
    assert {r["files_before"] for r in again} == {r["files_after"] for r in again}


def test_files_with_differing_types_unite(spark, small_dir, scratch):
    rosters = read_feed(spark, small_dir, "rosters")
    folder = os.path.join(scratch, "rosters.parquet")
    part = F.pmod(F.xxhash64("full_name", "team"), F.lit(3))
    kinds = ("long", "double", "string")
    for i, kind in enumerate(kinds):
        changed = rosters.where(part == i).withColumn("years_exp", F.col("years_exp").cast(kind))
        (changed.withColumn("high_school", F.lit(None).cast("double")) if i else changed.drop("high_school")
         ).coalesce(1).write.mode("append").parquet(folder)
    assert spark_rows(read_feed(spark, scratch, "rosters")) == spark_rows(rosters)
    lk.backfill_seasons(spark, read_feed(spark, scratch, "rosters"), f"{scratch}/lake", "rosters")
    assert spark_rows(lk.read_lake(spark, f"{scratch}/lake", "rosters")) == spark_rows(rosters)


def test_reports_share_the_stored_facts_and_read_one_season(spark, small_dir):
    from huddle.plans import jobs
    facts = jobs.player_game_kpis(spark, small_dir)
    assert set(facts.inputFiles()) == set(jobs.player_season_totals(spark, small_dir).inputFiles())
    plan = jobs.slice_player_facts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan and "PLAYS" not in plan.upper().split("PLAYER-FACTS")[0]


def test_day_partitions_prune_reads(spark, small_dir, scratch):
    out = storage_jobs.partition_plays_by_day(spark, small_dir, path=scratch)
    day = out.select("game_day").first()[0]
    one = spark.read.parquet(scratch).where(F.col("game_day") == day)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert one.count() == out.where(F.col("game_day") == day).count()


def test_merge_is_idempotent(spark, small_dir, scratch):
    from huddle.operators import quality
    plays = read_feed(spark, small_dir, "plays")
    revs = read_feed(spark, small_dir, "play_revisions")
    once = quality.merge_play_revisions(plays, revs)
    twice = quality.merge_play_revisions(once, revs)
    assert spark_rows(once) == spark_rows(twice)


def test_csv_feed_with_na_loads_typed(spark, scratch):
    # A made-up two-row roster feed in CSV form, with 'NA' for missing values.
    path = os.path.join(scratch, "rosters.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("season,team,gsis_id,years_exp,position\n")
        fh.write("2020,AAAA,07-0000001,3,WR\n")
        fh.write("2021,BBBB,NA,NA,NA\n")
    from huddle.sources.feeds import read_raw
    raw = read_raw(spark, path)
    lk.ingest_season(raw, scratch, "rosters", 2021)
    back = lk.read_lake(spark, scratch, "rosters").collect()
    assert [(r.season, r.team, r.gsis_id, r.years_exp, r.position) for r in back] == [
        (2021, "BBBB", None, None, None)]


def test_day_table_is_replaced_whole(spark, small_dir, scratch):
    from huddle.operators import staging
    plays = read_feed(spark, small_dir, "plays")
    lk.partition_plays_by_day(staging.stage_plays(plays), scratch)
    fewer = plays.where(F.col("week") == plays.agg(F.min("week")).first()[0])
    lk.partition_plays_by_day(staging.stage_plays(fewer), scratch)
    assert spark.read.parquet(scratch).count() == fewer.count()


def test_validation_splits_every_row(spark, odd_dir, scratch):
    out = storage_jobs.validate_plays(spark, odd_dir, path=scratch)
    clean = spark.read.parquet(os.path.join(scratch, "clean")).count()
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert clean + quarantined.count() == read_feed(spark, odd_dir, "plays").count()
    assert quarantined.where(F.size("failed_checks") == 0).count() == 0
    assert out.count() == quarantined.select(F.explode("failed_checks")).count()


def test_staged_views_are_published(spark, small_dir):
    from huddle.plans import jobs
    jobs.stage_plays(spark, small_dir)
    jobs.stage_rosters(spark, small_dir)
    jobs.stage_injuries(spark, small_dir)
    staged = spark.table("stg_plays")
    assert "DRIVE" in staged.columns and "game_timestamp" in staged.columns
    assert len(staged.columns) == 80
    assert spark.table("stg_rosters").count() == read_feed(spark, small_dir, "rosters").count()
    assert "off_def" in spark.table("stg_injuries").columns


def copied_feeds(small_dir, scratch):
    for name in ("plays", "rosters", "play_credits", "play_revisions"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_reports_started_together_keep_each_fact_once(spark, small_dir, scratch):
    from huddle.plans import jobs
    expected = spark_rows(jobs.player_game_kpis(spark, small_dir))
    feeds = copied_feeds(small_dir, scratch)
    reports = [jobs.player_game_kpis, jobs.player_season_totals, jobs.top_fantasy_games, jobs.player_game_kpis]
    with ThreadPoolExecutor(len(reports)) as pool:
        first = list(pool.map(lambda report: report(spark, feeds).count(), reports))
    assert first[0] == first[3] == len(expected)
    assert spark_rows(jobs.player_game_kpis(spark, feeds)) == expected


def test_any_changed_file_renews_the_facts(spark, small_dir, scratch):
    from huddle.plans import jobs
    feeds, plays = copied_feeds(small_dir, scratch), read_feed(spark, small_dir, "plays")
    os.remove(f"{feeds}/plays.parquet")
    season = plays.agg(F.max("season")).first()[0]
    folder = f"{feeds}/plays.parquet"
    plays.where(F.col("season") != season).coalesce(1).write.parquet(folder)
    plays.where(F.col("season") == season).coalesce(1).write.mode("append").parquet(folder)
    before = lk.files_version(spark, folder)
    facts = jobs.player_game_kpis(spark, feeds).count()
    file = max((os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getmtime)
    told = os.stat(file)
    os.utime(file, ns=(told.st_atime_ns, told.st_mtime_ns + 5_000_000))  # as if replaced by one of equal size
    assert lk.files_version(spark, folder) != before
    assert jobs.player_game_kpis(spark, feeds).count() == facts


def test_loads_that_replace_all_leave_one(spark, small_dir, scratch):
    rosters = read_feed(spark, small_dir, "rosters")
    lk.write_load(rosters, scratch, "rosters")
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda _: lk.write_load(rosters, scratch, "rosters", replaces=lk.ALL), range(3)))
    assert lk.read_lake(spark, scratch, "rosters").count() == rosters.count()
    lk.write_load(rosters.limit(0), scratch, "rosters", replaces=lk.ALL)
    assert lk.read_lake(spark, scratch, "rosters").count() == 0 and lk.has_load(spark, scratch, "rosters")


def test_corrections_rewrite_only_their_seasons(spark, small_dir, scratch):
    once = spark_rows(storage_jobs.merge_play_revisions(spark, small_dir, lake=scratch))
    assert spark_rows(storage_jobs.merge_play_revisions(spark, small_dir, lake=scratch)) == once
    named = {r[0] for r in read_feed(spark, small_dir, "play_revisions").select("season").distinct().collect()}
    newest = f"{scratch}/plays/{lk.subfolders(spark, f'{scratch}/plays')[-1]}"
    assert {int(x.removeprefix("season=")) for x in lk.subfolders(spark, newest)} == named


def test_many_mixed_files_are_sorted_by_tasks(spark, scratch):
    for i, kind in enumerate(("long", "double", "string")):
        rows = spark.range(0, 12).select(F.col("id").cast(kind).alias("years_exp"), F.lit(f"t{i}").alias("team"))
        rows.repartition(12).write.mode("append").parquet(f"{scratch}/mixed")
    files = spark.read.parquet(f"{scratch}/mixed").inputFiles()
    groups = files_by_type(spark, files, files_per_task=5)
    assert len(groups) == 3 and sorted(sum(groups, [])) == sorted(files)
    assert all(len({spark.read.parquet(f).schema.json() for f in g[:3]}) == 1 for g in groups)


def test_deliveries_in_steps_equal_one_run(spark, small_dir, scratch):
    from huddle.operators import deliveries, quality
    from huddle.sources import lake as lk
    plays = read_feed(spark, small_dir, "plays")
    day = deliveries._utc_day("loaded_at")
    middle = plays.select(F.percentile_approx(F.unix_date(day), 0.5)).first()[0]
    whole, steps = os.path.join(scratch, "whole"), os.path.join(scratch, "steps")
    at_once = spark_rows(deliveries.load_deliveries(plays, whole))
    # the later days come first, and one of the earlier ones comes in two parts
    deliveries.load_deliveries(plays.where((F.unix_date(day) > middle)
                                           | (F.unix_date(day) == middle) & (F.col("play_id") % 2 == 0)), steps)
    assert spark_rows(deliveries.load_deliveries(plays, steps)) == at_once
    wanted = spark_rows(lk.prepare(quality.dedupe_plays(plays), "plays"))
    assert spark_rows(lk.read_lake(spark, steps, "plays")) == spark_rows(lk.read_lake(spark, whole, "plays")) == wanted
    # a run that stored the plays but not their deliveries is repeated without doubles
    stopped = os.path.join(scratch, "stopped")
    lk.write_load(lk.prepare(quality.dedupe_plays(plays), "plays"), stopped, "plays")
    assert spark_rows(deliveries.load_deliveries(plays, stopped)) == at_once
    loads = lk.subfolders(spark, f"{steps}/plays")
    assert spark_rows(deliveries.load_deliveries(plays, steps)) == at_once
    assert lk.subfolders(spark, f"{steps}/plays") == loads


def test_dashboard_agrees_and_follows_its_feeds(spark, small_dir, scratch):
    from huddle.plans import jobs, storage_jobs
    for name in ("plays", "rosters"):
        read_feed(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    first = spark_rows(storage_jobs.refresh_dashboard(spark, scratch, "board_"))
    for name in storage_jobs.DASHBOARD:
        assert spark_rows(spark.table(f"board_{name}").select(getattr(jobs, name)(spark, scratch).columns)) == \
            spark_rows(getattr(jobs, name)(spark, scratch))
    sums = {}
    for table, season, _, points in first:
        sums.setdefault(season, []).append(points)
    assert all(len(p) == 5 and len({round(x, 4) for x in p if x is not None}) == 1 for p in sums.values())
    assert spark_rows(storage_jobs.refresh_dashboard(spark, scratch, "board_")) == first
    read_feed(spark, small_dir, "plays").where("week < 3").write.mode("append").parquet(f"{scratch}/plays.parquet")
    second = spark_rows(storage_jobs.refresh_dashboard(spark, scratch, "board_"))
    changed = {row[0] for row in set(second) - set(first)}
    assert changed == {"player_game_kpis", *storage_jobs.DASHBOARD}


@pytest.mark.parametrize("job", [
    jobs.draft_value_board, jobs.defensive_player_games, jobs.special_teams_games,
    storage_jobs.apply_stat_corrections, storage_jobs.load_daily_deliveries, storage_jobs.merge_play_revisions])
def test_plays_are_stored_without_moving_all_of_them(spark, small_dir, scratch, monkeypatch, job):
    stored, write = [], DataFrameWriter.parquet

    def told(writer, path, *args, **options):
        stored.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", told)
    job(spark, copied_feeds(small_dir, scratch)).count()
    plans = [plan for path, plan in stored if "/plays/load=" in path or "/play_credits/load=" in path]
    assert plans and not any("REBALANCE" in plan for plan in plans)


def test_rows_written_in_place_keep_a_file_per_task_and_season(spark, scratch):
    rows = spark.range(100).select((F.col("id") % 2 + 2022).alias("season"), F.col("id").cast("string").alias("full_name"))
    lk.write_load(rows.repartition(3), scratch, "rosters", in_place=True)
    back = lk.read_lake(spark, scratch, "rosters")
    assert len(back.inputFiles()) == 6
    assert spark_rows(back.select("season", "full_name")) == spark_rows(rows)
