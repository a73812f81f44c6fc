"""Physical plans: one scan of the plays, pruned columns, pushed filters, no Python rows."""

from __future__ import annotations

from huddle.operators import players, teams
from huddle.sources.feeds import read_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_team_game_stats_plan(spark, small_dir):
    plays = read_feed(spark, small_dir, "plays")
    text = plan_text(teams.team_play_totals(plays))
    assert text.count("FileScan parquet") == 1
    assert "season_type" in text and "EqualTo(season_type,REG)" in text
    assert "desc" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_player_lines_plan(spark, small_dir):
    plays = read_feed(spark, small_dir, "plays")
    text = plan_text(players.role_game_lines(plays, ["rusher", "receiver", "passer"]))
    assert text.count("FileScan parquet") == 1
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "weather" not in schema and "yardline_100" not in schema
    assert "EqualTo(season_type,REG)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_plan_has_no_python_or_cartesian(spark, small_dir):
    plays = read_feed(spark, small_dir, "plays")
    kpis = players.player_game_kpis(plays, read_feed(spark, small_dir, "rosters"),
                                    teams.team_game_stats(plays))
    text = plan_text(kpis)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_only_repeated_plays_are_shuffled(spark, small_dir):
    from huddle.operators import quality
    plays, revisions = read_feed(spark, small_dir, "plays"), read_feed(spark, small_dir, "play_revisions")
    for unique in (quality.dedupe_plays(plays), quality.merge_play_revisions(plays, revisions),
                   quality.apply_revisions(plays, revisions)):
        single, *compared = plan_text(unique).split("SortAggregate")
        assert "LeftAnti, BuildRight" in single and "hashpartitioning(game_id" not in single
        assert compared and "SortMergeJoin" not in "".join(compared)


def test_few_single_plays_are_compared_when_many_repeat(spark):
    from pyspark.sql import functions as F

    from huddle.operators import quality
    play = lambda number: (F.concat(F.lit("game "), F.floor(number / 150)).alias("game_id"), (number % 150).cast("double").alias("play_id"))
    rows = spark.range(400_000).select(*play(F.col("id"))).unionAll(spark.range(100_000).select(*play(F.col("id"))))
    single, several = quality.split_repeated(rows)
    compared = several.count()
    assert 200_000 <= compared < 200_500 and single.count() == 500_000 - compared
    assert single.join(several, quality.PLAY_KEY, "left_semi").isEmpty()


def test_reports_on_unique_plays_read_only_their_columns(spark, small_dir):
    from huddle.plans import jobs
    for report in (jobs.team_scoring_games, jobs.team_defense_games, jobs.defensive_player_games,
                   jobs.special_teams_games):
        text = plan_text(report(spark, small_dir))
        read = [part.split("\n")[0] for part in text.split("ReadSchema: ")[1:]]
        assert read and all("weather" not in x and "headshot_url" not in x and "stadium_id" not in x for x in read)
        assert "partial_max(struct(_o0" not in text and "unique-plays-" in text


def test_name_comparisons_are_dealt_to_all_tasks(spark):
    from huddle.operators import names
    rosters = spark.createDataFrame([(f"Player {i}", f"id{i}") for i in range(300)], "full_name string, gsis_id string")
    text = plan_text(names.match_misspelt_names(rosters.select(rosters.full_name.alias("listed_name")), rosters))
    assert "hashpartitioning(listed_name" in text and text.count("REPARTITION_BY_NUM") == 3
