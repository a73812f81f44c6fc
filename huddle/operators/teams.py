"""Per-team, per-game offence and the team game table.

The four team aggregates (passing, rushing, fumbles, pressure) use different
row filters and groupings. Instead of four scans, one conditional aggregation
groups the regular-season plays by (game, offence, defence, season, week) and
keeps a separate running total per filter; the coarser groupings are then
re-aggregated from that small result, which is exact for sums and counts and
keeps the mean as a sum and a count until the end. The team game table then
matches sides within each game instead of joining whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huddle.functions.expressions import nan_to_null, ratio
from huddle.operators.filters import (has_possession, regular_season, scrimmage_pass,
                                      scrimmage_rush)

FINE_KEYS = ["game_id", "posteam", "defteam", "season", "week"]
TEAM_KEYS = ["game_id", "posteam", "defteam"]


def _when(cond: Column, name: str) -> Column:
    return F.when(cond, nan_to_null(name) if name != "td_player_id" else F.col(name))


def team_play_totals(plays: DataFrame) -> DataFrame:
    """Conditional totals per (game_id, posteam, defteam, season, week)."""
    p, r, k = scrimmage_pass(), scrimmage_rush() & has_possession(), has_possession()
    return regular_season(plays).groupBy(*FINE_KEYS).agg(
        F.count(F.when(p, 1)).alias("n_pass"),
        F.sum(_when(p, "pass_attempt")).alias("pass_attempts"),
        F.count(_when(p, "td_player_id")).alias("pass_tds"),
        F.sum(_when(p, "complete_pass")).alias("pass_completions"),
        F.sum(_when(p, "passing_yards")).alias("passing_yards"),
        F.sum(_when(p, "interception")).alias("ints"),
        F.avg(_when(p, "epa")).alias("pass_epa"),
        F.count(F.when(r, 1)).alias("n_rush"),
        F.sum(_when(r, "rush")).alias("rush_attempts"),
        F.count(_when(r, "td_player_id")).alias("rush_tds"),
        F.sum(_when(r, "rushing_yards")).alias("rushing_yards"),
        F.sum(_when(r, "epa")).alias("rush_epa_sum"),
        F.count(_when(r, "epa")).alias("rush_epa_n"),
        F.count(F.when(k, 1)).alias("n_poss"),
        F.sum(_when(k, "fumble")).alias("fumbles"),
        F.sum(_when(k, "fumble_lost")).alias("fumbles_lost"),
        F.sum(_when(k, "sack")).alias("sacked"),
        F.sum(_when(k, "qb_hit")).alias("qb_hits"),
    )


def _team_cols() -> list[Column]:
    return [F.col("game_id"), F.col("posteam").alias("team"), F.col("defteam").alias("opp_team")]


def team_passing_from_totals(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("n_pass") > 0).select(
        *_team_cols(), "season", "week",
        F.col("pass_attempts").alias("team_pass_attempts"),
        F.col("pass_tds").alias("team_pass_tds"),
        F.col("pass_completions").alias("team_pass_completions"),
        F.col("passing_yards").alias("team_passing_yards"),
        F.col("ints").alias("team_ints"),
        F.col("pass_epa").alias("team_passing_epa_play"))


def team_rushing_from_totals(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("n_rush") > 0).groupBy(*TEAM_KEYS).agg(
        F.sum("rush_attempts").alias("team_rush_attempts"),
        F.sum("rush_tds").alias("team_rush_tds"),
        F.sum("rushing_yards").alias("team_rushing_yards"),
        F.try_divide(F.sum("rush_epa_sum"), F.sum("rush_epa_n").cast("double"))
        .alias("team_rushing_epa_play"),
    ).select(*_team_cols(), "team_rush_attempts", "team_rush_tds", "team_rushing_yards",
             "team_rushing_epa_play")


def team_fumbles_from_totals(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("n_poss") > 0).groupBy(*TEAM_KEYS).agg(
        F.sum("fumbles").alias("team_fumbles"),
        F.sum("fumbles_lost").alias("team_fumbles_lost"),
    ).select(*_team_cols(), "team_fumbles", "team_fumbles_lost")


def team_pressure_from_totals(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("n_poss") > 0).groupBy(*TEAM_KEYS).agg(
        F.sum("sacked").alias("team_sacked"),
        F.sum("qb_hits").alias("team_qb_hits"),
    ).select(*_team_cols(), "team_sacked", "team_qb_hits")


def team_passing_games(plays: DataFrame) -> DataFrame:
    """Offensive passing per team and regular-season game (special teams excluded).

    A pass with NULL ``posteam`` forms its own NULL-team row.
    """
    return team_passing_from_totals(team_play_totals(plays))


def team_rushing_games(plays: DataFrame) -> DataFrame:
    """Offensive rushing per team and regular-season game (special teams excluded)."""
    return team_rushing_from_totals(team_play_totals(plays))


def team_fumble_games(plays: DataFrame) -> DataFrame:
    """Fumbles and fumbles lost by the team with the ball, special teams included."""
    return team_fumbles_from_totals(team_play_totals(plays))


def team_pressure_games(plays: DataFrame) -> DataFrame:
    """Sacks and quarterback hits suffered by each offence per regular-season game."""
    return team_pressure_from_totals(team_play_totals(plays))


TEAM_GAME_COLUMNS = [
    "team_pass_attempts", "team_pass_tds", "team_pass_completions", "team_passing_yards",
    "team_ints", "team_passing_epa_play", "team", "opp_team", "game_id", "season", "week",
    "opp_team_pass_attempts", "opp_team_pass_tds", "opp_team_pass_completions",
    "opp_team_passing_yards", "opp_team_ints", "opp_team_passing_epa_play",
    "team_rush_attempts", "team_rush_tds", "team_rushing_yards", "team_rushing_epa_play",
    "opp_team_rush_attempts", "opp_team_rush_tds", "opp_team_rushing_yards",
    "opp_team_rushing_epa_play",
    "team_fumbles", "team_fumbles_lost", "team_sacked", "team_qb_hit", "opp_team_sacked",
    "opp_team_qb_hit",
]


def team_game_stats(plays: DataFrame) -> DataFrame:
    """Own and opponent offence per team and regular-season game (31 columns).

    Driven by the passing rows: a team with no qualifying pass has no row, but
    its rushing still shows in its opponent's ``opp_*`` columns. Each other
    aggregate is matched on game and team (or opponent); unmatched measures
    stay NULL, NULL keys match nothing, and several matches multiply the row.
    """
    return team_game_stats_from_totals(team_play_totals(plays))


def _game_sides(totals: DataFrame) -> DataFrame:
    """One row per game holding every (offence, defence) side of it.

    Each side carries its rushing, fumble and pressure sums over the game and
    the list of its passing rows (one per season and week). Sums skip the
    NULLs of sides without qualifying plays, so summing every fine row equals
    summing only the qualifying ones.
    """
    pass_row = F.struct("season", "week",
                        F.col("pass_attempts").alias("team_pass_attempts"),
                        F.col("pass_tds").alias("team_pass_tds"),
                        F.col("pass_completions").alias("team_pass_completions"),
                        F.col("passing_yards").alias("team_passing_yards"),
                        F.col("ints").alias("team_ints"),
                        F.col("pass_epa").alias("team_passing_epa_play"))
    sides = totals.groupBy(*TEAM_KEYS).agg(
        F.collect_list(F.when(F.col("n_pass") > 0, pass_row)).alias("passes"),
        (F.sum("n_rush") > 0).alias("has_rush"),
        F.sum("rush_attempts").alias("team_rush_attempts"),
        F.sum("rush_tds").alias("team_rush_tds"),
        F.sum("rushing_yards").alias("team_rushing_yards"),
        F.try_divide(F.sum("rush_epa_sum"), F.sum("rush_epa_n").cast("double"))
        .alias("team_rushing_epa_play"),
        (F.sum("n_poss") > 0).alias("has_poss"),
        F.sum("fumbles").alias("team_fumbles"),
        F.sum("fumbles_lost").alias("team_fumbles_lost"),
        F.sum("sacked").alias("team_sacked"),
        F.sum("qb_hits").alias("team_qb_hit"))
    side = F.struct(*[F.col(c) for c in sides.columns if c != "game_id"])
    return sides.groupBy("game_id").agg(F.collect_list(side).alias("sides"))


def _matches(team: F.Column, flag: str) -> F.Column:
    return F.filter("sides", lambda y: (y["posteam"] == team) & y[flag])


def team_game_stats_from_totals(totals: DataFrame) -> DataFrame:
    """The team game table from per (game, offence, defence, season, week) totals.

    Every match the table makes is between sides of the same game, so the
    sides are gathered once per game (a handful of small rows) and each
    left match becomes an ``explode_outer`` over the matching sides: no
    match gives one row of NULLs, several matches multiply the row, exactly
    like a left join, without a shuffle per join.
    """
    games = _game_sides(totals)
    own = F.explode(F.flatten(F.transform("sides", lambda x: F.transform(
        x["passes"], lambda p: F.struct(x["posteam"].alias("team"),
                                        x["defteam"].alias("opp_team"), p.alias("p"))))))
    rows = games.select("game_id", "sides", own.alias("o"))
    team, opp = F.col("o.team"), F.col("o.opp_team")
    opp_passes = F.flatten(F.transform(F.filter("sides", lambda y: y["posteam"] == opp),
                                       lambda y: y["passes"]))
    steps = [("op", opp_passes), ("tr", _matches(team, "has_rush")),
             ("orr", _matches(opp, "has_rush")), ("tf", _matches(team, "has_poss")),
             ("tk", _matches(team, "has_poss")), ("ok", _matches(opp, "has_poss"))]
    for name, arr in steps:
        rows = rows.select("*", F.explode_outer(arr).alias(name))
    pass_measures = ["team_pass_attempts", "team_pass_tds", "team_pass_completions",
                     "team_passing_yards", "team_ints", "team_passing_epa_play"]
    rush_measures = ["team_rush_attempts", "team_rush_tds", "team_rushing_yards",
                     "team_rushing_epa_play"]
    cols = ([F.col(f"o.p.{m}").alias(m) for m in pass_measures]
            + [team.alias("team"), opp.alias("opp_team"), F.col("game_id"),
               F.col("o.p.season").alias("season"), F.col("o.p.week").alias("week")]
            + [F.col(f"op.{m}").alias("opp_" + m) for m in pass_measures]
            + [F.col(f"tr.{m}").alias(m) for m in rush_measures]
            + [F.col(f"orr.{m}").alias("opp_" + m) for m in rush_measures]
            + [F.col("tf.team_fumbles").alias("team_fumbles"),
               F.col("tf.team_fumbles_lost").alias("team_fumbles_lost"),
               F.col("tk.team_sacked").alias("team_sacked"),
               F.col("tk.team_qb_hit").alias("team_qb_hit"),
               F.col("ok.team_sacked").alias("opp_team_sacked"),
               F.col("ok.team_qb_hit").alias("opp_team_qb_hit")])
    return rows.select(cols)


def team_season_summary(team_games: DataFrame) -> DataFrame:
    """Season totals of each team's offence from the team game table."""
    agg = team_games.where(F.col("team").isNotNull()).groupBy("team", "season").agg(
        F.count_distinct("game_id").alias("games"),
        F.sum("team_pass_attempts").alias("pass_attempts"),
        F.sum("team_passing_yards").alias("passing_yards"),
        F.sum("team_pass_tds").alias("pass_tds"),
        F.sum("team_rush_attempts").alias("rush_attempts"),
        F.sum("team_rushing_yards").alias("rushing_yards"),
        F.sum("team_rush_tds").alias("rush_tds"),
        F.sum("team_sacked").alias("sacked"),
    )
    pa = F.coalesce(F.col("pass_attempts"), F.lit(0.0))
    ra = F.coalesce(F.col("rush_attempts"), F.lit(0.0))
    return agg.withColumn("pass_rate", ratio(pa, pa + ra))


def _final_score(team: str) -> F.Column:
    """The greatest score that the rows of a game give ``team``, a column of theirs."""
    return F.greatest(F.max(F.when(F.col("home_team") == F.col(team), nan_to_null("total_home_score"))),
                      F.max(F.when(F.col("away_team") == F.col(team), nan_to_null("total_away_score"))))


def team_scoring_games(unique_plays: DataFrame) -> DataFrame:
    """Per team and regular-season game: touchdowns by kind, field goals, extra points, final score.

    ``unique_plays`` has one row per play. Both teams of a game have a row, whether they scored or not.
    """
    sides = regular_season(unique_plays).withColumn("team", F.explode(F.array_distinct(F.array("home_team", "away_team"))))
    scored, ball = F.col("td_team") == F.col("team"), F.col("posteam") == F.col("team")
    by_pass, by_rush = F.col("pass_touchdown") == 1, F.col("rush_touchdown") == 1
    neither = ~F.coalesce(by_pass, F.lit(False)) & ~F.coalesce(by_rush, F.lit(False))
    return sides.groupBy("game_id", "season", "week", "team").agg(
        F.count_if(scored & by_pass).alias("pass_tds"),
        F.count_if(scored & by_rush).alias("rush_tds"),
        F.count_if(scored & neither).alias("other_tds"),
        F.count_if(ball & F.col("field_goal_result").isNotNull()).alias("fg_attempts"),
        F.count_if(ball & (F.col("field_goal_result") == "made")).alias("fg_made"),
        F.count_if(ball & F.col("extra_point_result").isNotNull()).alias("xp_attempts"),
        F.count_if(ball & (F.col("extra_point_result") == "good")).alias("xp_made"),
        _final_score("team").alias("final_score"))


def team_defense_games(unique_plays: DataFrame) -> DataFrame:
    """Per defence and regular-season game: sacks, hits, takeaways, touchdowns and points allowed.

    ``unique_plays`` has one row per play. The points allowed are the other team's final score.
    """
    keys = ["game_id", "season", "week"]
    plays = regular_season(unique_plays)
    total = lambda name: F.coalesce(F.sum(nan_to_null(name)), F.lit(0.0))
    lines = plays.where(F.col("defteam").isNotNull()).groupBy(*keys, F.col("defteam").alias("team")).agg(
        total("sack").alias("sacks"), total("qb_hit").alias("qb_hits"),
        total("interception").alias("interceptions"), total("fumble_lost").alias("fumbles_recovered"),
        F.count_if(F.col("td_team") == F.col("defteam")).alias("defensive_tds"))
    against = F.explode(F.array(
        F.struct(F.col("home_team").alias("team"), nan_to_null("total_away_score").alias("points")),
        F.struct(F.col("away_team").alias("team"), nan_to_null("total_home_score").alias("points"))))
    allowed = (plays.select(*keys, against.alias("a")).groupBy(*keys, "a.team")
               .agg(F.max("a.points").alias("points_allowed")))
    return lines.join(allowed, [*keys, "team"], "left")
