"""Dashboard and report queries over the player fact table.

Players' weekly totals sum all of their fact rows for the week, which rejoins
rows that the fact table splits by role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.expressions import ratio
from huddle.operators.quality import latest_injury_status
from huddle.session import checkpointed

FACT_KEY_COLUMNS = ["fantasy_points_ppr", "player_name", "player_id", "game_id", "team",
                    "season", "week", "position"]


def slice_facts(kpis: DataFrame, season: int, week: int | None = None,
                position: str | None = None, player_id: str | None = None) -> DataFrame:
    """Fact rows of one season, optionally narrowed by week, position and player."""
    out = kpis.where(F.col("season") == season)
    if week is not None:
        out = out.where(F.col("week") == week)
    if position is not None:
        out = out.where(F.col("position") == position)
    if player_id is not None:
        out = out.where(F.col("player_id") == player_id)
    return out


def find_player(kpis: DataFrame, text: str) -> DataFrame:
    """Distinct (player_id, player_name) whose name contains ``text``, ignoring case."""
    needle = text.lower()
    return (kpis.where(F.lower("player_name").contains(F.lit(needle)))
            .select("player_id", "player_name").distinct())


def weekly_points(kpis: DataFrame, by_position: bool = True) -> DataFrame:
    """Sum of points per (player_id, season, week[, position]); NULL ids dropped."""
    keys = ["player_id", "season", "week"] + (["position"] if by_position else [])
    return (kpis.where(F.col("player_id").isNotNull()).groupBy(*keys)
            .agg(F.sum("fantasy_points_ppr").alias("points")))


def points_by_week_position(kpis: DataFrame) -> DataFrame:
    """Points per (season, week, position) plus whole-season rows (week NULL)."""
    agg = kpis.groupingSets([["season", "week", "position"], ["season", "position"]],
                            "season", "week", "position").agg(
        F.sum("fantasy_points_ppr").alias("points"),
        F.grouping("week").alias("_g"))
    return agg.select("season", "week", "position", (F.col("_g") == 1).alias("season_total"),
                      "points")


def points_distribution(kpis: DataFrame, by: str = "position", width: float = 5.0
                        ) -> DataFrame:
    """Histogram of weekly points per season and position (or player)."""
    if by not in ("position", "player_id"):
        raise ValueError("by must be 'position' or 'player_id'")
    totals = weekly_points(kpis, by_position=(by == "position"))
    # Totals are sums of decimal fractions; rounding to 1e-9 keeps a total such
    # as 10.0 from falling into the bin below through accumulated error.
    bin_no = F.floor(F.round(F.col("points"), 9) / F.lit(float(width)))
    return (totals.groupBy("season", F.col(by).alias("grp"),
                           (bin_no * F.lit(float(width))).cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("totals")))


def player_weekly_points(kpis: DataFrame, player_id: str) -> DataFrame:
    """One player's points and games per (season, week)."""
    return (kpis.where(F.col("player_id") == player_id).groupBy("season", "week")
            .agg(F.sum("fantasy_points_ppr").alias("points"),
                 F.count_distinct("game_id").alias("games")))


def points_vs_target_share(kpis: DataFrame) -> DataFrame:
    """Per player and season: games, total points, targets and mean target share."""
    return (kpis.where(F.col("player_id").isNotNull()).groupBy("player_id", "season")
            .agg(F.count_distinct("game_id").alias("games"),
                 F.sum("fantasy_points_ppr").alias("total_points"),
                 F.sum("game_targets").alias("targets"),
                 F.avg("rec_target_share").alias("mean_target_share")))


def target_points_correlation(volume: DataFrame) -> DataFrame:
    """Per season, Pearson correlation of season targets and season points.

    NULL when fewer than two players or either deviation is 0 (plain ``corr``
    would divide by zero on a constant column).
    """
    rows = volume.where(F.col("targets").isNotNull() & F.col("total_points").isNotNull())
    x, y = F.col("targets").cast("double"), F.col("total_points")
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson"))


def volume_outliers(volume: DataFrame) -> DataFrame:
    """Season points of each player against those that a straight line through all players' targets gives.

    ``volume`` is the table of ``points_vs_target_share``. Both new columns are NULL in a season whose
    players all have the same targets.
    """
    rows = volume.where(F.col("targets").isNotNull() & F.col("total_points").isNotNull())
    x, y = F.col("targets").cast("double"), F.col("total_points")
    # one row per season, so it is broadcast
    lines = rows.groupBy("season").agg(F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("slope"),
                                       F.avg(x).alias("mean_targets"), F.avg(y).alias("mean_points"))
    expected = F.col("mean_points") + F.col("slope") * (x - F.col("mean_targets"))
    return (rows.join(F.broadcast(lines), "season")
            .select("player_id", "season", "targets", "total_points", expected.alias("expected_points"),
                    (y - expected).alias("surplus")))


def weekly_position_rankings(kpis: DataFrame) -> DataFrame:
    """Rank players within (season, week, position) by weekly points; ties share a rank.

    rank = 1 + number of players in the group with strictly more points. A
    window over a whole group would put the group in one task, and a group
    (one week's wide receivers, or the players without a roster position) can
    be a large share of all rows. So the rank is computed from the group's
    histogram of distinct point values: a running count over the values,
    bounded by the number of distinct scores rather than players, is joined
    back to the players on (group, value).
    """
    group = ["season", "week", "position"]
    # Totals are sums of fractions added in no fixed order; comparing them at
    # 1e-9 keeps mathematically equal totals tied.
    weekly = checkpointed(kpis.where(F.col("player_id").isNotNull())
                          .groupBy(*group, "player_id")
                          .agg(F.sum("fantasy_points_ppr").alias("points"))
                          .withColumn("_v", F.round("points", 9)))
    hist = weekly.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*group).orderBy(F.desc("_v")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(*[F.col(c).alias("h_" + c) for c in group], F.col("_v").alias("h_v"),
                        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int")
                        .alias("rank"))
    cond = (F.col("season").eqNullSafe(F.col("h_season"))
            & F.col("week").eqNullSafe(F.col("h_week"))
            & F.col("position").eqNullSafe(F.col("h_position"))
            & F.col("_v").eqNullSafe(F.col("h_v")))
    return weekly.join(ranks, cond).select(*group, "player_id", "points", "rank")


def points_allowed_by_position(kpis: DataFrame) -> DataFrame:
    """Points each defence allowed to each position per season, with games and per game."""
    return (kpis.where(F.col("opp_team").isNotNull())
            .groupBy("season", "opp_team", "position")
            .agg(F.sum("fantasy_points_ppr").alias("points"),
                 F.count_distinct("game_id").alias("games"))
            .withColumn("points_per_game", ratio("points", "games")))


def rolling_target_share(kpis: DataFrame, games: int = 3) -> DataFrame:
    """Target share averaged over the current and previous ``games - 1`` games of the season."""
    rows = (kpis.where(F.col("player_id").isNotNull() & F.col("rec_target_share").isNotNull())
            .select("player_id", "season", "week", "game_id", "rec_target_share").distinct())
    w = (Window.partitionBy("player_id", "season")
         .orderBy("week", "game_id", "rec_target_share").rowsBetween(-(games - 1), 0))
    return rows.select("*", F.avg("rec_target_share").over(w).alias("rolling_share"),
                       F.count(F.lit(1)).over(w).cast("int").alias("games_in_window"))


def week_over_week_points(kpis: DataFrame) -> DataFrame:
    """Each player's weekly points beside the previous week they played, with the change."""
    weekly = weekly_points(kpis, by_position=False)
    w = Window.partitionBy("player_id", "season").orderBy("week")
    return (weekly.withColumn("prev_week", F.lag("week").over(w))
            .withColumn("prev_points", F.lag("points").over(w))
            .withColumn("change", F.col("points") - F.col("prev_points"))
            .select("player_id", "season", "week", "points", "prev_week", "prev_points",
                    "change"))


def player_season_totals(kpis: DataFrame) -> DataFrame:
    """Season totals per player: games, points and yardage by role."""
    return (kpis.where(F.col("player_id").isNotNull()).groupBy("player_id", "season")
            .agg(F.count_distinct("game_id").alias("games"),
                 F.sum("fantasy_points_ppr").alias("fantasy_points"),
                 F.sum("game_rec_yards").alias("rec_yards"),
                 F.sum("game_rush_yards").alias("rush_yards"),
                 F.sum("game_pass_yards").alias("pass_yards"),
                 F.sum("game_targets").alias("targets"),
                 F.sum("game_recs").alias("receptions")))


def _ranked_top(df: DataFrame, order: list, k: int, columns: list[str]) -> DataFrame:
    # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject): each
    # task keeps k rows, so only k rows per task reach the final merge.
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_fantasy_games(kpis: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring player games, ranked 1..k."""
    order = [F.desc("fantasy_points_ppr"), F.asc_nulls_last("game_id"),
             F.asc_nulls_last("player_id"), F.asc_nulls_last("player_name"),
             F.asc_nulls_last("position"), F.asc_nulls_last("team"),
             F.asc_nulls_last("season"), F.asc_nulls_last("week")]
    return _ranked_top(kpis.select(*FACT_KEY_COLUMNS), order, k, FACT_KEY_COLUMNS)


def top_receiver_games(receiving: DataFrame, k: int = 20) -> DataFrame:
    """The k biggest receiving games by yards, ranked 1..k."""
    order = [F.desc_nulls_last("game_rec_yards"), F.asc("game_id"), F.asc("player_id"),
             F.asc("player_name"), F.asc_nulls_last("team"), F.asc_nulls_last("season"),
             F.asc_nulls_last("week")]
    return _ranked_top(receiving, order, k, receiving.columns)


def season_avg_rec_yards() -> F.Column:
    """A receiver's mean receiving yards per game over the season (missing yards as 0)."""
    return F.avg(F.coalesce(F.col("game_rec_yards"), F.lit(0.0))).over(
        Window.partitionBy("player_id", "season"))


def team_targets_per_game() -> F.Column:
    """Targets of all the receiver's teammates in the game (the receiver included).

    Unlike team pass attempts this leaves out passes with no intended receiver.
    """
    return F.sum("game_targets").over(Window.partitionBy("game_id", "team"))


def receiver_game_facts(receiving: DataFrame) -> DataFrame:
    """Receiving lines with season-average yards per game and share of team targets."""
    return (receiving.select(
        "game_id", "player_id", "player_name", "team", "season", "week", "game_rec_yards",
        "game_rec_tds", "game_recs", "game_targets",
        season_avg_rec_yards().alias("season_avg_rec_yards"),
        team_targets_per_game().alias("team_targets"))
        .withColumn("target_share", ratio("game_targets", "team_targets")))


def injured_teammate_target_share(kpis: DataFrame, injuries: DataFrame) -> DataFrame:
    """How a receiver's target share moves in weeks a leading teammate is ruled out.

    The leader of a (season, team, position) is the player with the most
    regular-season targets there (ties to the smaller id). A week counts as
    "leader out" when the latest injury report for the leader, team and week
    says 'Out'. For every other receiver of that team and position, the mean
    target share is reported for games with the leader available and games
    with the leader out, with the change between them. Players without a
    roster position have no position group and are left out.
    """
    games = (kpis.where(F.col("player_id").isNotNull() & F.col("rec_target_share").isNotNull()
                        & F.col("team").isNotNull() & F.col("position").isNotNull())
             .select("player_id", "season", "week", "team", "position", "game_id",
                     "game_targets", "rec_target_share").distinct())
    totals = games.groupBy("season", "team", "position", "player_id").agg(
        F.sum("game_targets").alias("season_targets"))
    lead_order = Window.partitionBy("season", "team", "position").orderBy(
        F.desc("season_targets"), F.asc("player_id"))
    leaders = (totals.withColumn("_r", F.row_number().over(lead_order)).where("_r = 1")
               .select("season", "team", "position", F.col("player_id").alias("leader_id")))
    out = (latest_injury_status(injuries).where(F.col("report_status") == "Out")
           .select("season", "team", "week", F.col("gsis_id").alias("leader_id"))
           .withColumn("leader_out", F.lit(True)))
    rows = (games.join(leaders, ["season", "team", "position"])
            .where(F.col("player_id") != F.col("leader_id"))
            .join(out, ["season", "team", "week", "leader_id"], "left")
            .withColumn("leader_out", F.coalesce("leader_out", F.lit(False))))
    return (rows.groupBy("season", "team", "position", "player_id", "leader_id").agg(
        F.count(F.when(~F.col("leader_out"), 1)).alias("games_with_leader"),
        F.avg(F.when(~F.col("leader_out"), F.col("rec_target_share"))).alias("share_with_leader"),
        F.count(F.when(F.col("leader_out"), 1)).alias("games_leader_out"),
        F.avg(F.when(F.col("leader_out"), F.col("rec_target_share"))).alias("share_leader_out"))
        .withColumn("share_change", F.col("share_leader_out") - F.col("share_with_leader")))


def player_points_consistency(kpis: DataFrame) -> DataFrame:
    """How steady a player's weekly points are over a season.

    Per (player_id, season): weeks played, mean and sample standard deviation of
    weekly points (NULL for a single week), the share of weeks with at least 10
    points, and the weakest and best week.
    """
    weekly = weekly_points(kpis, by_position=False)
    return (weekly.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("points").alias("mean_points"),
        F.stddev_samp("points").alias("stddev_points"),
        F.avg(F.when(F.round("points", 9) >= 10, 1.0).otherwise(0.0)).alias("share_10_plus"),
        F.min("points").alias("worst_week"),
        F.max("points").alias("best_week")))


def player_week_points(facts: DataFrame) -> DataFrame:
    """Fantasy points per player, season and week over all rows of a known player."""
    return (facts.where(F.col("player_id").isNotNull()).groupBy("player_id", "season", "week")
            .agg(F.sum("fantasy_points_ppr").alias("points")))


SCORING_POSITIONS = ["QB", "RB", "FB", "WR", "TE"]


def injury_status_play_rate(injuries: DataFrame, facts: DataFrame) -> DataFrame:
    """Per position and report status: reports, how many of the players played, their mean points.

    Only the latest regular-season report of a player, team and week counts.
    """
    reports = latest_injury_status(injuries.where(F.col("game_type") == "REG")).where(
        F.col("report_status").isNotNull() & F.col("position").isin(SCORING_POSITIONS))
    played = player_week_points(facts).withColumnRenamed("player_id", "gsis_id").withColumn("played", F.lit(1))
    return (reports.join(played, ["gsis_id", "season", "week"], "left").groupBy("position", "report_status")
            .agg(F.count("*").alias("reports"), F.count("played").alias("played"),
                 (F.count("played") / F.count("*")).alias("play_rate"), F.avg("points").alias("mean_points")))


def changed_week_points(before: DataFrame, after: DataFrame, least: float = 0.001) -> DataFrame:
    """Players' weeks whose points differ by more than ``least`` between two fact tables, or are only in one."""
    keys = ["player_id", "season", "week"]
    side = lambda facts, name: player_week_points(facts).select(
        *keys, F.col("points").alias(f"points_{name}"), F.lit(True).alias(f"in_{name}"))
    change = F.coalesce("points_after", F.lit(0.0)) - F.coalesce("points_before", F.lit(0.0))
    return (side(before, "before").join(side(after, "after"), keys, "full").withColumn("change", change)
            .where(F.col("in_before").isNull() | F.col("in_after").isNull() | (F.abs("change") > least))
            .select(*keys, "points_before", "points_after", "change"))
