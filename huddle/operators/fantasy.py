"""Fantasy points by play and what they say about players, teammates and defences.

The reports take the credits of ``play_credits`` over plays without repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.expressions import nan_to_null
from huddle.operators.ratings import connected_groups
from huddle.session import checkpointed, ship_package


def _z(name: str) -> Column:
    return F.coalesce(nan_to_null(name), F.lit(0.0))


def play_credits(plays: DataFrame, keep: Sequence[str] = ("game_id",)) -> DataFrame:
    """Columns ``keep``, player_id and points per regular-season play and credited player.

    A play credits its passer and receiver (when ``pass`` = 1) and its rusher
    (when ``rush`` = 1) with their PPR terms; a player in two roles of the same
    play gets one row carrying both credits, so row counts count plays.
    """
    td = F.when(F.col("td_player_id").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    fl = _z("fumble_lost") * -2
    passer = F.when(F.col("pass") == 1, F.col("passer_player_id"))
    rusher = F.when(F.col("rush") == 1, F.col("rusher_player_id"))
    receiver = F.when(F.col("pass") == 1, F.col("receiver_player_id"))
    pass_pts = _z("passing_yards") / 25 + td * 4 + _z("interception") * -2 + fl
    rush_pts = _z("rushing_yards") / 10 + td * 6 + fl
    rec_pts = _z("receiving_yards") / 10 + _z("complete_pass") + td * 6 + fl
    credits = [(passer, pass_pts), (rusher, rush_pts), (receiver, rec_pts)]
    entries = []
    for i, (pid, pts) in enumerate(credits):
        total = pts
        for j, (other, other_pts) in enumerate(credits):
            if j > i:
                total = total + F.when(other.eqNullSafe(pid), other_pts).otherwise(F.lit(0.0))
        first_time = F.lit(True)
        for j in range(i):
            first_time = first_time & ~F.coalesce(credits[j][0] == pid, F.lit(False))
        entries.append(F.when(pid.isNotNull() & first_time,
                              F.struct(pid.alias("player_id"), total.alias("points"))))
    return (plays.where(F.col("season_type") == "REG")
            .select(*keep, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
                    .alias("c"))
            .select(*keep, "c.player_id", "c.points"))


def _standings(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """For each distinct ``value`` of a group: how many rows have a greater one, and how many at least it.

    Counts per value are added up, not rows, so the windows hold no more rows than there are scores.
    """
    falling = Window.partitionBy(*group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.groupBy(*group, value).agg(F.count("*").alias("_n"))
            .withColumn("reached", F.sum("_n").over(falling))
            .select(*group, value, (F.col("reached") - F.col("_n")).alias("above"), "reached"))


#: Rank, by position, of the best player whom nobody drafts if twelve teams start one QB, two RB, two WR and one TE.
REPLACEMENT_RANKS = {"QB": 13, "RB": 25, "WR": 25, "TE": 13}


def draft_value_board(credits: DataFrame, directory: DataFrame,
                      replacement_ranks: dict[str, int] | None = None) -> DataFrame:
    """Players of a season ranked by their points beyond those of a freely available player.

    That player is the one at the replacement rank of the position; where a position has fewer players,
    all their points count. ``credits`` need game_id and season.
    """
    ranks = replacement_ranks or REPLACEMENT_RANKS
    drafted = (directory.where(F.col("position").isin(list(ranks)))
               .select(F.col("gsis_id").alias("player_id"), "full_name", "position"))
    totals = credits.groupBy("season", "player_id").agg(
        F.count_distinct("game_id").alias("games"), F.round(F.sum("points"), 2).alias("points"))
    scores = checkpointed(totals.join(drafted, "player_id"))
    wanted = F.coalesce(*[F.when(F.col("position") == p, F.lit(rank)) for p, rank in ranks.items()])
    # one row per season and position, so it is broadcast
    free = (_standings(scores, ["season", "position"], "points").where(F.col("reached") >= wanted)
            .groupBy("season", "position").agg(F.max("points").alias("free_points")))
    valued = scores.join(F.broadcast(free), ["season", "position"], "left").withColumn(
        "value", F.round(F.col("points") - F.coalesce("free_points", F.lit(0.0)), 2))
    return (valued.join(_standings(valued, ["season"], "value"), ["season", "value"])
            .select("season", "player_id", "full_name", "position", "games", "points", "value",
                    (F.col("above") + 1).cast("int").alias("rank")))


def teammate_points_correlation(credits: DataFrame) -> DataFrame:
    """How the points of two teammates move together over their common games of a season.

    ``credits`` need game_id, season and posteam. A team's game names a dozen players, so their pairs
    are made within it. Points are added up in hundredths, as whole numbers: a player with equal points
    in all games has no correlation, whatever the order of additions.
    """
    cents = F.round(F.round(F.sum("points"), 2) * 100).cast("long")
    lines = (credits.where(F.col("posteam").isNotNull())
             .groupBy("season", F.col("posteam").alias("team"), "game_id", "player_id").agg(cents.alias("cents")))
    team_games = lines.groupBy("season", "team", "game_id").agg(
        F.collect_list(F.struct("player_id", "cents")).alias("players"))
    pairs = F.flatten(F.transform("players", lambda a: F.transform(
        F.filter("players", lambda b: b["player_id"] > a["player_id"]),
        lambda b: F.struct(a["player_id"].alias("player_a"), b["player_id"].alias("player_b"),
                           a["cents"].alias("x"), b["cents"].alias("y")))))
    n, x, y = F.count("*"), F.col("x"), F.col("y")
    spread = lambda a, b: (n * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")
    pearson = F.try_divide(spread(x, y), F.sqrt(spread(x, x)) * F.sqrt(spread(y, y)))
    return (team_games.select("season", "team", F.inline(pairs)).groupBy("season", "team", "player_a", "player_b")
            .agg(n.alias("games"), pearson.alias("pearson"))
            .withColumn("pearson", F.when(F.abs("pearson") > 1, F.signum("pearson")).otherwise(F.col("pearson"))))


def _effects(games: pd.DataFrame) -> pd.DataFrame:
    """Defences' effects of one connected group, by conjugate gradients on the least-squares equations.

    Players' levels are eliminated: given the effects, a level is the mean of what is left of the
    player's points.
    """
    defence, teams = pd.factorize(games["opp_team"])
    player, players = pd.factorize(games["player_id"])
    n = games["lines"].to_numpy(float)
    per_player = np.bincount(player, n)

    def left(points: np.ndarray) -> np.ndarray:
        """Sums per defence of points, given per row, after the players' means are taken off."""
        means = np.bincount(player, points, len(players)) / per_player
        return np.bincount(defence, points - n * means[player], len(teams))

    rest = left(games["points"].to_numpy(float))
    effect, way, size = np.zeros(len(teams)), rest.copy(), rest @ rest
    enough = 1e-24 * max(size, 1.0)
    for _ in range(20 * len(teams)):
        if size <= enough:
            break
        pull = left(n * way[defence])
        step = size / (way @ pull)
        effect += step * way
        rest -= step * pull
        size, before = rest @ rest, size
        way = rest + size / before * way
    return pd.DataFrame({"season": games["season"].iloc[0], "position": games["position"].iloc[0],
                         "opp_team": teams, "effect": effect - effect.mean()})


def defence_matchup_effects(credits: DataFrame, directory: DataFrame) -> DataFrame:
    """Points that each defence adds to what its opponents at a position usually score.

    Every player has a level and every defence an effect, fitted together by least squares, so a defence
    that met strong players isn't taken for a weak one. ``credits`` need game_id, season and defteam.
    Effects average 0 over defences that common players connect. Each such group, at most a league's
    season at one position, is solved in a task of its own, from one row per player and defence.
    """
    ship_package(credits.sparkSession)
    positions = directory.where(F.col("position").isNotNull()).select(F.col("gsis_id").alias("player_id"), "position")
    lines = (credits.where(F.col("defteam").isNotNull())
             .groupBy("season", "game_id", F.col("defteam").alias("opp_team"), "player_id")
             .agg(F.sum("points").alias("points")).join(positions, "player_id"))
    scope = ["season", "position"]
    met = checkpointed(lines.groupBy(*scope, "opp_team", "player_id").agg(
        F.count("*").alias("lines"), F.sum("points").alias("points"), F.collect_set("game_id").alias("games")))
    first = F.min("opp_team").over(Window.partitionBy(*scope, "player_id"))
    groups = connected_groups(met.select(*scope, F.col("opp_team").alias("a"), first.alias("b")).distinct(), scope)
    effects = (met.drop("games").join(groups.withColumnRenamed("team", "opp_team"), [*scope, "opp_team"])
               .groupBy(*scope, "group")
               .applyInPandas(_effects, "season long, position string, opp_team string, effect double"))
    means = (met.withColumn("game", F.explode("games")).groupBy(*scope, "opp_team")
             .agg(F.count_distinct("game").alias("games")))
    scored = met.groupBy(*scope, "opp_team").agg((F.sum("points") / F.sum("lines")).alias("mean_points"))
    return means.join(scored, [*scope, "opp_team"]).join(effects, [*scope, "opp_team"])
