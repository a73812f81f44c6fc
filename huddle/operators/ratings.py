"""Team strength ratings from published schedule results: Elo, PageRank and SRS.

Ratings couple teams only through the games they play, so the work splits by
connected group of teams (a league): Spark finds the groups, and each group's
ratings are solved in one pandas task.
A group's size is bounded by one league's schedule, not by the data set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.expressions import nan_to_null
from huddle.operators.graphs import connected
from huddle.session import ship_package


def decided_games(schedules: DataFrame, regular_only: bool) -> DataFrame:
    """Distinct schedule rows, games with two distinct versions dropped, both scores set."""
    rows = schedules.distinct().withColumns({"home_score": nan_to_null("home_score"),
                                              "away_score": nan_to_null("away_score")})
    single = rows.groupBy("game_id").agg(F.count(F.lit(1)).alias("_v")).where("_v = 1")
    games = rows.join(single.select("game_id"), "game_id", "left_semi")
    games = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    if regular_only:
        games = games.where(F.col("game_type") == "REG")
    return games


def connected_groups(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Label every node with the smallest node id reachable from it.

    ``edges`` has ``scope`` columns plus ``a`` and ``b`` (undirected), and connects nodes of
    one scope only. Returns ``scope + [team, group]``.
    """
    node = lambda c: F.struct(*scope, F.col(c).alias("team")).alias(c)
    found = connected(edges.select(node("a"), node("b")))
    return found.select("node.*", F.col("root.team").alias("group"))


def _team_edges(games: DataFrame, scope: list[str]) -> DataFrame:
    return games.select(*scope, F.col("home_team").alias("a"), F.col("away_team").alias("b"))


def _with_group(games: DataFrame, groups: DataFrame, scope: list[str]) -> DataFrame:
    g = groups.select(*scope, F.col("team").alias("home_team"), "group")
    return games.join(g, scope + ["home_team"])


ELO_START = 1500.0
ELO_K = 20.0


def _elo_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["gameday", "gametime", "game_id"], na_position="last", kind="stable")
    rating: dict[str, float] = {}
    last: dict[tuple[int, str], float] = {}
    count: dict[tuple[int, str], int] = {}
    for season, home, away, hs, as_ in zip(pdf["season"], pdf["home_team"], pdf["away_team"],
                                           pdf["home_score"], pdf["away_score"]):
        h = rating.get(home, ELO_START)
        a = rating.get(away, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((a - h) / 400.0))
        result = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        delta = ELO_K * (result - expected)
        rating[home], rating[away] = h + delta, a - delta
        for team in (home, away):
            key = (int(season), team)
            last[key] = rating[team]
            count[key] = count.get(key, 0) + 1
    return pd.DataFrame({"season": [k[0] for k in last], "team": [k[1] for k in last],
                         "rating": list(last.values()), "games": [count[k] for k in last]})


def team_elo_ratings(schedules: DataFrame) -> DataFrame:
    """Elo after each team's last game of every season, carried across seasons.

    Games of all types count, in order of gameday, gametime and game_id; every
    team starts at 1500, K is 20 and there is no home bonus or season reset.
    Elo is sequential within a league, so each league is one task.
    """
    ship_package(schedules.sparkSession)
    games = decided_games(schedules, regular_only=False)
    scope = ["_all"]
    keyed = games.withColumn("_all", F.lit(0))
    groups = connected_groups(_team_edges(keyed, scope), scope)
    cols = ["group", "season", "gameday", "gametime", "game_id", "home_team", "away_team",
            "home_score", "away_score"]
    return (_with_group(keyed, groups, scope).select(*cols).groupBy("group")
            .applyInPandas(_elo_group, "season bigint, team string, rating double, games bigint"))


def _srs_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    games = np.zeros(n)
    margin_sum = np.zeros(n)
    lap = np.zeros((n, n))
    for home, away, hs, as_ in zip(pdf["home_team"], pdf["away_team"], pdf["home_score"],
                                   pdf["away_score"]):
        h, a = idx[home], idx[away]
        games[h] += 1
        games[a] += 1
        margin_sum[h] += hs - as_
        margin_sum[a] += as_ - hs
        lap[h, h] += 1
        lap[a, a] += 1
        lap[h, a] -= 1
        lap[a, h] -= 1
    # g_t r_t - sum(opponent ratings) = sum of own margins, with ratings summing to 0.
    system = np.vstack([lap, np.ones((1, n))])
    target = np.concatenate([margin_sum, [0.0]])
    ratings = np.linalg.lstsq(system, target, rcond=None)[0]
    season = int(pdf["season"].iloc[0])
    return pd.DataFrame({"season": season, "team": teams, "rating": ratings,
                         "margin": margin_sum / games, "games": games.astype("int64")})


def team_srs_ratings(schedules: DataFrame) -> DataFrame:
    """Simple rating system per season: margin adjusted for opponents' ratings.

    Solves r_t = margin_t + mean(r over t's opponents) with ratings averaging
    0 over each group of teams connected by that season's games.
    """
    ship_package(schedules.sparkSession)
    games = decided_games(schedules, regular_only=True)
    groups = connected_groups(_team_edges(games, ["season"]), ["season"])
    cols = ["season", "group", "home_team", "away_team", "home_score", "away_score"]
    return (_with_group(games, groups, ["season"]).select(*cols).groupBy("season", "group")
            .applyInPandas(_srs_group,
                           "season bigint, team string, rating double, margin double, "
                           "games bigint"))


DAMPING = 0.85


def _pagerank_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    weight = np.zeros((n, n))  # weight[winner, loser]
    for home, away, hs, as_ in zip(pdf["home_team"], pdf["away_team"], pdf["home_score"],
                                   pdf["away_score"]):
        if hs > as_:
            weight[idx[home], idx[away]] += 1
        elif as_ > hs:
            weight[idx[away], idx[home]] += 1
    out = weight.sum(axis=0)
    trans = np.divide(weight, out, out=np.zeros_like(weight), where=out > 0)
    # Within a group the season-wide teleport and dangling terms are one common
    # constant, so scores are proportional to (I - d*M)^-1 * 1.
    unscaled = np.linalg.solve(np.eye(n) - DAMPING * trans, np.ones(n))
    return pd.DataFrame({"season": int(pdf["season"].iloc[0]), "team": teams,
                         "unscaled": unscaled})


def team_power_rank(schedules: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) per season over loser -> winner edges of regular-season games."""
    ship_package(schedules.sparkSession)
    games = decided_games(schedules, regular_only=True)
    groups = connected_groups(_team_edges(games, ["season"]), ["season"])
    cols = ["season", "group", "home_team", "away_team", "home_score", "away_score"]
    per_group = (_with_group(games, groups, ["season"]).select(*cols)
                 .groupBy("season", "group")
                 .applyInPandas(_pagerank_group, "season bigint, team string, unscaled double"))
    # One row per season: bounded by the number of seasons, so broadcast.
    totals = per_group.groupBy("season").agg(F.sum("unscaled").alias("_total"))
    return (per_group.join(F.broadcast(totals), "season")
            .select("season", "team", (F.col("unscaled") / F.col("_total")).alias("score")))



