"""Ratings against brute-force computations over the whole schedule."""

from __future__ import annotations

import numpy as np
import pytest

from huddle.operators import ratings
from huddle.sources.feeds import read_feed


def games_pdf(spark, data_dir, regular_only):
    return ratings.decided_games(read_feed(spark, data_dir, "schedules"),
                                 regular_only).toPandas()


@pytest.fixture(scope="module")
def schedules(spark, mid_dir):
    return read_feed(spark, mid_dir, "schedules")


def test_elo_matches_sequential_replay(spark, mid_dir, schedules):
    g = games_pdf(spark, mid_dir, False).sort_values(["gameday", "gametime", "game_id"],
                                                     na_position="last")
    rating, last, games = {}, {}, {}
    for r in g.itertuples():
        h, a = rating.get(r.home_team, 1500.0), rating.get(r.away_team, 1500.0)
        e = 1 / (1 + 10 ** ((a - h) / 400))
        s = 1.0 if r.home_score > r.away_score else 0.5 if r.home_score == r.away_score else 0.0
        rating[r.home_team], rating[r.away_team] = h + 20 * (s - e), a - 20 * (s - e)
        for t in (r.home_team, r.away_team):
            last[(r.season, t)] = rating[t]
            games[(r.season, t)] = games.get((r.season, t), 0) + 1
    got = {(r.season, r.team): (r.rating, r.games)
           for r in ratings.team_elo_ratings(schedules).collect()}
    assert set(got) == set(last)
    for k, v in last.items():
        assert got[k][0] == pytest.approx(v, abs=1e-9)
        assert got[k][1] == games[k]


def test_pagerank_matches_power_iteration(spark, mid_dir, schedules):
    g = games_pdf(spark, mid_dir, True)
    got = {(r.season, r.team): r.score for r in ratings.team_power_rank(schedules).collect()}
    for season, sg in g.groupby("season"):
        teams = sorted(set(sg.home_team) | set(sg.away_team))
        n, idx = len(teams), {t: i for i, t in enumerate(teams)}
        w = np.zeros((n, n))
        for r in sg.itertuples():
            if r.home_score != r.away_score:
                win, lose = ((r.home_team, r.away_team) if r.home_score > r.away_score
                             else (r.away_team, r.home_team))
                w[idx[win], idx[lose]] += 1
        out = w.sum(axis=0)
        x = np.full(n, 1 / n)
        for _ in range(2000):
            flow = w @ np.where(out > 0, x / np.where(out > 0, out, 1), 0)
            x = 0.15 / n + 0.85 * (flow + x[out == 0].sum() / n)
        for t in teams:
            assert got[(season, t)] == pytest.approx(x[idx[t]], abs=1e-9)


def test_srs_satisfies_its_equations(spark, mid_dir, schedules):
    g = games_pdf(spark, mid_dir, True)
    got = ratings.team_srs_ratings(schedules).toPandas().set_index(["season", "team"])
    for r in got.itertuples():
        season, team = r.Index
        sg = g[g.season == season]
        mine = sg[(sg.home_team == team) | (sg.away_team == team)]
        opps = [b if a == team else a for a, b in zip(mine.home_team, mine.away_team)]
        margins = [(h - a) if ht == team else (a - h)
                   for ht, h, a in zip(mine.home_team, mine.home_score, mine.away_score)]
        assert r.games == len(opps)
        assert r.margin == pytest.approx(np.mean(margins))
        opp_mean = np.mean([got.loc[(season, o), "rating"] for o in opps])
        assert r.rating == pytest.approx(r.margin + opp_mean, abs=1e-6)
    assert abs(got["rating"].sum()) < 1e-6 * len(got) + 1e-6


def test_connected_groups_split_leagues(spark):
    edges = spark.createDataFrame([(1, "A", "B"), (1, "B", "C"), (1, "X", "Y"), (2, "A", "Y")],
                                  "season int, a string, b string")
    got = {(r.season, r.team): r.group
           for r in ratings.connected_groups(edges, ["season"]).collect()}
    assert got == {(1, "A"): "A", (1, "B"): "A", (1, "C"): "A", (1, "X"): "X", (1, "Y"): "X",
                   (2, "A"): "A", (2, "Y"): "A"}
