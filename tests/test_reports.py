"""Report queries without a SQL restatement, checked against pandas brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.operators import analytics, players, quality, teams
from huddle.sources.feeds import read_feed

from helpers import make_plays


@pytest.fixture(scope="module")
def kpis_and_injuries(spark, mid_dir):
    plays = read_feed(spark, mid_dir, "plays")
    kpis = players.player_game_kpis(plays, read_feed(spark, mid_dir, "rosters"),
                                    teams.team_game_stats(plays))
    return kpis, read_feed(spark, mid_dir, "injuries")


def test_injured_teammate_shares_match_pandas(spark, kpis_and_injuries):
    kpis, injuries = kpis_and_injuries
    got = analytics.injured_teammate_target_share(kpis, injuries).toPandas()
    k = kpis.toPandas()
    k = k[k.player_id.notna() & k.rec_target_share.notna() & k.team.notna()
          & k.position.notna()]
    k = k[["player_id", "season", "week", "team", "position", "game_id", "game_targets",
           "rec_target_share"]].drop_duplicates()
    status = quality.latest_injury_status(injuries).toPandas()
    out = status[status.report_status == "Out"][["season", "team", "week", "gsis_id"]]
    out_set = set(map(tuple, out.values))
    expected = {}
    for (season, team, pos), grp in k.groupby(["season", "team", "position"], dropna=False):
        totals = grp.groupby("player_id").game_targets.sum()
        leader = sorted(totals.index, key=lambda p: (-totals[p], p))[0]
        for pid, rows in grp[grp.player_id != leader].groupby("player_id"):
            flags = [(season, team, w, leader) in out_set for w in rows.week]
            shares = rows.rec_target_share.values
            with_l = [s for s, f in zip(shares, flags) if not f]
            without = [s for s, f in zip(shares, flags) if f]
            key = (season, team, None if pos != pos else pos, pid)
            expected[key] = (leader, len(with_l), np.mean(with_l) if with_l else None,
                             len(without), np.mean(without) if without else None)
    assert len(got) == len(expected)
    for r in got.itertuples():
        pos = None if r.position is None or r.position != r.position else r.position
        e = expected[(r.season, r.team, pos, r.player_id)]
        assert (r.leader_id, r.games_with_leader, r.games_leader_out) == (e[0], e[1], e[3])
        for a, b in ((r.share_with_leader, e[2]), (r.share_leader_out, e[4])):
            assert (a is None or a != a) if b is None else a == pytest.approx(b)


def test_slice_filters_and_name_search(spark, kpis_and_injuries):
    kpis, _ = kpis_and_injuries
    row = kpis.where(F.col("position").isNotNull()).orderBy("game_id", "player_id").first()
    sliced = analytics.slice_facts(kpis, row.season, row.week, row.position, row.player_id)
    assert sliced.count() >= 1
    assert sliced.where((F.col("week") != row.week) | (F.col("position") != row.position)
                        | (F.col("player_id") != row.player_id)).count() == 0
    name = row.player_name
    upper = analytics.find_player(kpis, name.upper()).collect()
    assert (row.player_id, name) in {(r.player_id, r.player_name) for r in upper}
    everyone = analytics.find_player(kpis, "").count()
    named = kpis.where(F.col("player_name").isNotNull()).select("player_id", "player_name")
    assert everyone == named.distinct().count()


def test_role_yardage_for_one_role(spark):
    # Three made-up rushes by one player in one game, one without yardage.
    rows = [{"game_id": "G", "play_id": float(i), "season": 2021, "week": w, "season_type": "REG",
             "posteam": "AAAA", "rush": 1.0, "rusher_player_id": "p1",
             "rusher_player_name": "P.One", "rushing_yards": y}
            for i, (w, y) in enumerate([(1, 5.0), (1, None), (2, float("nan"))])]
    got = players.role_yardage_counts(make_plays(spark, rows), ["rusher"]).collect()
    assert [(r.role, r.plays_with_yards, r.yards) for r in got] == [("rusher", 1, 5.0)]


def test_points_distribution_by_player(spark, kpis_and_injuries):
    kpis, _ = kpis_and_injuries
    got = analytics.points_distribution(kpis, by="player_id", width=10).toPandas()
    weekly = analytics.weekly_points(kpis, by_position=False).toPandas()
    weekly["bin"] = np.floor(weekly.points.round(9) / 10) * 10
    expected = weekly.groupby(["season", "player_id", "bin"]).size()
    assert len(got) == len(expected)
    assert got.totals.sum() == len(weekly)


def test_volume_outliers_add_up_to_nothing(spark, mid_dir):
    from huddle.plans import jobs
    out = jobs.volume_outliers(spark, mid_dir).toPandas()
    for _, season in out.groupby("season"):
        slope, start = np.polyfit(season.targets.astype(float), season.total_points, 1)
        assert np.allclose(season.expected_points, start + slope * season.targets)
        assert abs(season.surplus.sum()) < 1e-6


def test_game_log_is_ordered(spark, mid_dir):
    from huddle.plans import jobs
    rows = [(r.game_id, r.team) for r in jobs.team_game_log(spark, mid_dir).collect()]
    assert rows and rows == sorted(rows)


def test_rebuilt_warehouse_counts_every_table_and_repeats(spark, small_dir, scratch):
    from huddle.plans import storage_jobs
    first = sorted(map(tuple, storage_jobs.rebuild_warehouse(spark, small_dir, scratch).collect()))
    assert len({name for name, *_ in first}) == 6
    assert sorted(map(tuple, storage_jobs.rebuild_warehouse(spark, small_dir, scratch).collect())) == first
