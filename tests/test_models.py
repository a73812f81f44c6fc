"""Learned models: held-out accuracy and internal consistency."""

from __future__ import annotations

import math

import numpy as np

from huddle.operators import models, players, teams
from huddle.sources.feeds import read_feed


def auc(labels, scores) -> float:
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def facts(spark, data_dir):
    plays = read_feed(spark, data_dir, "plays")
    return players.player_game_kpis(plays, read_feed(spark, data_dir, "rosters"),
                                    teams.team_game_stats(plays))


def test_win_probability_beats_chance_on_held_out_games(spark, mid_dir):
    out = models.win_probability(read_feed(spark, mid_dir, "plays"),
                                 read_feed(spark, mid_dir, "schedules")).toPandas()
    assert out.held_out.any() and not out.held_out.all()
    out = out[out.held_out]
    assert len(out) > 100
    out = out[out.home_win.notna()]
    assert auc(out.home_win.values, out.home_win_prob.values) > 0.7


def test_completion_probability_is_calibrated(spark, mid_dir):
    out = models.completion_probability(read_feed(spark, mid_dir, "plays")).toPandas()
    assert out.completion_prob.between(0, 1).all()
    out = out[out.held_out & out.complete_pass.notna()]
    y, p = out.complete_pass.values, out.completion_prob.values
    assert abs(p.mean() - y.mean()) < 0.05
    base = y.mean()
    ll = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    ll0 = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert ll <= ll0 + 0.02


def test_forecast_beats_last_week(spark, mid_dir):
    out = models.next_week_forecast(facts(spark, mid_dir),
                                    read_feed(spark, mid_dir, "injuries")).toPandas()
    latest = out[out.next_points.isna()]
    assert latest.groupby(["player_id", "season"]).size().eq(1).all() and latest.forecast_points.notna().all()
    assert len(latest) == len(out[["player_id", "season"]].drop_duplicates())
    out = out[out.held_out & out.next_points.notna()]
    assert len(out) > 50
    mae = np.mean(np.abs(out.forecast_points - out.next_points))
    naive = np.mean(np.abs(out.naive_forecast - out.next_points))
    assert mae <= naive
    assert (out[out.ruled_out].forecast_points == 0).all()


def test_clusters_assign_nearest_centre(spark, mid_dir):
    out = models.archetype_clusters(facts(spark, mid_dir), k=4).toPandas()
    assert set(out.cluster) <= {0, 1, 2, 3}
    feats = out[models.ARCHETYPE_FEATURES].values
    z = (feats - feats.mean(axis=0)) / np.where(feats.std(axis=0, ddof=1) > 0,
                                                 feats.std(axis=0, ddof=1), 1)
    centres = np.vstack([z[out.cluster.values == c].mean(axis=0) for c in range(4)
                         if (out.cluster.values == c).any()])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == out.cluster.values).mean() > 0.95
    assert (out.distance >= 0).all()
