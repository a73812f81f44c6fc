"""Points by play, drives and names against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from huddle.operators import drives, fantasy, names
from huddle.plans import jobs

from helpers import make_plays, spark_rows


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_names_equal_comparing_all_pairs(spark):
    # invented names, some of them odd on purpose
    known = ["Jo Li", "Jo Lo", "JO LI", "Anna Marrowick", "Ana Marrowick", "Örn Ståhl", "Orn Stahl", "A", "", "Bo", "aaaaaa", "ababab"]
    listed = ["jo l", "Anna Marowick", "Ann Marrowik", "Orn Ståhl", "", "B", "bo", "aabaab", "nobody at all", "Anna  Marrowick", None, "bo"]
    rosters = spark.createDataFrame([(n, f"{i % 5}") for i, n in enumerate(known * 2)] + [(None, "9"), ("Bo", None)],
                                    "full_name string, gsis_id string")
    got = names.match_misspelt_names(spark.createDataFrame([(n,) for n in listed], "listed_name string"), rosters)
    wanted = set()
    for name in {n for n in listed if n is not None}:
        away = {k: distance(name.lower(), k.lower()) for k in known}
        least = min(away.values())
        wanted |= {(name, k, d) for k, d in away.items() if d == least <= 2}
    assert {tuple(r)[:3] for r in got.collect()} == wanted
    assert {r["full_name"]: r["player_ids"] for r in got.collect()}["Bo"] == ["1", "4"]


def test_defence_effects_equal_dense_least_squares(spark, mid_dir):
    credits = fantasy.play_credits(jobs.unique_plays(spark, mid_dir), ["game_id", "season", "defteam"])
    directory = jobs.player_directory(spark, mid_dir)
    lines = (credits.where("defteam is not null").groupBy("season", "game_id", "defteam", "player_id").agg(F.sum("points").alias("points"))
             .join(directory.where("position is not null").select(F.col("gsis_id").alias("player_id"), "position"), "player_id")).toPandas()
    got = {(r["season"], r["position"], r["opp_team"]): r for r in fantasy.defence_matchup_effects(credits, directory).collect()}
    assert set(got) == set(lines[["season", "position", "defteam"]].itertuples(index=False, name=None))
    for (season, position), part in lines.groupby(["season", "position"]):
        player, defence = part["player_id"].factorize()[0], part["defteam"].factorize()[0]
        teams, n = list(part["defteam"].unique()), player.max() + 1
        matrix = np.zeros((len(part), n + len(teams)))
        matrix[np.arange(len(part)), player] = matrix[np.arange(len(part)), n + defence] = 1
        effect = np.linalg.lstsq(matrix, part["points"].to_numpy(), rcond=None)[0][n:]
        linked = np.linalg.matrix_power(np.minimum(matrix.T @ matrix, 1) / len(matrix.T), 64)[n:, n:] > 0
        for i, team in enumerate(teams):
            row = got[season, position, team]
            assert row["effect"] == pytest.approx(effect[i] - effect[linked[i]].mean(), abs=1e-6)
            assert row["mean_points"] == pytest.approx(part["points"][defence == i].mean())
            assert row["games"] == part["game_id"][defence == i].nunique()


def test_drive_values_satisfy_their_equations(spark, mid_dir):
    plays = jobs.unique_plays(spark, mid_dir)
    values = {tuple(r)[:3]: r for r in drives.expected_drive_points(plays).collect()}
    earned: dict[tuple, list[float]] = {}
    for step in drives.drive_steps(plays).collect():
        rest = values[tuple(step["next_state"])]["expected_points"] if step["next_state"] else 0.0
        earned.setdefault(tuple(step["state"]), []).append(step["points"] + rest)
    assert set(earned) == set(values)
    for state, points in earned.items():
        assert values[state]["snaps"] == len(points)
        assert values[state]["expected_points"] == pytest.approx(np.mean(points), abs=1e-9)


def test_a_drive_earns_what_follows_its_snaps(spark):
    at = dict(game_id="g", season_type="REG", drive=1.0, posteam="AAAA")
    snap = lambda play, down, to_go, line, **more: dict(at, play_id=play, down=down, ydstogo=to_go, yardline_100=line, **more)
    plays = make_plays(spark, [
        dict(at, play_id=1.0, td_team="AAAA"),  # a return before the first snap counts for none
        snap(2.0, 1.0, 10.0, 75.0), snap(3.0, 2.0, 3.0, 68.0), snap(4.0, 1.0, 7.0, 7.0, td_team="AAAA"),
        dict(at, play_id=5.0, extra_point_result="good"),
        dict(snap(6.0, 1.0, 10.0, 75.0, td_team="BBBB"), drive=2.0),  # the defence scores
        dict(snap(7.0, 1.0, float("nan"), 75.0), drive=3.0)])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in drives.expected_drive_points(plays).collect()}
    assert got == {(1.0, "long", 7): (2, 3.5), (2.0, "short", 6): (1, 7.0), (1.0, "medium", 0): (1, 7.0)}


def test_nothing_comes_of_no_plays(spark, small_dir):
    none, directory = make_plays(spark, []), jobs.player_directory(spark, small_dir)
    credits = fantasy.play_credits(none, ["game_id", "season", "posteam", "defteam"])
    assert drives.expected_drive_points(none).isEmpty()
    assert fantasy.draft_value_board(credits, directory).isEmpty()
    assert fantasy.teammate_points_correlation(credits).isEmpty()
    assert fantasy.defence_matchup_effects(credits, directory).isEmpty()


def test_replacement_rank_beyond_the_players_counts_all_points(spark, small_dir):
    board = jobs.draft_value_board(spark, small_dir, {"QB": 10 ** 6})
    assert board.where("value != points or position != 'QB'").isEmpty() and not board.isEmpty()
    assert spark_rows(board.select(F.min("rank"))) == [(1.0,)]
