"""A hand-worked game: eleven plays whose team and player rows are known exactly."""

from __future__ import annotations

import pytest

from huddle.operators import players, teams

from helpers import make_plays, make_rosters

FLAGS = ["pass", "rush", "special", "pass_attempt", "complete_pass", "interception", "sack",
         "qb_hit", "fumble", "fumble_lost"]


def play(n, posteam, passer=None, receiver=None, rusher=None, yards=None, td=None, flags=(),
         game="G1", week=1, season_type="REG"):
    row = {f: 0.0 for f in FLAGS}
    for f in flags:
        row[f] = 1.0
    row["pass_attempt"] = row["pass"]
    defteam = {"AAA": "BBB", "BBB": "AAA"}.get(posteam)
    row.update(game_id=game, play_id=float(n), season=2021, week=week, season_type=season_type,
               home_team="AAA", away_team="BBB", posteam=posteam, defteam=defteam,
               game_date="2021-09-12", old_game_id=1, stadium_id="S1",
               passer_player_id=passer, passer_player_name=passer,
               receiver_player_id=receiver, receiver_player_name=receiver,
               rusher_player_id=rusher, rusher_player_name=rusher, td_player_id=td)
    if row["pass"] == 1 and yards is not None:
        row["passing_yards"] = float(yards)
        row["receiving_yards"] = float(yards)
    if row["rush"] == 1 and yards is not None:
        row["rushing_yards"] = float(yards)
    return row


def golden_rows():
    return [
        play(1, "AAA", "qb", "wr", yards=25, td="wr", flags=["pass", "complete_pass"]),
        play(2, "AAA", "qb", "wr", td="cb", flags=["pass", "interception"]),
        play(3, "AAA", "qb", "rb", yards=10,
             flags=["pass", "complete_pass", "fumble", "fumble_lost"]),
        play(4, "AAA", "qb", flags=["pass", "sack", "qb_hit"]),
        play(5, "AAA", "wr", "rb", yards=50, flags=["pass", "complete_pass"]),
        play(6, "AAA", rusher="rb", yards=20, td="rb", flags=["rush"]),
        play(7, "AAA", rusher="qb", yards=5, flags=["rush"]),
        play(8, "AAA", rusher="rb", yards=10, flags=["rush", "special"]),
        play(9, "BBB", rusher="hb", yards=30, flags=["rush"]),
        play(10, None),
        play(11, "AAA", "qb", "wr", yards=40, flags=["pass", "complete_pass"], game="G2",
             week=19, season_type="POST"),
    ]


def roster(spark, extra=()):
    rows = [{"season": 2021, "team": "AAA", "gsis_id": p, "position": pos, "full_name": p,
             "first_name": p, "last_name": p} for p, pos in [("qb", "QB"), ("wr", "WR"),
                                                             ("rb", "RB")]]
    return make_rosters(spark, rows + list(extra))


def facts(spark, rows, rosters=None):
    plays = make_plays(spark, rows)
    return players.player_game_kpis(plays, rosters if rosters is not None else roster(spark),
                                    teams.team_game_stats(plays))


def test_player_rows(spark):
    got = sorted((r.player_id, round(r.fantasy_points_ppr, 6), r.position, r.opp_team,
                  r.rec_target_share, r.rush_attempt_share)
                 for r in facts(spark, golden_rows()).collect())
    assert got == sorted([
        ("wr", 15.5, "WR", "BBB", 0.4, None),
        ("rb", 15.0, "RB", "BBB", 0.4, 1.0),
        ("qb", 5.9, "QB", "BBB", None, 0.5),
        ("hb", 3.0, None, None, None, None),
        ("wr", 2.0, "WR", "BBB", None, None),
    ])


def test_team_row(spark):
    rows = teams.team_game_stats(make_plays(spark, golden_rows())).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["team"], r["opp_team"], r["game_id"]) == ("AAA", "BBB", "G1")
    assert (r["team_pass_attempts"], r["team_pass_tds"], r["team_pass_completions"],
            r["team_passing_yards"], r["team_ints"]) == (5, 2, 3, 85, 1)
    assert (r["team_rush_attempts"], r["team_rush_tds"], r["team_rushing_yards"]) == (2, 1, 25)
    assert (r["team_fumbles"], r["team_fumbles_lost"], r["team_sacked"],
            r["team_qb_hit"]) == (1, 1, 1, 1)
    assert all(r[c] is None for c in r if c.startswith("opp_team_pass")
               or c == "opp_team_passing_yards" or c == "opp_team_ints")
    assert (r["opp_team_rush_attempts"], r["opp_team_rush_tds"],
            r["opp_team_rushing_yards"]) == (1, 0, 30)
    assert (r["opp_team_sacked"], r["opp_team_qb_hit"]) == (0, 0)


def test_two_spellings_multiply_rows(spark):
    rows = golden_rows()
    rows[7]["rusher_player_name"] = "R.B."
    rb = [r for r in facts(spark, rows).collect() if r.player_id == "rb"]
    assert len(rb) == 2
    assert all(r.game_rec_yards == 60 and r.game_targets == 2 for r in rb)


def test_repeated_roster_entry_doubles_rows(spark):
    extra = [{"season": 2021, "team": "CCC", "gsis_id": "rb", "position": "RB",
              "full_name": "rb", "first_name": "r", "last_name": "b"}]
    assert facts(spark, golden_rows(), roster(spark, extra)).count() == 6


def test_zero_team_attempts_give_null_share(spark):
    rows = golden_rows()
    for r in rows:
        r["pass_attempt"] = 0.0
    shares = [r.rec_target_share for r in facts(spark, rows).collect()]
    assert all(s is None for s in shares)


def test_pass_without_teams_makes_null_team_row(spark):
    rows = golden_rows() + [play(12, None, flags=["pass"])]
    got = teams.team_game_stats(make_plays(spark, rows)).where("team IS NULL").collect()
    assert len(got) == 1
    r = got[0].asDict()
    joined = [c for c in r if c.startswith("opp_team_") or c in (
        "team_rush_attempts", "team_rush_tds", "team_rushing_yards", "team_rushing_epa_play",
        "team_fumbles", "team_fumbles_lost", "team_sacked", "team_qb_hit")]
    assert all(r[c] is None for c in joined)


def test_mean_skips_null_and_nan(spark):
    rows = [play(i, "AAA", rusher="rb", yards=1, flags=["rush"]) for i in (1, 2, 3, 4)]
    for r, e in zip(rows, [1.0, None, 2.0, float("nan")]):
        r["epa"] = e
    got = players.player_rushing_games(make_plays(spark, rows)).collect()
    assert got[0].avg_play_rush_epa == pytest.approx(1.5)


def test_scrimmage_yards(spark):
    got = {(r.player_id, r.total_yards) for r in
           players.scrimmage_yards(make_plays(spark, golden_rows())).collect()}
    assert got == {("rb", 90.0), ("qb", None), ("wr", None), ("hb", None)}


def test_post_season_plays_change_nothing(spark):
    base = facts(spark, golden_rows()[:10]).collect()
    full = facts(spark, golden_rows()).collect()
    assert sorted(map(tuple, base), key=str) == sorted(map(tuple, full), key=str)
