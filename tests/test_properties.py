"""Property tests on generated play sets (all rows made up for the tests).

Random plays with few teams, ids and names, NULL teams, repeated rows and
several defending teams per game stress the row multiplicities of the team
and player tables, which are checked against the DuckDB statements, and
their independence from partitioning and post-season rows.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from huddle.operators import players, teams
from huddle.plans import sql

from helpers import duck_rows, make_plays, make_rosters, spark_rows

TEAMS = ["AAAA", "BBBB", "CCCC", None]
IDS = ["p1", "p2", "p3", "p4"]
NAMES = {"p1": ["A.One", "Al.One"], "p2": ["B.Two"], "p3": ["C.Three"], "p4": ["D.Four"]}

flag = st.sampled_from([0.0, 1.0])
maybe_id = st.one_of(st.none(), st.sampled_from(IDS))
maybe_yards = st.one_of(st.none(), st.integers(-5, 40).map(float), st.just(float("nan")))


@st.composite
def play(draw, n):
    posteam = draw(st.sampled_from(TEAMS))
    defteam = draw(st.sampled_from(TEAMS))
    passer, receiver, rusher = draw(maybe_id), draw(maybe_id), draw(maybe_id)
    row = {"game_id": draw(st.sampled_from(["G1", "G2"])), "play_id": float(n),
           "season": 2021, "week": draw(st.sampled_from([1, 2])),
           "season_type": draw(st.sampled_from(["REG", "REG", "REG", "POST"])),
           "home_team": "AAAA", "away_team": "BBBB", "game_date": "2021-09-12",
           "old_game_id": 1, "stadium_id": "S1", "posteam": posteam, "defteam": defteam,
           "pass": draw(flag), "rush": draw(flag), "special": draw(flag),
           "pass_attempt": draw(flag), "complete_pass": draw(flag), "interception": draw(flag),
           "sack": draw(flag), "qb_hit": draw(flag), "fumble": draw(flag),
           "fumble_lost": draw(flag),
           "passer_player_id": passer, "receiver_player_id": receiver, "rusher_player_id": rusher,
           "td_player_id": draw(maybe_id),
           "passing_yards": draw(maybe_yards), "receiving_yards": draw(maybe_yards),
           "rushing_yards": draw(maybe_yards),
           "epa": draw(st.one_of(st.none(), st.sampled_from([-1.0, 0.5, 2.0, float("nan")]))),
           "air_epa": draw(st.one_of(st.none(), st.sampled_from([0.25, -0.5]))),
           "yac_epa": draw(st.one_of(st.none(), st.sampled_from([0.25, -0.5]))),
           "cpoe": draw(st.one_of(st.none(), st.sampled_from([10.0, -4.0])))}
    for role, pid in (("passer", passer), ("receiver", receiver), ("rusher", rusher)):
        row[f"{role}_player_name"] = draw(st.sampled_from(NAMES[pid])) if pid else None
    return row


@st.composite
def play_sets(draw):
    size = draw(st.integers(1, 40))
    rows = [draw(play(i)) for i in range(size)]
    repeats = draw(st.lists(st.integers(0, size - 1), max_size=5))
    return rows + [dict(rows[i]) for i in repeats]


def roster(spark):
    # Made-up roster: p1 listed twice in 2021, p4 missing.
    rows = [{"season": 2021, "team": t, "gsis_id": g, "position": pos, "full_name": g,
             "first_name": g, "last_name": g}
            for t, g, pos in [("AAAA", "p1", "WR"), ("BBBB", "p1", "WR"), ("AAAA", "p2", "QB"),
                              ("AAAA", "p3", "RB")]]
    return make_rosters(spark, rows)


def check_against_sql(spark, plays, rosters, name, frame):
    folder = tempfile.mkdtemp(prefix="props-", dir=spark.conf.get("spark.checkpoint.dir"))
    plays.coalesce(1).write.parquet(os.path.join(folder, "plays.parquet"))
    rosters.coalesce(1).write.parquet(os.path.join(folder, "rosters.parquet"))
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("plays", "rosters"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    cols, expected = duck_rows(con, sql.statement(name))
    assert list(frame.columns) == cols
    assert spark_rows(frame) == expected


SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow, HealthCheck.data_too_large])


@SETTINGS
@given(rows=play_sets())
def test_team_table_matches_sql_on_random_plays(spark, rows):
    plays = make_plays(spark, rows)
    check_against_sql(spark, plays, roster(spark), "team_game_stats",
                      teams.team_game_stats(plays))


@SETTINGS
@given(rows=play_sets())
def test_player_table_matches_sql_on_random_plays(spark, rows):
    plays = make_plays(spark, rows)
    rosters = roster(spark)
    facts = players.player_game_kpis(plays, rosters, teams.team_game_stats(plays))
    check_against_sql(spark, plays, rosters, "player_game_kpis", facts)


@SETTINGS
@given(rows=play_sets(), parts=st.integers(1, 5))
def test_facts_ignore_partitioning_and_post_season(spark, rows, parts):
    plays = make_plays(spark, rows)
    rosters = roster(spark)
    base = spark_rows(players.player_game_kpis(plays, rosters, teams.team_game_stats(plays)))
    shuffled = plays.repartition(parts)
    assert spark_rows(players.player_game_kpis(shuffled, rosters,
                                               teams.team_game_stats(shuffled))) == base
    regular = plays.where("season_type = 'REG'")
    assert spark_rows(players.player_game_kpis(regular, rosters,
                                               teams.team_game_stats(regular))) == base


STAMPS = ["2021-09-12 20:00:00", "2021-09-13 08:00:00", "2021-09-20 08:00:00"]


@st.composite
def versioned_plays(draw):
    """Made-up plays and corrections with tied delivery times, deletes and repeats."""
    import datetime as dt
    keys = [("G1", 1.0), ("G1", 2.0), ("G2", 1.0), ("G2", 3.0)]

    def version(key, extra):
        row = {"game_id": key[0], "play_id": key[1], "season": 2021, "week": 1,
               "season_type": "REG", "home_team": "AAAA", "away_team": "BBBB",
               "game_date": "2021-09-12", "old_game_id": 1, "stadium_id": "S1",
               "loaded_at": dt.datetime.fromisoformat(draw(st.sampled_from(STAMPS))),
               "yards_gained": draw(st.sampled_from([None, 1.0, 5.0, float("nan")])),
               "posteam": draw(st.sampled_from(["AAAA", "BBBB", None])),
               "desc": draw(st.sampled_from(["run", "pass", None]))}
        row.update(extra)
        return row

    plays = [version(draw(st.sampled_from(keys)), {}) for _ in range(draw(st.integers(1, 8)))]
    plays += [dict(plays[0])] * draw(st.integers(0, 2))
    revs = [version(draw(st.sampled_from(keys + [("G3", 9.0)])),
                    {"change_type": draw(st.sampled_from(["update", "delete", "insert"]))})
            for _ in range(draw(st.integers(0, 8)))]
    return plays, revs


PLAY_QUERIES = ["team_passing_games", "team_rushing_games", "team_fumble_games",
                "team_pressure_games", "player_receiving_games", "player_rushing_games",
                "player_passing_games", "drive_summary", "team_play_tendencies",
                "role_yardage_counts", "scrimmage_yards", "red_zone_usage", "game_index",
                "points_vs_target_share", "weekly_position_rankings", "week_over_week_points",
                "top_fantasy_games", "team_season_summary"]


@settings(max_examples=4, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(rows=play_sets(), yardlines=st.lists(st.sampled_from([5.0, 15.0, 35.0, None]),
                                            min_size=50, max_size=50),
       downs=st.lists(st.sampled_from([1.0, 2.0, 3.0, None]), min_size=50, max_size=50))
def test_play_queries_match_sql_on_random_plays(spark, rows, yardlines, downs):
    from huddle.plans import jobs
    for i, r in enumerate(rows):
        r.update(yardline_100=yardlines[i % 50], down=downs[i % 50],
                 drive=float(i % 3) if i % 4 else None, touchdown=float(i % 2),
                 td_team=r["posteam"], yards_gained=r.get("rushing_yards"))
    folder = tempfile.mkdtemp(prefix="props-", dir=spark.conf.get("spark.checkpoint.dir"))
    make_plays(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "plays.parquet"))
    roster(spark).coalesce(1).write.parquet(os.path.join(folder, "rosters.parquet"))
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("plays", "rosters"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    for name in PLAY_QUERIES:
        frame = getattr(jobs, name)(spark, folder)
        cols, expected = duck_rows(con, sql.statement(name))
        assert list(frame.columns) == cols, name
        assert spark_rows(frame) == expected, name
