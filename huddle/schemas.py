"""Fixed column types for every raw dataset, in feed column order.

Feeds infer types per file, so the same column can arrive as ``int64`` in one
season and ``double`` or Arrow ``null`` in another. Every reader conforms input
to these schemas so all seasons unite cleanly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "long": T.LongType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Play-by-play feed, 79 columns.
PLAYS = _schema(
    "game_id string, play_id double, old_game_id long, home_team string, away_team string, "
    "season_type string, week long, season long, posteam string, posteam_type string, "
    "defteam string, yardline_100 double, game_date string, quarter_seconds_remaining double, "
    "half_seconds_remaining double, game_seconds_remaining double, qtr double, down double, "
    "time string, ydstogo double, desc string, play_type string, yards_gained double, "
    "shotgun double, pass_location string, run_location string, air_yards double, "
    "yards_after_catch double, field_goal_result string, extra_point_result string, "
    "td_team string, td_player_name string, td_player_id string, total_home_score double, "
    "total_away_score double, posteam_score double, defteam_score double, "
    "score_differential double, ep double, epa double, yac_epa double, air_epa double, "
    "incomplete_pass double, interception double, fumble_lost double, qb_hit double, "
    "rush_attempt double, pass_attempt double, sack double, touchdown double, "
    "pass_touchdown double, rush_touchdown double, fumble double, complete_pass double, "
    "penalty double, passer_player_id string, passer_player_name string, passing_yards double, "
    "receiver_player_id string, receiver_player_name string, receiving_yards double, "
    "rusher_player_id string, rusher_player_name string, rushing_yards double, "
    "interception_player_id string, cp double, cpoe double, time_of_day string, "
    "stadium_id string, game_stadium string, roof string, weather string, pass double, "
    "rush double, special double, first_down double, drive double, goal_to_go double, "
    "loaded_at timestamp")

# Corrections feed: the play columns plus the kind of change.
PLAY_REVISIONS = T.StructType(PLAYS.fields + [T.StructField("change_type", T.StringType(), True)])

SCHEDULES = _schema(
    "game_id string, season long, game_type string, week long, gameday string, weekday string, "
    "gametime string, old_game_id long, away_team string, away_score double, home_team string, "
    "home_score double, location string, result double, total double, overtime double, "
    "div_game double, roof string, surface string, stadium_id string, stadium string, "
    "away_coach string, home_coach string, spread_line double")

ROSTERS = _schema(
    "season long, team string, position string, status string, full_name string, "
    "first_name string, last_name string, birth_date string, height string, college string, "
    "high_school string, gsis_id string, espn_id string, sportradar_id string, yahoo_id string, "
    "rotowire_id string, pff_id string, pfr_id string, fantasy_data_id string, years_exp long, "
    "headshot_url string")

INJURIES = _schema(
    "season long, game_type string, team string, week long, gsis_id string, position string, "
    "full_name string, first_name string, last_name string, report_primary_injury string, "
    "report_secondary_injury string, report_status string, practice_primary_injury string, "
    "practice_secondary_injury string, practice_status string, date_modified timestamp")

PLAY_CREDITS = _schema(
    "game_id string, play_id double, old_game_id long, season long, solo_tackle_1_player_id string, "
    "solo_tackle_2_player_id string, assist_tackle_1_player_id string, assist_tackle_2_player_id string, "
    "sack_player_id string, half_sack_1_player_id string, half_sack_2_player_id string, "
    "qb_hit_1_player_id string, qb_hit_2_player_id string, kicker_player_id string, punter_player_id string, "
    "kickoff_returner_player_id string, punt_returner_player_id string, kick_distance double, "
    "return_yards double, touchback double, loaded_at timestamp")

VENUES = _schema(
    "stadium_id string, stadium string, city string, roof string, surface string, "
    "capacity long, opened long, latitude double, longitude double")

# The stored player fact table.
PLAYER_GAME_KPIS = _schema(
    "fantasy_points_ppr double, player_name string, player_id string, game_id string, team string, "
    "season long, week long, game_rush_tds long, game_rush_yards double, game_rush_attempts long, "
    "avg_play_rush_epa double, rush_fumbles_lost double, game_rec_yards double, game_rec_tds long, "
    "game_recs double, game_targets long, avg_play_rec_epa double, avg_play_rec_yac_epa double, "
    "rec_fumbles_lost double, game_pass_yards double, game_pass_tds long, game_pass_attempts long, "
    "game_pass_completions double, avg_pass_play_epa double, avg_air_epa double, avg_cpoe double, "
    "game_ints double, pass_fumbles_lost double, position string, opp_team string, "
    "rec_target_share double, rush_attempt_share double")

# How often each day's delivery brought a play.
PLAY_DELIVERIES = _schema("game_id string, play_id double, season long, load_day date, rows long")

# The stored dashboard reports.
REPORTS = {
    "points_by_week_position": _schema(
        "season long, week long, position string, season_total boolean, points double"),
    "points_distribution": _schema("season long, grp string, bin_start double, totals long"),
    "week_over_week_points": _schema(
        "player_id string, season long, week long, points double, prev_week long, prev_points double, change double"),
    "points_vs_target_share": _schema(
        "player_id string, season long, games long, total_points double, targets long, mean_target_share double"),
}

SCHEMAS = {
    **REPORTS,
    "player_game_kpis": PLAYER_GAME_KPIS,
    "play_deliveries": PLAY_DELIVERIES,
    "plays": PLAYS,
    "play_revisions": PLAY_REVISIONS,
    "play_credits": PLAY_CREDITS,
    "schedules": SCHEDULES,
    "rosters": ROSTERS,
    "injuries": INJURIES,
    "venues": VENUES,
}

# First season each dataset is published for; earlier seasons are never loaded.
FIRST_SEASON = {"plays": 1999, "rosters": 1999, "schedules": 1999, "injuries": 2009}

# The play columns that row-level play outputs (dedupe, merge, samples, lake
# read-backs) report, in output order.
PLAY_OUTPUT_COLUMNS = [
    "game_id", "play_id", "old_game_id", "season", "week", "season_type", "game_date",
    "stadium_id", "posteam", "defteam", "play_type", "desc", "weather", "yards_gained", "epa",
    "cpoe", "passer_player_id", "passer_player_name", "pass", "drive", "goal_to_go", "loaded_at",
]
