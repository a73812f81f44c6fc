"""Staging: the typed, cleaned views the facts read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions.expressions import position_unit, utc_midnight, without_nan
from huddle.schemas import ROSTERS

STAGED_PLAY_OUTPUT = [
    "game_id", "play_id", "old_game_id", "season", "week", "season_type", "game_date",
    "stadium_id", "posteam", "defteam", "play_type", "desc", "weather", "yards_gained", "epa",
    "cpoe", "passer_player_id", "passer_player_name", "pass", "loaded_at", "DRIVE", "goal_to_go",
    "game_timestamp",
]


def stage_plays(raw: DataFrame) -> DataFrame:
    """All play columns with NaN cleared, ``drive`` as ``DRIVE decimal(38,9)``,
    ``goal_to_go`` as a truncated bigint, and ``game_timestamp`` (game_date at
    midnight UTC). No filter; an invalid game_date fails the job."""
    clean = without_nan(raw)
    kept = [F.col(f"`{c}`") for c in clean.columns if c not in ("drive", "goal_to_go")]
    return clean.select(
        *kept,
        F.col("drive").cast("decimal(38,9)").alias("DRIVE"),
        F.col("goal_to_go").cast("bigint").alias("goal_to_go"),
        utc_midnight("game_date").alias("game_timestamp"),
    )


def stage_rosters(raw: DataFrame) -> DataFrame:
    """The 21 identity, biography and id columns; no de-duplication."""
    return raw.select([F.col(f.name) for f in ROSTERS.fields])


def stage_injuries(raw: DataFrame) -> DataFrame:
    """Every injury column plus ``off_def``, the unit of the reported position."""
    return raw.withColumn("off_def", position_unit("position"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view other jobs read by name; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def game_index(plays: DataFrame) -> DataFrame:
    """Each (game_id, season, week) once, over all season types."""
    return plays.select("game_id", "season", "week").distinct()
