"""What a drive is worth: expected points by the situation on the field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions.expressions import nan_to_null
from huddle.operators.filters import regular_season
from huddle.session import ship_package

STATE = ["down", "distance", "zone"]


def drive_steps(unique_plays: DataFrame) -> DataFrame:
    """Each regular-season snap's situation, the points until the drive's next snap, and that one's situation.

    ``state`` and ``next_state`` are structs of down, distance to go and ten-yard zone; after a drive's last
    snap ``next_state`` is NULL. Plays before a drive's first snap, such as its kickoff, earn nobody points.
    """
    drive = ["game_id", "drive", "posteam"]
    down, to_go, yardline = map(nan_to_null, ("down", "ydstogo", "yardline_100"))
    distance = F.when(to_go < 4, "short").when(to_go > 7, "long").otherwise("medium")
    state = F.when(down.isNotNull() & to_go.isNotNull() & yardline.isNotNull(), F.struct(
        down.alias("down"), distance.alias("distance"), F.floor(yardline / 10).alias("zone")))
    points = (F.when(F.col("td_team") == F.col("posteam"), 6).otherwise(0)
              + F.when(F.col("field_goal_result") == "made", 3).otherwise(0)
              + F.when(F.col("extra_point_result") == "good", 1).otherwise(0))
    plays = (regular_season(unique_plays).where(nan_to_null("drive").isNotNull() & F.col("posteam").isNotNull())
             .select(*drive, "play_id", state.alias("state"), points.alias("points")))
    snap = F.count("state").over(Window.partitionBy(*drive).orderBy("play_id"))
    snaps = (plays.withColumn("snap", snap).where("snap > 0").groupBy(*drive, "snap")
             .agg(F.max("state").alias("state"), F.sum("points").alias("points")))
    following = F.lead("state").over(Window.partitionBy(*drive).orderBy("snap"))
    return snaps.select("state", "points", following.alias("next_state"))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [part for part in batches if len(part)]
    if not parts:
        return
    steps = pd.concat(parts, ignore_index=True)
    states = steps.groupby(STATE, as_index=False)[["snaps", "points"]].sum()
    place = {key: i for i, key in enumerate(states[STATE].itertuples(index=False, name=None))}
    n = states["snaps"].to_numpy(float)
    system = np.diag(n)
    goes_on = steps[steps["next_down"].notna()]
    for *keys, snaps in goes_on[[*STATE, *(f"next_{c}" for c in STATE), "snaps"]].itertuples(index=False, name=None):
        system[place[tuple(keys[:3])], place[tuple(keys[3:])]] -= snaps
    states["expected_points"] = np.linalg.solve(system, states["points"].to_numpy(float))
    yield states[[*STATE, "snaps", "expected_points"]]


def expected_drive_points(unique_plays: DataFrame) -> DataFrame:
    """Points an offence can expect from the rest of its drive, by down, distance and field position.

    Drives are a Markov chain over situations that ends with the drive. Spark counts the steps between
    situations. Their values fulfil one equation each and are solved together; the rules of the game
    keep them at a few hundred.
    """
    ship_package(unique_plays.sparkSession)
    counted = drive_steps(unique_plays).groupBy("state", "next_state").agg(
        F.count("*").alias("snaps"), F.sum("points").alias("points"))
    flat = counted.select("state.*", *[F.col(f"next_state.{c}").alias(f"next_{c}") for c in STATE], "snaps", "points")
    return flat.repartition(1).mapInPandas(
        _solve, "down double, distance string, zone long, snaps long, expected_points double")
