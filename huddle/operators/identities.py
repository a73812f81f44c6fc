"""Which roster rows are the same player, across the id systems that name players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.graphs import connected

#: Rows that share one of these ids are one player.
MATCHED = ["gsis_id", "espn_id", "sportradar_id"]
LISTED = [*MATCHED, "yahoo_id", "fantasy_data_id"]


def match_player_ids(rosters: DataFrame) -> DataFrame:
    """One row per player: all ids and names of the roster rows that shared ids connect.

    Chains of rows count however long they are. Blank ids are missing ones; rows without any of the
    matched ids are left out.
    """
    rows = rosters.select("season", "full_name", *[F.when(F.col(c).rlike(r"\S"), F.col(c)).alias(c) for c in LISTED])
    ids = F.array_compact(F.array(*[F.concat(F.lit(f"{c} "), F.col(c)) for c in MATCHED]))
    rows = rows.withColumn("ids", ids).where(F.size("ids") > 0).withColumn("a", F.col("ids")[0])
    players = connected(rows.select("a", F.explode("ids").alias("b")))
    values = lambda c: F.array_sort(F.collect_set(c)).alias(f"{c}s")
    return (rows.join(players.withColumnRenamed("node", "a"), "a").groupBy("root").agg(
        *map(values, LISTED), values("full_name"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count("*").alias("entries"), F.count_if(F.col("gsis_id").isNull()).alias("entries_without_id"))
        .drop("root"))
