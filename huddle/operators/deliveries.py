"""One stored table of plays that grows with each day's delivery, and a log of what each one changed.

The lake holds ``plays``, each in its latest version, and ``play_deliveries``, which tells how often a day
brought a play. A delivery counts as brought in once the second lists it. A run that stops before that is
repeated by the next one, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.operators.quality import PLAY_KEY, dedupe_plays
from huddle.sources import lake as lk

INDEX = "play_deliveries"


def _utc_day(time: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def load_deliveries(plays: DataFrame, lake: str) -> DataFrame:
    """Bring the deliveries of ``plays`` that ``lake`` lacks into it and return its log.

    A day whose delivery has grown since it was brought in is brought in again. Only seasons that the new
    rows touch are written anew.
    """
    spark = plays.sparkSession
    dated = plays.withColumn("load_day", _utc_day("loaded_at"))
    index = lk.read_lake(spark, lake, INDEX)
    known = index.groupBy("load_day").agg(F.sum("rows").alias("rows"))
    days = dated.groupBy("load_day").agg(F.count("*").alias("rows")).join(known, ["load_day", "rows"], "left_anti")
    # one row per calendar day, so it is broadcast
    days = spark.createDataFrame(days.select("load_day").collect(), "load_day date")
    fresh = dated.join(F.broadcast(days), "load_day", "left_semi")
    stored = lk.read_lake(spark, lake, "plays")
    touched = fresh.select("season").union(stored.join(fresh, PLAY_KEY, "left_semi").select("season")).distinct()
    if seasons := [r["season"] for r in touched.collect()]:
        both = lk.read_lake(spark, lake, "plays", seasons).unionByName(fresh.select(plays.columns))
        lk.write_load(lk.prepare(dedupe_plays(both), "plays"), lake, "plays", replaces=seasons, in_place=True)
        brought = fresh.groupBy(*PLAY_KEY, "season", "load_day").agg(F.count("*").alias("rows"))
        before = lk.read_lake(spark, lake, INDEX, seasons).join(F.broadcast(days), "load_day", "left_anti")
        lk.write_load(before.select(brought.columns).unionAll(brought), lake, INDEX, replaces=seasons)
    return delivery_log(spark, lake)


def delivery_log(spark: SparkSession, lake: str) -> DataFrame:
    """Per day with a delivery: rows, plays that were new, plays that it brought again, and plays stored after it.

    The log is stored once for each state of the deliveries.
    """
    path = f"{lake}/delivery_log/{lk.last_load(spark, lake, INDEX) or 'none'}"
    if not lk.complete(spark, path):
        plays = lk.read_lake(spark, lake, INDEX).groupBy(*PLAY_KEY, "load_day").agg(F.sum("rows").alias("rows"))
        days = plays.groupBy("load_day").agg(F.sum("rows").alias("rows"), F.count("*").alias("plays"))
        first = plays.groupBy(*PLAY_KEY).agg(F.min("load_day").alias("load_day")).groupBy("load_day").agg(
            F.count("*").alias("new"))
        new = F.coalesce("new", F.lit(0))
        # the window holds one row per calendar day
        so_far = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
        log = days.join(first, "load_day", "left").select(
            "load_day", "rows", new.alias("new_plays"), (F.col("plays") - new).alias("replaced_plays"),
            F.sum(new).over(so_far).alias("stored_plays"))
        lk.store_table(log, path)
    return spark.read.schema("load_day date, rows long, new_plays long, replaced_plays long, stored_plays long").parquet(path)
