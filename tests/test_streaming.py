"""Streaming jobs: batching, restarts and equality with the batch tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from huddle.sources.feeds import read_feed

from helpers import spark_rows


def split_feed(spark, df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in a landing folder, oldest first."""
    os.makedirs(folder, exist_ok=True)
    chunks = df.withColumn("_p", F.pmod(F.xxhash64("game_id", "play_id", "loaded_at"),
                                        F.lit(parts)))
    paths = []
    for i in range(parts):
        out = os.path.join(folder, f"stage-{i}")
        chunks.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def land(paths: list[str], landing: str, upto: int) -> None:
    """Move the first ``upto`` staged files into the landing folder (a new arrival)."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"part-{i}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_snapshots_bound_what_a_live_table_reads(spark, small_dir, scratch):
    from huddle.streaming import live
    plays = read_feed(spark, small_dir, "plays")
    landing = os.path.join(scratch, "landing")
    land(split_feed(spark, plays, os.path.join(scratch, "staged"), 7), landing, 7)
    updates = live.scoreboard_updates(live.play_stream(spark, landing, max_files_per_trigger=1))
    log = os.path.join(scratch, "log")
    live.drain(live.start_changelog(updates, log, ["game_id"], f"{scratch}/check", snapshot_every=3))
    table = live.read_changelog(spark, log, ["game_id"], updates.schema)
    assert len(live._log_folders(spark, log)) <= 3
    assert spark_rows(table) == spark_rows(live.scoreboard_updates(plays))
