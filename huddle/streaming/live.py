"""Streaming ingest and live aggregates over the play feed.

Progress is kept in a checkpoint, and what a micro-batch writes is named by its id, so a batch that
is delivered again after a restart never counts twice:

* Plays and corrections become loads of the lake (see ``huddle.sources.lake``), which batch jobs
  share. Corrections also replace the seasons they touch.
* Aggregates run in ``update`` mode with state kept in the checkpoint. Each micro-batch's changed
  rows go to a changelog. Now and then the current table is stored as a snapshot, and readers need
  only the newest snapshot and the batches after it.

No watermark is set: late rows are never dropped, and state stays one entry per
key (game, team-game, player-game or hour-game), which grows with games rather
than with plays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from huddle.functions.expressions import moment, nan_to_null
from huddle.operators import quality, teams
from huddle.operators.credits import DEFENSIVE_CREDITS
from huddle.operators.fantasy import play_credits
from huddle.schemas import PLAYS, PLAY_REVISIONS
from huddle.sources import lake as lk

EPOCH = "batch_epoch"


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source wants a directory
    or a pattern, not a bare file."""
    head, tail = os.path.split(path)
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def play_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                schema=PLAYS) -> DataFrame:
    """Plays (or corrections, with ``schema=PLAY_REVISIONS``) arriving as Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def revision_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return play_stream(spark, source, max_files_per_trigger, schema=PLAY_REVISIONS)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------------- ingest

def start_batches(stream: DataFrame, write, checkpoint: str, available_now: bool = True,
                  mode: str = "append") -> StreamingQuery:
    """Call ``write(batch, batch id)`` for every micro-batch."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest(stream: DataFrame, lake: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append newly delivered plays, typed and NaN-cleared, to the lake."""
    return start_batches(lk.prepare(stream, "plays"),
                         lambda batch, epoch_id: lk.add_batch(batch, epoch_id, lake, "plays"),
                         checkpoint, available_now)


# --------------------------------------------------------------- changelog

def _log_folders(spark: SparkSession, path: str) -> list[str]:
    """The newest complete snapshot and the batches after it."""
    known = {kind: [int(x.rpartition("=")[2]) for x in lk.subfolders(spark, f"{path}/kind={kind}")
                    if lk.complete(spark, f"{path}/kind={kind}/{x}")] for kind in ("snapshot", "batch")}
    last = max(known["snapshot"], default=-1)
    return ([f"{path}/kind=snapshot/{EPOCH}={last}"] * (last >= 0)
            + [f"{path}/kind=batch/{EPOCH}={e}" for e in sorted(known["batch"]) if e > last])


def changelog_sink(path: str, keys: list[str], snapshot_every: int = 50):
    """foreachBatch function that writes a batch's changed rows, and a snapshot now and then."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/kind=batch/{EPOCH}={epoch_id}")
        if epoch_id % snapshot_every == snapshot_every - 1:
            to = f"{path}/kind=snapshot/{EPOCH}={epoch_id}"
            if not lk.complete(batch.sparkSession, to):
                read_changelog(batch.sparkSession, path, keys, batch.schema).write.mode("overwrite").parquet(to)
    return write


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared
    folder) unless the session already chose a provider, so state larger than
    executor memory does not pressure the JVM heap."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if not current or current == default:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def start_changelog(aggregated: DataFrame, path: str, keys: list[str], checkpoint: str,
                    available_now: bool = True, snapshot_every: int = 50) -> StreamingQuery:
    use_rocksdb_state(aggregated.sparkSession)
    return start_batches(aggregated, changelog_sink(path, keys, snapshot_every), checkpoint, available_now,
                         "update")


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current table: per key, the row from the latest batch that changed it."""
    folders = _log_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    log = (spark.read.schema(T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())]))
           .option("basePath", path).parquet(*folders))
    values = [c for c in schema.names if c not in keys]
    latest = F.max_by(F.struct(*values), F.col(EPOCH))
    return (log.groupBy(*keys).agg(latest.alias("_v"))
            .select(*[F.col(k) if k in keys else F.col(f"_v.{k}").alias(k) for k in schema.names]))


# --------------------------------------------------------------- aggregates

def scoreboard_updates(stream: DataFrame) -> DataFrame:
    """Running score, last play and play count per game."""
    return stream.groupBy("game_id").agg(
        F.max("home_team").alias("home_team"),
        F.max("away_team").alias("away_team"),
        F.max(nan_to_null("total_home_score")).alias("home_score"),
        F.max(nan_to_null("total_away_score")).alias("away_score"),
        F.max(nan_to_null("play_id")).alias("last_play_id"),
        F.count(F.lit(1)).alias("plays"),
        F.max("loaded_at").alias("last_loaded_at"))


def player_points_updates(stream: DataFrame) -> DataFrame:
    return (play_credits(stream).groupBy("game_id", "player_id")
            .agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("plays")))


HOURLY_KEYS = ["window_start", "game_id"]


def hourly_updates(stream: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per (UTC hour of play time, game): rows and rows delivered late."""
    event = moment("time_of_day")
    late = F.col("loaded_at") > event + F.make_dt_interval(hours=F.lit(int(late_hours)))
    return (stream.where(event.isNotNull())
            .groupBy(F.window(event, "1 hour").start.alias("window_start"), "game_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count(F.when(late, 1)).alias("late_rows")))


def hourly_volume(per_game_hour: DataFrame) -> DataFrame:
    return per_game_hour.groupBy("window_start").agg(
        F.sum("plays").alias("plays"), F.count("game_id").alias("games"),
        F.sum("late_rows").alias("late_rows"))


def team_totals_updates(stream: DataFrame) -> DataFrame:
    return teams.team_play_totals(stream)


def credited_play_updates(plays: DataFrame, credits: DataFrame) -> DataFrame:
    """Each play with its defensive credits, both in their latest versions, whichever stream comes first.

    Either half is NULL until it arrives. The state holds whole rows, because these decide between versions
    of the same time.
    """
    version = lambda rows: F.struct("loaded_at", F.struct(*rows.columns).alias("row"))
    none = lambda rows: F.lit(None).cast(rows.select(version(rows).alias("v")).schema["v"].dataType)
    both = (plays.select(*quality.PLAY_KEY, version(plays).alias("play"), none(credits).alias("credit"))
            .unionAll(credits.select(*quality.PLAY_KEY, none(plays).alias("play"), version(credits).alias("credit"))))
    latest = both.groupBy(*quality.PLAY_KEY).agg(F.max("play").alias("play"), F.max("credit").alias("credit"))
    named = [c for c, *_ in DEFENSIVE_CREDITS if c in credits.columns]
    return latest.select(*quality.PLAY_KEY, *[f"play.row.{c}" for c in ("season_type", "season", "week", "interception_player_id")],
                         *[f"credit.row.{c}" for c in named])


# ----------------------------------------------------------- corrections

def start_revisions(stream: DataFrame, lake: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Bring incoming corrections into the lake's plays, which hold one row per play.

    Each batch is first added to the corrections kept in the lake. Then the seasons it names are
    replaced by a merge of their stored plays with all their corrections so far. So the result
    depends neither on order nor on batching, and a batch that is applied twice changes nothing.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lk.add_batch(batch, epoch_id, lake, "play_revisions")
        seasons = [r["season"] for r in batch.select("season").distinct().collect()]
        if seasons:
            merged = quality.apply_revisions(lk.read_lake(spark, lake, "plays", seasons),
                                             lk.read_lake(spark, lake, "play_revisions", seasons))
            lk.write_load(merged, lake, "plays", replaces=seasons, in_place=True)

    return start_batches(stream, apply, checkpoint, available_now)
