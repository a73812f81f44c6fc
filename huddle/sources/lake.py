"""The season-partitioned Parquet lake.

Layout: ``<lake>/<dataset>/load=<number>_<writer>_<kind>/season=<year>/part-*.parquet``. Every write, by
a batch job or a stream, is a load of its own, and it counts once Spark has marked it complete with
``_SUCCESS``. So what a stopped job leaves is never read, and a season that is being replaced stays
readable until its new load is complete. A load either ``adds`` rows or takes the place of all earlier
ones, of the seasons that ``replaces_2023_2024`` names or, with ``replaces_all``, of the dataset.

Jobs that write at the same time never share a folder. If they replace the same rows, the load that
comes last by name is the one that counts, and the others do no harm. Jobs whose result depends on what
is stored, such as a compaction or corrections, must have the dataset to themselves. Replaced loads stay
on disk, where a retention job can remove them once no reader uses them; nothing here deletes data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.functions.expressions import calendar_day
from huddle.schemas import FIRST_SEASON, SCHEMAS
from huddle.sources.feeds import conform

DATASETS = ["plays", "rosters", "schedules", "injuries"]
# Datasets whose NaN values are cleared on load (the others hold no doubles).
NAN_CLEARED = {"plays", "schedules"}
#: Stands for every season where a load says what it replaces.
ALL = "all"


def dataset_path(lake: str, dataset: str) -> str:
    return os.path.join(lake, dataset)


def lake_schema(dataset: str) -> T.StructType:
    """Stored schema: the feed columns with ``season`` moved last (the partition column)."""
    fields = [f for f in SCHEMAS[dataset].fields if f.name != "season"]
    return T.StructType(fields + [T.StructField("season", T.LongType(), True)])


def prepare(raw: DataFrame, dataset: str) -> DataFrame:
    """Conform raw rows to the dataset's fixed types (NaN to NULL where it applies)."""
    return conform(raw, SCHEMAS[dataset], clean_nan=dataset in NAN_CLEARED)


def _fs(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (works for any scheme)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _fs(spark, path)
    return bool(fs.exists(jvm_path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if it doesn't exist."""
    fs, jvm_path = _fs(spark, path)
    if not fs.exists(jvm_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory())


def complete(spark: SparkSession, path: str) -> bool:
    """Whether the write to ``path`` came to its end."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def files_version(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when any file at ``paths`` does: its name, time or size."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    told = files.select(F.xxhash64("path", "modificationTime", "length").alias("file"))
    row = told.agg(F.count("*").alias("n"), F.bit_xor("file").alias("all"), F.bit_xor(F.xxhash64("file")).alias("more")).first()
    return "".join(f"{(x or 0) & 0xFFFFFFFFFFFFFFFF:x}-" for x in row).rstrip("-")


def season_folders(spark: SparkSession, lake: str, dataset: str) -> dict[int, list[tuple[str, str]]]:
    """For each season of the dataset the partitions (load, season) that hold its current rows.

    A season that was replaced by nothing has none.
    """
    path, current = dataset_path(lake, dataset), {}
    for load in subfolders(spark, path):
        if not load.startswith("load=") or not complete(spark, f"{path}/{load}"):
            continue
        _, _, replaced = load.partition("_replaces_")
        if replaced == ALL:
            current = {}
        else:
            current |= {int(season): [] for season in replaced.split("_") if season}
        for folder in subfolders(spark, f"{path}/{load}"):
            season = folder.removeprefix("season=")
            if season.isdigit():
                current.setdefault(int(season), []).append((load.removeprefix("load="), season))
    return current


def lake_seasons(spark: SparkSession, lake: str, dataset: str) -> list[int]:
    """Seasons that were loaded (an empty list for a new lake)."""
    return sorted(season_folders(spark, lake, dataset))


def last_load(spark: SparkSession, lake: str, dataset: str) -> str | None:
    """Name of the dataset's latest complete load, be it an empty one."""
    path = dataset_path(lake, dataset)
    return next((x for x in reversed(subfolders(spark, path)) if x.startswith("load=") and complete(spark, f"{path}/{x}")), None)


def has_load(spark: SparkSession, lake: str, dataset: str) -> bool:
    """Whether any load of the dataset is complete, be it an empty one."""
    return last_load(spark, lake, dataset) is not None


WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _write_seasons_together(spark: SparkSession) -> None:
    """Let a task keep a file open for each of its seasons, unless the session has a limit of its own.

    Otherwise Spark sorts all rows by season first, and large tasks spill them to disk.
    """
    if int(spark.conf.get(WRITERS_CONF, "0")) == 0:
        spark.conf.set(WRITERS_CONF, "32")


def write_load(rows: DataFrame, lake: str, dataset: str, replaces: list[int] | str | None = None,
               batch: str | None = None, in_place: bool = False) -> None:
    """Write ``rows`` as one load, which takes effect as a whole.

    With ``replaces`` it takes the place of all rows of those seasons, or of the dataset if that is
    ALL; else it adds to them. Spark splits the rows of a season by size over as many tasks as they need.
    For that it moves every row, which ``in_place`` saves: each task then writes the rows it has, into a
    file per season. This suits rows that come straight from large files.
    """
    path = dataset_path(lake, dataset)
    numbers = [int(x[5:13]) for x in subfolders(rows.sparkSession, path) if x.startswith("load=")]
    replaced = [replaces] if replaces == ALL else sorted(replaces or [])
    kind = "replaces_" + "_".join(map(str, replaced)) if replaced else f"adds{batch or ''}"
    _write_seasons_together(rows.sparkSession)
    placed = rows if in_place else rows.hint("rebalance", F.col("season"))
    placed.write.partitionBy("season").parquet(f"{path}/load={max(numbers, default=0) + 1:08d}_{uuid.uuid4().hex[:8]}_{kind}")


def add_batch(batch: DataFrame, epoch_id: int, lake: str, dataset: str) -> None:
    """Add a micro-batch of a stream; one that is delivered again after a restart is left out."""
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    name, path = f"_{query}_{epoch_id}", dataset_path(lake, dataset)
    if not any(x.endswith(name) and complete(spark, f"{path}/{x}") for x in subfolders(spark, path)):
        write_load(batch, lake, dataset, batch=name)


def write_season(rows: DataFrame, lake: str, dataset: str, season: int) -> None:
    """Replace season ``season`` of ``dataset`` with those of ``rows`` (which may be empty)."""
    write_load(rows.where(F.col("season") == season), lake, dataset, replaces=[season])


def read_lake(spark: SparkSession, lake: str, dataset: str, seasons: list[int] | None = None
              ) -> DataFrame:
    """All or some seasons of a dataset, with its fixed column types and order."""
    path, schema = dataset_path(lake, dataset), SCHEMAS[dataset]
    folders = [f"{path}/load={load}/season={year}"
               for season, parts in season_folders(spark, lake, dataset).items()
               if seasons is None or season in seasons for load, year in parts]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(lake_schema(dataset)).option("basePath", path).parquet(*folders)
            .select([F.col(f"`{f.name}`") for f in schema.fields]))


def ingest_season(raw: DataFrame, lake: str, dataset: str, season: int) -> bool:
    """Load one season of a raw feed into the lake; False when nothing is loaded.

    Seasons before the dataset's first published season load nothing. Only
    rows of ``season`` are read (the predicate reaches the Parquet scan).
    """
    if season < FIRST_SEASON[dataset]:
        return False
    write_season(prepare(raw, dataset), lake, dataset, season)
    return True


def backfill_seasons(spark: SparkSession, raw: DataFrame, lake: str, dataset: str
                     ) -> DataFrame:
    """Load every season of ``raw`` the lake lacks, from the first season on.

    One load covers all missing seasons and takes effect as a whole, so a run
    stopped part way leaves no half-loaded season; a restart recomputes the
    same missing set and loads it once. Seasons already present are filtered
    out before the scan and never rewritten. Returns (dataset, season, rows)
    for the seasons loaded in this run.
    """
    present = lake_seasons(spark, lake, dataset)
    wanted = raw.where((F.col("season") >= FIRST_SEASON[dataset])
                       & ~F.col("season").isin(present))
    todo = [r["season"] for r in wanted.select("season").distinct().collect()]
    if not todo:
        return spark.createDataFrame([], "dataset string, season bigint, rows bigint")
    write_load(prepare(wanted, dataset), lake, dataset, replaces=todo)
    return (read_lake(spark, lake, dataset, todo).groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset).alias("dataset"), "season", "rows"))


def compact(spark: SparkSession, lake: str, dataset: str) -> DataFrame:
    """Rewrite every season that several loads make up as one: season, rows, files_before, files_after.

    The rows stay the same, repeats included. A run that was stopped has changed nothing, and the
    next one does its work. No stream may write to the dataset meanwhile.
    """
    def files(seasons: list[int]) -> dict[int, int]:
        return {s: len(read_lake(spark, lake, dataset, [s]).inputFiles()) for s in seasons}

    seasons = season_folders(spark, lake, dataset)
    before = files(list(seasons))
    if many := [s for s, parts in seasons.items() if len(parts) > 1]:
        write_load(read_lake(spark, lake, dataset, many), lake, dataset, replaces=many)
    after = files(list(seasons))
    counted = spark.createDataFrame([(s, before[s], after[s]) for s in seasons],
                                    "season long, files_before long, files_after long")
    rows = read_lake(spark, lake, dataset).groupBy("season").agg(F.count("*").alias("rows"))
    return rows.join(counted, "season").select("season", "rows", "files_before", "files_after")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _about_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def _qualified(spark: SparkSession, path: str) -> str:
    fs, jvm_path = _fs(spark, path)
    return str(fs.makeQualified(jvm_path)).rstrip("/")


def register_lake_tables(spark: SparkSession, lake: str, prefix: str = "lake_",
                         datasets: list[str] | None = None) -> DataFrame:
    """Expose each lake dataset as a named table read in place, partitioned by load and season.

    The tables point at the lake folders (nothing is copied); re-running picks
    up what was loaded since and leaves out what was replaced. Returns the rows
    each table shows per season.
    """
    out = spark.createDataFrame([], "dataset string, season bigint, rows bigint")
    for dataset in datasets or DATASETS:
        path = dataset_path(lake, dataset)
        if not has_load(spark, lake, dataset):
            continue
        seasons = season_folders(spark, lake, dataset)
        name = f"{prefix}{dataset}"
        if spark.catalog.tableExists(name):
            about = _about_table(spark, name)
            if about.get("Type") != "EXTERNAL":
                raise ValueError(f"{name} is a table of its own, not one of a lake")
            if about["Location"].rstrip("/") != _qualified(spark, path):
                # it shows another lake; dropping an external table removes only its catalog entry
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(lake_schema(dataset))}, load string) "
                  f"USING parquet PARTITIONED BY (load, season) LOCATION '{path}'")
        shown = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        current = {f"load={load}/season={year}" for parts in seasons.values() for load, year in parts}
        for change, parts in (("ADD IF NOT EXISTS", current - shown), ("DROP IF EXISTS", shown - current)):
            specs = [f"PARTITION (load='{load[5:]}', season={season[7:]})"
                     for load, season in (p.split("/") for p in sorted(parts))]
            if specs:
                spark.sql(f"ALTER TABLE {name} {change} {(', ' if change.startswith('DROP') else ' ').join(specs)}")
        spark.catalog.refreshTable(name)
        out = out.unionByName(spark.table(name).groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
                              .select(F.lit(dataset).alias("dataset"), "season", "rows"))
    return out


def store_table(df: DataFrame, path: str) -> None:
    """Store ``df`` in full at ``path`` (replacing what was there)."""
    df.write.mode("overwrite").parquet(path)


def partition_plays_by_day(staged: DataFrame, path: str) -> None:
    """Store staged plays partitioned by game day, replacing the whole table.

    Spark splits a busy day by size, so that no single task writes it.
    """
    with_day = staged.withColumn("game_day", calendar_day("game_date"))
    (with_day.hint("rebalance", F.col("game_day"))
     .write.mode("overwrite").partitionBy("game_day").parquet(path))
