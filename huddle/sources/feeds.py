"""Read raw feed tables with fixed column types."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle.functions.expressions import nan_to_null
from huddle.schemas import SCHEMAS
from huddle.session import ship_package

_NUMERIC = (T.DoubleType, T.LongType, T.IntegerType, T.FloatType, T.ShortType, T.ByteType,
            T.DecimalType)


def conform(df: DataFrame, schema: T.StructType, clean_nan: bool = False) -> DataFrame:
    """Give ``df`` exactly ``schema``: same column order and types.

    Absent columns become typed NULLs (an all-missing column may arrive as Arrow
    ``null`` or be left out), numeric text is read through ``try_cast`` so a
    stray 'NA' becomes NULL, and NaN is cleared before a cast to an integer
    type. With ``clean_nan`` every NaN in a double column becomes NULL.
    Columns that already have the right type pass through untouched, so the
    projection costs nothing and still lets Catalyst prune columns.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        target = field.dataType
        if field.name not in have:
            out.append(F.lit(None).cast(target).alias(field.name))
            continue
        col = F.col(f"`{field.name}`")
        source = have[field.name]
        if isinstance(source, (T.DoubleType, T.FloatType)):
            if clean_nan or not isinstance(target, (T.DoubleType, T.FloatType)):
                col = nan_to_null(col)
        if source != target:
            if isinstance(source, T.StringType) and isinstance(target, _NUMERIC):
                col = nan_to_null(col.try_cast(T.DoubleType())).cast(target)
            elif isinstance(source, T.NullType):
                col = F.lit(None).cast(target)
            else:
                col = col.cast(target)
        out.append(col.alias(field.name))
    return df.select(out)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw feed file or folder as delivered: Parquet, or CSV with a header
    row and 'NA' for missing values (every CSV column is read as text and typed
    by ``conform``)."""
    if path.endswith(".csv") or path.endswith(".csv.gz"):
        return spark.read.csv(path, header=True, nullValue="NA", inferSchema=False)
    return spark.read.parquet(path)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, clean_nan: bool = False) -> DataFrame:
    """Read a raw feed whose files may each have types and columns of their own.

    A folder whose files agree is one scan. Otherwise tasks find out which files have equal types. These
    are read together, and the parts are united once each has the types of ``schema``.
    """
    raw = read_raw(spark, path)
    files = raw.inputFiles()
    if len(files) < 2 or path.endswith((".csv", ".csv.gz")):
        return conform(raw, schema, clean_nan)
    try:
        return conform(spark.read.option("mergeSchema", "true").parquet(path), schema, clean_nan)
    except (PySparkException, Py4JJavaError) as failed:
        if "CANNOT_MERGE_SCHEMAS" not in str(failed):
            raise
    parts = [conform(spark.read.parquet(*group), schema, clean_nan) for group in files_by_type(spark, files)]
    return reduce(DataFrame.unionAll, parts)


def files_by_type(spark: SparkSession, files: list[str], files_per_task: int = 64) -> list[list[str]]:
    """Parquet files in groups with the same columns and types.

    Tasks read only the files' footers. A store that they can't open is left to Spark, file by file.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        from pyarrow import fs, parquet

        for batch in batches:
            kinds = []
            for file in batch["file"]:
                try:
                    store, path = fs.FileSystem.from_uri(file)
                    with store.open_input_file(path) as source:
                        kinds.append(str(parquet.read_schema(source).remove_metadata()))
                except (pa.ArrowException, OSError):
                    kinds.append(None)
            yield pd.DataFrame({"file": batch["file"], "kind": kinds})

    ship_package(spark)
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // files_per_task))
    alike: dict[str, list[str]] = {}
    for row in listed.mapInPandas(read, "file string, kind string").collect():
        kind = row["kind"] or spark.read.parquet(row["file"]).schema.json()
        alike.setdefault(kind, []).append(row["file"])
    return [sorted(group) for group in alike.values()]


def read_feed(spark: SparkSession, data_dir: str, name: str, clean_nan: bool = False) -> DataFrame:
    """Read raw table ``name`` (plays, play_revisions, schedules, rosters, injuries, venues)."""
    return read_typed(spark, table_path(data_dir, name), SCHEMAS[name], clean_nan)


class Feeds:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def plays(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "plays")

    def play_revisions(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "play_revisions")

    def play_credits(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "play_credits")

    def schedules(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "schedules")

    def rosters(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "rosters")

    def injuries(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "injuries")

    def venues(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, "venues")
