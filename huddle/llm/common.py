"""What the text operators share: adding computed columns, word caches and row numbers."""

from __future__ import annotations

import ctypes
import gc
import os
import re
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huddle import session
from huddle.session import stored

BATCH_CONF, USUAL_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"

#: Number that tells the rows of one table apart, whatever their other columns hold.
ROW = "__row"

_BEFORE_SPACE = re.compile(r"(?<=\S)(?=\s)")


def prepare_python(spark: SparkSession) -> None:
    """Prepare the session for functions that read whole texts in Python.

    Unless it has a limit of its own, Arrow batches get at most ``TEXT_ROWS`` rows: whole texts are
    long, and a task holds several copies of a batch.
    """
    session.ship_package(spark)
    if spark.conf.get(BATCH_CONF) == USUAL_ROWS:
        spark.conf.set(BATCH_CONF, TEXT_ROWS)


_KEPT: dict[tuple, object] = {}


def kept(make: Callable, *args):
    """What ``make(*args)`` gives, kept in a Python worker for all its tasks until it needs another.

    Tools that remember words are large, and workers live on from one operator to the next, so the old
    tool goes before the new one is made.
    """
    wanted = (make, *args)
    if wanted not in _KEPT:
        free_kept()
        _KEPT[wanted] = make(*args)
        trim_memory()
    return _KEPT[wanted]


def free_kept() -> None:
    """Drop what ``kept`` holds; for tasks that need none of it."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()
    trim_memory()


def trim_memory() -> None:
    """Return freed memory to the system, which a Python worker would otherwise keep as long as it lives."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # not every system's C library can
        ctypes.CDLL(None).malloc_trim(0)


def add_columns(docs: DataFrame, compute: Callable, schema: str, *inputs: str) -> DataFrame:
    """``docs`` with the columns of ``schema`` added, computed from ``inputs`` in Arrow batches.

    ``compute`` takes and gives an iterator, so what it sets up serves a whole task. A column of
    ``docs`` that has the name of a new one is replaced.
    """
    prepare_python(docs.sparkSession)
    kind = T._parse_datatype_string(schema)
    new = {name.lower() for name in kind.fieldNames()}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    made = F.pandas_udf(compute, kind)(*[F.col(f"`{c}`") for c in inputs]).alias("__made")
    return docs.select(*kept, made).select(*kept, "__made.*")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in the column ``ROW``; a table that has it stays as it is.

    The table is written to the shared folder, because Spark may number rows otherwise each time it
    computes them.
    """
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def number_by_file(table: DataFrame) -> DataFrame:
    """``table`` with a number for each row in the column ``ROW``, from its file and its place there.

    So the texts need not be written again, as ``numbered`` does. The table must be one just read from
    Parquet files: rows derived from it could share a place.
    """
    place = table.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    names = sorted(r[0] for r in place.select("__file").distinct().collect())
    files = table.sparkSession.createDataFrame(list(enumerate(names)), "__number long, __file string")
    return place.join(F.broadcast(files), "__file").select(
        *[F.col(f"`{c}`") for c in table.columns], (F.shiftleft("__number", 40) + F.col("__at")).alias(ROW))


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered table ``docs`` without the rows whose numbers ``dropped`` lists.

    The list is stored first, so that Spark knows its size and moves the texts only if it is large.
    """
    return docs.join(stored(dropped.select(ROW), "dropped"), ROW, "left_anti").drop(ROW)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's file, to be sent to tasks; folder: TOKENIZER_DIR if not given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each cut where white space begins."""
    start = 0
    while len(text) - start > size and (cut := _BEFORE_SPACE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class WordCache(dict):
    """Remembers what ``make`` gives for a word; ``trim`` empties it once it holds too much."""

    def __init__(self, make: Callable, most_chars: int = 1 << 22):
        super().__init__()
        self.make, self.most_chars, self.chars = make, most_chars, 0

    def __missing__(self, word: str):
        value = self[word] = self.make(word)
        self.chars += len(word)
        return value

    def trim(self) -> None:
        if self.chars > self.most_chars:
            self.clear()
            self.chars = 0
