"""Comparison helpers: run a DuckDB statement over the same tables and compare."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["plays", "play_revisions", "play_credits", "schedules", "rosters", "injuries", "venues"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal,)):
        return round(float(v), 6)
    if isinstance(v, float):
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        text = pd.Timestamp(v)
        return (text.tz_convert("UTC").tz_localize(None) if text.tzinfo else text).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_cell(x) for x in v.tolist())
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rows_of(rel.fetchall())


DUCK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "INTEGER": "int",
              "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp",
              "TIMESTAMP": "timestamp", "DATE": "date", "DECIMAL(38,9)": "decimal(38,9)",
              "VARCHAR[]": "array<string>", "HUGEINT": "bigint"}


def duck_types(con, sql: str) -> list[str]:
    return [DUCK_TYPES.get(str(t), str(t)) for t in con.sql(sql).types]


def assert_same(df, con, sql: str, name: str = "") -> None:
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == cols, f"{name}: columns {df.columns} != {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == duck_types(con, sql), f"{name}: types {spark_types}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{name}: {len(got)} rows != {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"{name}: {a} != {b}"


def make_plays(spark, rows: list[dict]):
    """A plays frame with the feed's schema; unspecified columns are NULL."""
    from huddle.schemas import PLAYS
    names = [f.name for f in PLAYS.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, PLAYS)


def make_rosters(spark, rows: list[dict]):
    from huddle.schemas import ROSTERS
    names = [f.name for f in ROSTERS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ROSTERS)
