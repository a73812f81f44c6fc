"""Column expressions: position units, strict dates and NaN handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from huddle.functions.expressions import calendar_day, position_unit, utc_midnight
from huddle.sources.feeds import conform
from huddle.schemas import ROSTERS


def test_position_units(spark):
    df = spark.createDataFrame([("PR",), ("KR",), ("OLB",), ("qb",), (None,), (" WR",), ("LS",),
                                ("DE",)], "position string")
    got = [r.u for r in df.select(position_unit("position").alias("u")).collect()]
    assert got == ["OFF", "ST", None, None, None, None, "ST", "DEF"]


def test_game_timestamp_is_utc_midnight_in_any_zone(spark):
    df = spark.createDataFrame([("2021-09-12",)], "d string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(F.unix_seconds(utc_midnight("d")).alias("s"),
                        calendar_day("d").cast("string").alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.s == 1631404800
    assert row.day == "2021-09-12"


def test_invalid_game_date_fails(spark):
    # Deliberately malformed date text, made up for the test.
    df = spark.createDataFrame([("2021-02-30",)], "d string")
    with pytest.raises(Exception):
        df.select(utc_midnight("d")).collect()


def test_conform_fixes_drifting_types(spark):
    # Two made-up seasons whose feeds inferred different types.
    a = spark.createDataFrame([(2020, 5, "x")], "season long, years_exp int, team string")
    b = spark.createDataFrame([(2021.0, float("nan"))], "season double, years_exp double")
    both = conform(a, ROSTERS, clean_nan=True).unionByName(conform(b, ROSTERS, clean_nan=True))
    assert both.schema == ROSTERS
    rows = sorted(both.select("season", "years_exp", "team").collect())
    assert [tuple(r) for r in rows] == [(2020, 5, "x"), (2021, None, None)]
