"""Reusable Column expressions (all JVM-side, no Python UDFs)."""

from huddle.functions.expressions import (
    calendar_day,
    fantasy_points_ppr,
    nan_to_null,
    position_unit,
    ratio,
    utc_midnight,
    without_nan,
)
