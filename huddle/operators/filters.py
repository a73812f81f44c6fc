"""Row filters shared by the team and player aggregates.

A NULL flag fails an equality test, so ``special = 0`` drops a NULL
``special`` just as SQL does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_regular_season() -> Column:
    return F.col("season_type") == "REG"


def regular_season(plays: DataFrame) -> DataFrame:
    """Regular-season plays only; the predicate reaches the Parquet scan."""
    return plays.where(is_regular_season())


def scrimmage_pass() -> Column:
    """A pass that is not a special-teams play (fakes are left out)."""
    return (F.col("special") == 0) & (F.col("pass") == 1)


def scrimmage_rush() -> Column:
    return (F.col("special") == 0) & (F.col("rush") == 1)


def has_possession() -> Column:
    return F.col("posteam").isNotNull()
