"""Column expressions shared by the staging, fact and dashboard jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _null_double() -> Column:
    return F.lit(None).cast(T.DoubleType())


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so sums and means skip it as they skip missing values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, _null_double())


def without_nan(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: every) double column.

    Only a projection, so unused columns are still pruned from the scan.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in doubles]
    if not targets:
        return df
    return df.withColumns({c: nan_to_null(c) for c in targets})


def _strict_date(text: Column, what: str) -> Column:
    parsed = F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")),
                                F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.isNull(), F.lit(None).cast(T.TimestampType())).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what} (want yyyy-MM-dd): "), text)),
    ).otherwise(parsed)


def utc_midnight(date_text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' text to that day's midnight in UTC, whatever the session zone.

    Text that is not a valid date fails the job instead of turning into NULL.
    """
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    return _strict_date(text, "game_date")


def utc_midnight_or_null(date_text: Column | str) -> Column:
    """Like ``utc_midnight`` but NULL for text that is not a valid date (for audits)."""
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def calendar_day(date_text: Column | str) -> Column:
    """The calendar date named by 'yyyy-MM-dd' text; invalid text fails the job.

    Taken from the text rather than from a timestamp so that the session time
    zone cannot shift the day.
    """
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    checked = _strict_date(text, "game_date")
    return F.when(checked.isNotNull(), F.to_date(text, "yyyy-MM-dd"))


def moment(text: Column | str) -> Column:
    """The time that ISO text names, UTC unless it says otherwise; NULL if it is not a date and a time."""
    text = F.col(text) if isinstance(text, str) else text
    # without a date, Spark would take a time as one of today
    dated = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    return F.when(dated, text.try_cast("timestamp"))


# Position codes by unit. Unlisted codes (and NULL) have no unit; PR counts as
# offence while KR counts as special teams.
DEFENCE_POSITIONS = ["LB", "CB", "S", "DT", "DE"]
OFFENCE_POSITIONS = ["G", "WR", "T", "RB", "TE", "C", "QB", "FB", "PR"]
SPECIAL_TEAMS_POSITIONS = ["K", "LS", "P", "KR"]


def position_unit(position: Column | str) -> Column:
    """'DEF', 'OFF' or 'ST' by exact, case-sensitive position code; NULL otherwise."""
    pos = F.col(position) if isinstance(position, str) else position
    return (F.when(pos.isin(DEFENCE_POSITIONS), F.lit("DEF"))
            .when(pos.isin(OFFENCE_POSITIONS), F.lit("OFF"))
            .when(pos.isin(SPECIAL_TEAMS_POSITIONS), F.lit("ST")))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL if either is NULL or the divisor is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def _z(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def fantasy_points_ppr() -> Column:
    """Point-per-reception fantasy score of a player-game fact row.

    Terms, added in this order with missing values as 0: pass yards / 25,
    4 per pass TD, -2 per interception, 6 per rush TD, rush yards / 10,
    1 per reception, receiving yards / 10, 6 per receiving TD, and -2 for each
    of the receiving, passing and rushing fumbles lost.
    """
    return (_z("game_pass_yards") / 25
            + _z("game_pass_tds") * 4
            + _z("game_ints") * -2
            + _z("game_rush_tds") * 6
            + _z("game_rush_yards") / 10
            + _z("game_recs")
            + _z("game_rec_yards") / 10
            + _z("game_rec_tds") * 6
            + _z("rec_fumbles_lost") * -2
            + _z("pass_fumbles_lost") * -2
            + _z("rush_fumbles_lost") * -2)
