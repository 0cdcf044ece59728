"""Calendar fields.  Report weeks run Tuesday to Monday."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Spark's dayofweek(): Sunday = 1 ... Saturday = 7; the report week starts on Tuesday.
WEEK_START_DAYOFWEEK = 3


def week_start(date_col: Column, start_dayofweek: int = WEEK_START_DAYOFWEEK) -> Column:
    """The first day of the week holding ``date_col``."""
    return F.date_sub(date_col, F.pmod(F.dayofweek(date_col) - start_dayofweek, 7))


def iso_weekday(ts_col: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(ts_col) + 1


def month_start(ts_col: Column) -> Column:
    return F.trunc(F.to_date(ts_col), "month")


def as_date(value) -> Column:
    """A report date given as a ``datetime.date`` or as a date Column (for
    example a scalar subquery over the data)."""
    return value if isinstance(value, Column) else F.lit(value).cast("date")
