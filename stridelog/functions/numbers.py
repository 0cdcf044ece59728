"""Parsing measure texts into doubles.

Each parser works on text that was stripped once into its own column, so
the regular expressions run once per value; the checks that follow only
reference that column."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec, functions as F

from .text import strip

# A plain decimal number: optional sign, digits with at most one point,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INF = float("inf")


def measure_text(col: Column) -> Column:
    """Text of a core measure: decimal commas become points, edges stripped."""
    return strip(F.replace(col, F.lit(","), F.lit(".")))


def plain_text(col: Column) -> Column:
    """Text of an optional measure (no comma repair), edges stripped."""
    return strip(col)


def read_decimal(text: Column) -> Column:
    """A stripped text read as a double when it is a plain decimal number."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def finite(value: Column) -> Column:
    """The value when finite, else null (NaN compares above infinity in Spark)."""
    return F.when(F.abs(value) < _INF, value)


def parse_number(col: Column) -> Column:
    """One-shot form for single use: ``col`` as a finite double or null."""
    return finite(read_decimal(strip(col)))


def parse_optional(col: Column) -> Column:
    return parse_number(col)


# Below this size, values add up exactly as decimals, however many there are.
EXACT_BELOW = 1e15


def exact_sum(col: Column, window: WindowSpec | None = None) -> Column:
    """Sum of doubles accumulated exactly (as decimals with 12 places), then
    returned as the nearest double.  Unlike a double sum, the result does not
    depend on how rows are split over partitions, so rounded labels of a total
    are the same on every run.  Values of ``EXACT_BELOW`` or more, which no
    real measure reaches, are added as doubles.  With a ``window``, the sums run over it."""
    sums = (F.sum(F.when(F.abs(col) < EXACT_BELOW, col).cast("decimal(38,12)")), F.sum(F.when(F.abs(col) >= EXACT_BELOW, col)))
    exact, huge = (s.over(window) for s in sums) if window else sums
    exact = exact.cast("double")
    return F.when(huge.isNull(), exact).otherwise(huge + F.coalesce(exact, F.lit(0.0)))


def exact_avg(col: Column) -> Column:
    """Mean of the non-null values from an exact sum (null when there are none)."""
    return F.try_divide(exact_sum(col), F.count(col).cast("double"))
