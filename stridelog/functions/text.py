"""Text helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

# Leading or trailing white space, Unicode-aware (Spark's trim() drops only spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when ``col`` contains any of ``needles``; null text matches nothing."""
    if not needles:
        return F.lit(False)
    out = None
    for needle in needles:
        hit = F.coalesce(col.contains(needle), F.lit(False))
        out = hit if out is None else (out | hit)
    return out


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    The value is wrapped in a one-element array and mapped with a lambda, so
    however often ``body`` refers to it, and even when the optimizer copies
    the whole expression into a pushed-down filter, the expensive part runs
    once per copy instead of once per reference."""
    return F.get(F.transform(F.array(value), body), 0)


def with_settled_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` plus column ``name``, produced by a one-row generator.

    Filters on a plain computed column are pushed below its projection with
    the expression copied into them, so an expensive parser would run twice
    per row; a filter cannot move below a generator, so the value is
    computed exactly once."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
