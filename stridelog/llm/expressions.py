"""Small helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

# Rows of up to this many bytes in all may be sent to every executor.
BROADCAST_BYTES = 16_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def broadcast_if_small(df: DataFrame, row_bytes: int, parts: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcasting when its rows, of about ``row_bytes`` each,
    are few enough; otherwise as it is, for a join that shuffles both sides.
    Where rows of ``df`` hold lists, ``parts`` are the rows gathered in them, which
    are counted instead.  What is counted should be staged."""
    counted = df if parts is None else parts
    return F.broadcast(df) if counted.count() * row_bytes <= BROADCAST_BYTES else df
