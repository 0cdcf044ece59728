"""Snapshot CSV files: exact round trips, mixed headers, per-athlete replace."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from stridelog.plans import refresh
from stridelog.schema import  TEXT_COLUMNS

from .frames import diff_frames


def _blank_as_null(df):
    return df.select("athlete_id", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in TEXT_COLUMNS])


def test_merge_is_idempotent(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    first = refresh.merge_snapshot(spark, small, folder).toPandas()
    second = refresh.merge_snapshot(spark, small, folder).toPandas()
    want = refresh.refresh_snapshot(spark, small).toPandas()
    assert diff_frames(first, want) is None and diff_frames(second, want) is None


def _write(root, athlete, header, lines):
    folder = os.path.join(root, f"athlete_id={athlete}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")
