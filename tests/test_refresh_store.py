"""Refresh, report and refresh again over one store of snapshots."""

from __future__ import annotations

import os
import tempfile

from stridelog.plans import refresh
from stridelog.sources import versions


def test_a_version_counts_only_once_it_is_switched_to(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert versions.read_version(spark, root) is None
    versions.switch_version(spark, root, versions.write_version(spark.range(3), root))
    written = versions.write_version(versions.read_version(spark, root).filter("id > 0"), root)
    assert versions.read_version(spark, root).count() == 3  # as after a stop between the two steps
    versions.switch_version(spark, root, written)
    assert versions.read_version(spark, root).count() == 2


def _table(spark, rows):
    return spark.createDataFrame(rows, "a long, b string, v double")
