"""The command line runs the batch jobs end to end."""

from __future__ import annotations

import os
import tempfile

from stridelog.__main__ import main
from stridelog.plans import dashboards


def test_year_report_writes_every_panel(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/year"
    main(["year-report", "--data", small, "--out", out, "--as-of", "2026-10-31"])
    panels = set(os.listdir(os.path.join(out, "panels")))
    assert set(dashboards.YEAR_PANELS) <= panels
    assert spark.read.parquet(os.path.join(out, "clean")).count() > 0
