"""Small snapshot frames built inside tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from stridelog.schema import TEXT_COLUMNS

ROW_SCHEMA = "athlete_id bigint, snapshot_at timestamp_ntz, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
SNAPSHOT_AT = dt.datetime(2026, 10, 31, 12, 0, 0)


def row(athlete_id=1, started="2025-03-04 08:15:00", name="Rondje", activity_type="Wandelen", distance="5.0",
        elevation="10", moving="3600", speed="5.0", avg_hr="120", avg_watts="", gear="", calories="300"):
    return (athlete_id, SNAPSHOT_AT, started, name, activity_type, distance, elevation, moving, speed, avg_hr,
            avg_watts, gear, calories)


def frame(spark, rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)
