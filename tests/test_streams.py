"""Streaming jobs end in the same state as the batch computation, also when
landings arrive in two runs with late and repeated landings in between."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from stridelog.plans import refresh
from stridelog.sources import feed as feed_src
from stridelog.sources import tables
from stridelog.streaming import feed_stream as fs

from .frames import diff_frames


def _landing_dir(spark, feed, split_at):
    """Two drops of landing files: before ``split_at`` and the rest together
    with repeats of some first-drop landings."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landings"
    first = feed.filter(F.col("fetched_at") < split_at)
    first.coalesce(2).write.mode("append").parquet(folder)
    return folder, feed.filter(F.col("fetched_at") >= split_at).unionByName(first.limit(5))


def test_feed_ingest_restart_with_late_and_repeated_landings(spark, small):
    feed = tables.load(spark, small, "feed_pages")
    split_at = feed.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    folder, rest = _landing_dir(spark, feed, split_at)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for drop in (None, rest):
        if drop is not None:
            drop.coalesce(2).write.mode("append").parquet(folder)
        stream = fs.landing_stream(spark, folder, fs.FEED_SCHEMA, files_per_trigger=1)
        for q in fs.start_feed_ingest(stream, f"{work}/cp", f"{work}/out", f"{work}/bad"):
            q.awaitTermination()
    got = fs.current_versions(spark, f"{work}/out").drop("fetched_at").toPandas()
    want = refresh.flatten_activities(spark, small).toPandas()
    assert diff_frames(got, want) is None
    bad = {r[0] for r in spark.read.parquet(f"{work}/bad").select("landing_id").distinct().collect()}
    assert bad == {r[0] for r in feed_src.quarantined_landings(feed).select("landing_id").collect()}


def test_daily_totals_follow_activities_over_restarts_and_compaction(spark):
    """Made-up landings: activity 1 moves to another day, 2 is repeated, a late page brings an old version of 1."""
    def landing(number, minute, *activities):
        items = [{"id": i, "start_date_local": f"{day}T08:00:00Z", "distance": km * 1000.0, "moving_time": 60}
                 for i, day, km in activities]
        return number, 7, 1, dt.datetime(2026, 11, 1, 0, minute), 200, json.dumps(items)

    folder, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    drops = [[landing(1, 10, (1, "2026-10-01", 5), (2, "2026-10-01", 2))],
             [landing(2, 20, (1, "2026-10-03", 6)), landing(1, 10, (1, "2026-10-01", 5), (2, "2026-10-01", 2))],
             [landing(3, 5, (1, "2026-10-02", 9), (3, "2026-10-02", 1))]]
    for drop in drops:
        spark.createDataFrame(drop, fs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landings")
        stream = fs.landing_stream(spark, f"{folder}/landings", fs.FEED_SCHEMA)
        for q in fs.start_feed_ingest(stream, f"{work}/cp", f"{work}/out", f"{work}/bad"):
            q.awaitTermination()
        if drop is not drops[-1]:
            fs.compact_versions(spark, f"{work}/out", f"{work}/compact")
    for compact in (None, f"{work}/compact"):
        got = fs.daily_totals(fs.current_versions(spark, f"{work}/out", compact)).collect()
        assert {(str(r.date), r.sessions, r.distance_km, r.moving_s) for r in got} == {
            ("2026-10-01", 1, 2.0, 60), ("2026-10-02", 1, 1.0, 60), ("2026-10-03", 1, 6.0, 60)}


def test_calorie_details_over_a_restart(spark):
    """Made-up requests: a later success replaces the calories, a later failure does not."""
    folder, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    at = [dt.datetime(2026, 11, 1, hour) for hour in range(4)]
    drops = [[(1, 7, at[1], 200, '{"id": 1, "calories": 300.0}'), (2, 7, at[1], 404, '{"message": "gone"}')],
             [(1, 7, at[2], 200, '{"id": 1, "calories": 310.0}'), (1, 7, at[3], 429, '{"message": "later"}')]]
    for drop in drops:
        spark.createDataFrame(drop, fs.DETAIL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/details")
        stream = fs.landing_stream(spark, f"{folder}/details", fs.DETAIL_SCHEMA)
        fs.start_calorie_details(stream, f"{work}/cp", f"{work}/out").awaitTermination()
    got = {tuple(r) for r in fs.calorie_details_state(spark, f"{work}/out").collect()}
    assert got == {(1, 7, 3, 310.0, at[3]), (2, 7, 1, None, at[1])}
