"""Report semantics on small made-up activity sets."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from stridelog.operators import cleaning, gear, records, streaks

from .rows import frame, row

AS_OF = dt.date(2026, 10, 31)


def _clean(spark, rows):
    return cleaning.clean_activities(frame(spark, rows))


def _athletes(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "athlete_id bigint")


def test_week_streak_crosses_monday(spark):
    clean = _clean(spark, [row(started="2026-03-09 10:00:00"), row(started="2026-03-10 10:00:00")])
    out = streaks.longest_week_streak(clean, _athletes(spark, [1])).first()
    assert out["max_weeks"] == 2
    assert out["start_date"] == dt.date(2026, 3, 3) and out["end_date"] == dt.date(2026, 3, 16)


def test_dates_of_many_athletes_are_dealt_over_the_tasks(spark):
    clean = spark.range(4000).selectExpr("id div 10 athlete_id", "timestamp_ntz'2026-03-01 08:00:00' + make_dt_interval(int(id % 5)) started_at")
    held = streaks.active_dates(clean).groupBy("athlete_id", F.spark_partition_id().alias("task")).count().collect()
    assert len(held) == 400 and {r["count"] for r in held} == {5}
    per_task = Counter(r["task"] for r in held)
    assert len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(per_task.values()) < 100


def test_lapsed_day_streak_counts_one_short(spark):
    clean = _clean(spark, [row(started=f"2026-03-0{d} 10:00:00") for d in (1, 2, 3)])
    ath = _athletes(spark, [1, 2])
    s = {r["athlete_id"]: r for r in streaks.streak_summary(clean, ath, dt.date(2026, 3, 20)).collect()}
    assert (s[1]["cur_days"], s[1]["max_days"], s[1]["cur_weeks"]) == (2, 3, 0)
    assert (s[2]["cur_days"], s[2]["max_days"], s[2]["max_day_start"]) == (0, 0, None)
    fresh = streaks.current_day_streak(clean, ath, dt.date(2026, 3, 4)).filter("athlete_id = 1").first()
    assert fresh["cur_days"] == 3


def test_streak_tie_goes_to_earliest(spark):
    days = ["2026-03-01", "2026-03-02", "2026-03-10", "2026-03-11"]
    clean = _clean(spark, [row(started=f"{d} 09:00:00") for d in days])
    out = streaks.longest_day_streak(clean, _athletes(spark, [1])).first()
    assert (out["max_days"], out["start_date"], out["end_date"]) == (2, dt.date(2026, 3, 1), dt.date(2026, 3, 2))


def test_dominant_category_tie_is_alphabetical(spark):
    clean = _clean(spark, [row(activity_type="Wandelen", gear="Shoe A"), row(activity_type="Fietsrit", name="x",
                                                                             gear="Shoe A", started="2020-01-01 10:00:00")])
    out = gear.gear_usage_all_time(clean).first()
    assert (out["category"], out["kind"], out["sessions"]) == ("Mountainbike", "bike", 2)


def test_records_keep_duplicates_and_break_ties_by_start(spark):
    rides = [row(activity_type="Fietsrit", distance="30", started="2025-05-02 10:00:00"),
             row(activity_type="Fietsrit", distance="30", started="2025-05-01 10:00:00"),
             row(activity_type="Fietsrit", distance="30", started="2025-05-01 10:00:00"),
             row(activity_type="Fietsrit", distance="10", started="2025-05-03 10:00:00")]
    top = records.personal_records_yearly(_clean(spark, rides)).filter("metric = 'distance_km'").orderBy("rank")
    assert [r["started_at"].day for r in top.collect()] == [1, 1, 2]


def test_logbook_positions_newest_first(spark):
    rows = [row(started=f"2025-0{m}-01 10:00:00", avg_hr="0" if m == 2 else "120") for m in (1, 2, 3)]
    book = records.logbook(_clean(spark, rows)).orderBy("position").collect()
    assert [r["started_at"].month for r in book] == [3, 2, 1]
    assert book[1]["avg_hr"] is None and book[0]["avg_hr"] == 120.0


def test_week_start_is_configurable(spark):
    clean = _clean(spark, [row(started="2026-03-09 10:00:00"), row(started="2026-03-10 10:00:00")])
    ath = _athletes(spark, [1])
    monday_weeks = streaks.longest_week_streak(clean, ath, start_dayofweek=2).first()
    assert monday_weeks["max_weeks"] == 1 and monday_weeks["start_date"] == dt.date(2026, 3, 9)
    cur = streaks.current_week_streak(clean, ath, dt.date(2026, 3, 15), start_dayofweek=2).first()
    assert cur["cur_weeks"] == 1
