"""Outliers, speed units, forecasts, English dates and shown labels on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from stridelog.functions import dates
from stridelog.operators import cleaning, forecast, suspects
from stridelog.plans import dashboards, report

from .rows import frame, row


def test_outliers_against_plain_medians(spark):
    pick = random.Random(3)
    values = {a: [pick.choice([1000, 2000, 3600]) for _ in range(20 + a)] + [72000] * a for a in range(5)}
    rows = [row(athlete_id=a, moving=str(v), started=f"2025-01-01 00:00:{i:02d}", distance="0") for a, vs in values.items() for i, v in enumerate(vs)]
    found = suspects.record_outliers(cleaning.clean_activities(frame(spark, rows))).collect()
    want = [(a, 72000.0, float(statistics.median(vs)), n + 1 if n < 3 else None) for a, vs in values.items() for n in range(a)]
    assert sorted((r.athlete_id, r.value, r.typical, r.record_rank or 9) for r in found) == sorted((*w[:3], w[3] or 9) for w in want)


def test_speed_units(spark):
    ride = lambda a, km, speed: row(athlete_id=a, activity_type="Fietsrit", distance=km, moving="3600", speed=speed)
    rows = [ride(1, "5", "5"), ride(1, "6", "6"), ride(2, "18", "5"), ride(3, "40", "11.1"), ride(3, "40", "11.2"), ride(4, "0", "7"), row(athlete_id=5, speed="30")]
    clean = cleaning.clean_activities(frame(spark, rows), keep=["avg_speed", "converted"])
    got = {r.athlete_id: tuple(r)[1:] for r in suspects.speed_unit_check(clean).collect()}
    assert got == {1: ("km/h", True, True, pytest.approx(21.6), 6.0), 2: ("m/s", True, False, 18.0, 18.0),
                   3: ("m/s", False, True, 11.2, pytest.approx(40.32)), 4: (None, True, False, pytest.approx(25.2), pytest.approx(25.2)),
                   5: ("km/h", False, False, None, None)}


def test_forecast_beats_the_distance_so_far(spark, medium):
    rows = report.year_end_forecast(spark, medium, dt.date(2026, 10, 31)).toPandas()
    assert (rows.forecast_km >= rows.so_far_km).all() and set(rows.year) == {2025, 2026}
    past = rows[rows.year == 2025]
    assert len(past) >= 100 and past.actual_km.notna().all() and rows[rows.year == 2026].actual_km.isna().all()
    assert (past.forecast_km - past.actual_km).abs().mean() <= 0.85 * (past.so_far_km - past.actual_km).abs().mean()


def test_forecast_uses_nothing_later(spark):
    starts = [(a, f"{y}-{m:02d}-10 08:00:00") for a in (1, 2) for y in (2024, 2025) for m in range(1, 13)]
    rows = [row(athlete_id=a, started=s, distance=str(5 * a)) for a, s in starts]
    late = [row(athlete_id=1, started="2025-12-24 08:00:00", distance="900")]
    both = [{r.athlete_id: r.forecast_km for r in forecast.year_end_forecast(cleaning.clean_activities(frame(spark, x)), dt.date(2026, 10, 31)).collect()
             if r.year == 2025} for x in (rows, rows + late)]
    assert both[0] == both[1] == {1: pytest.approx(60), 2: pytest.approx(120)}


def test_english_dates(spark):
    evening = dt.datetime(2025, 3, 4, 20, 15, 7)
    texts = {"Mar 4, 2025, 8:15:07 PM": evening, " march 4 2025  20:15:07": evening, "03/04/2025 20:15:07": evening, "3/4/2025 8:15:07 pm": evening,
             "13/4/2025": dt.datetime(2025, 4, 13), "May 1, 2025, 12:05 AM": dt.datetime(2025, 5, 1, 0, 5), "May 1, 2025 12:05:00 PM": dt.datetime(2025, 5, 1, 12, 5),
             "Feb 30, 2025": None, "Foo 3, 2025": None, "3/4/2025 13:00 PM": None, "13/13/2025": None, "": None, "Mar 42025": None,
             "2025-03-04 20:15:07": evening, "4 mrt. 2025, 08:15": dt.datetime(2025, 3, 4, 12)}
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    assert {r.t: r.at for r in df.select("t", dates.parse_start(df.t, english=True).alias("at")).collect()} == texts | {None: None}
    default = cleaning.normalize_timestamps(df.withColumnRenamed("t", "started"))
    assert {r.started for r in default.collect()} == {"2025-03-04 20:15:07", "4 mrt. 2025, 08:15"}


def test_shown_labels(spark, tmp_path):
    ride = dict(activity_type="Fietsrit", distance="12.25", speed="25.25", avg_hr="131.5")
    rows = [row(started=f"2026-03-0{d} 10:00:00", moving=m, **ride) for d, m in ((4, "3900"), (5, "2759"))]
    rows += [row(athlete_id=2, started="2026-03-04 10:00:00", activity_type="Yoga", distance="0", avg_hr="")]
    frame(spark, rows).write.parquet(str(tmp_path / "activity_rows.parquet"))
    spark.range(1, 4).withColumnRenamed("id", "athlete_id").write.parquet(str(tmp_path / "athletes.parquet"))
    got = {(r.athlete_id, r.panel, r.item): (r.value_label, r.date_label) for r in dashboards.dashboard_labels(spark, str(tmp_path)).collect()}
    assert got[1, "streak_summary", "days"] == ("2 dagen", "(04 Mar - 05 Mar 26)")
    assert got[2, "streak_summary", "days"] == ("1 dagen", "(04 Mar)") and got[2, "streak_summary", "weeks"] == ("1 weken", "(03 Mar 26)")
    times = [got[1, "personal_records_all_time", f"Mountainbike/moving_s/{i}"] for i in (1, 2)]
    assert times == [("1u 05m", "04-03-26"), ("45m", "05-03-26")]
    assert got[1, "personal_records_yearly", "Mountainbike/distance_km/1"] == ("12.2 km", "04-03-26")
    assert got[1, "personal_records_yearly", "Mountainbike/avg_speed_kmh/1"] == ("25.2 km/u", "04-03-26")
    assert got[1, "logbook", "1/bpm"] == ("132", "05-03") and got[1, "logbook", "1/km"] == ("12.2", "05-03")
    assert got[2, "logbook", "1/bpm"] == got[2, "logbook", "1/km"] == ("-", "04-03")
    assert (3, "streak_summary", "days") not in got
