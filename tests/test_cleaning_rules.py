"""Cleaning rules on small made-up snapshot rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import time

from stridelog.operators import cleaning

from .rows import frame, row


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_start_times_dutch_iso_and_rejected(spark):
    texts = ["4 mrt. 2025, 08:15:00", "4 oct 2025", "2025-03-04 08:15:00", "2025-03-04T08:15:00", "2025-03-04",
             " 17 mei 2024, 07:02:11 ", "", None, "junk", "31 feb 2025", "2025-13-01 10:00:00", "2025-03-04 24:00:00"]
    rows = frame(spark, [row(started=t, name=str(i)) for i, t in enumerate(texts)])
    kept = _by(cleaning.normalize_timestamps(rows), "name")
    assert kept["0"]["started_at"] == dt.datetime(2025, 3, 4, 12, 0)
    assert kept["1"]["started_at"] == dt.datetime(2025, 1, 4, 12, 0)
    assert kept["2"]["started_at"] == dt.datetime(2025, 3, 4, 8, 15)
    assert kept["3"]["started_at"] == dt.datetime(2025, 3, 4, 8, 15)
    assert kept["4"]["started_at"] == dt.datetime(2025, 3, 4, 0, 0)
    assert kept["5"]["started_at"] == dt.datetime(2024, 5, 17, 12, 0)
    assert set(kept) == {"0", "1", "2", "3", "4", "5"}
    rejected = _by(cleaning.rejected_rows(rows), "name")
    assert {k: v["reason"] for k, v in rejected.items()} == {
        "6": "blank", "7": "blank", "8": "unrecognised", "9": "impossible_date", "10": "unrecognised",
        "11": "unrecognised"}


def test_numbers_repair_commas_and_zero_fill(spark):
    cases = [("12,5", 12.5), ("1.234,5", 0.0), ("", 0.0), (None, 0.0), ("nan", 0.0), (" 7 ", 7.0), ("1e999", 0.0),
             ("-2.5e1", -25.0), (".5", 0.5), ("abc", 0.0)]
    rows = frame(spark, [row(name=str(i), distance=t, avg_hr=t) for i, (t, _) in enumerate(cases)])
    out = _by(cleaning.coerce_numerics(rows), "name")
    for i, (_, want) in enumerate(cases):
        assert out[str(i)]["distance_km"] == want
    assert out["0"]["avg_hr"] is None  # '12,5' is not repaired for heart rate
    assert out["5"]["avg_hr"] == 7.0 and out["4"]["avg_hr"] is None


def test_category_rules_in_order(spark):
    cases = [("Fietsrit", "Training", "Padel"), ("Wandelen", "Brittany", "Mountainbike"),
             ("Hardlopen", "Loop", "Overig"), ("Krachttraining", "Kracht", "Padel"),
             ("Wandelen", "Ochtendrit", "Mountainbike"), (None, None, "Overig"), ("  WALK ", "x", "Wandelen"),
             ("VirtualRide", "x", "Mountainbike"), ("Yoga", "Avond", "Overig")]
    rows = frame(spark, [row(activity_type=t, name=n, calories=str(i)) for i, (t, n, _) in enumerate(cases)])
    out = _by(cleaning.classify_activities(rows), "calories")
    assert [out[str(i)]["category"] for i in range(len(cases))] == [c for _, _, c in cases]


def test_zone_bounds(spark):
    hrs = ["0", "134.9", "135", "152", "168", "180", "230", ""]
    rows = frame(spark, [row(avg_hr=h, calories=str(i)) for i, h in enumerate(hrs)])
    out = _by(cleaning.hr_zones(cleaning.clean_activities(rows)), "calories")
    zones = [out[float(i)]["zone"] for i in range(len(hrs))]
    assert zones == ["Onbekend", "Z1 Herstel", "Z2 Duur", "Z3 Tempo", "Z4 Drempel", "Z5 Max", "Z5 Max", "Onbekend"]


def test_speed_guess_per_athlete(spark):
    rows = frame(spark, [row(athlete_id=1, speed="0", calories="1"), row(athlete_id=1, speed="18", calories="2"),
                         row(athlete_id=2, speed="10", calories="3"), row(athlete_id=2, speed="10", calories="4")])
    out = _by(cleaning.clean_activities(rows), "calories")
    assert out[1.0]["avg_speed_kmh"] == 0.0 and abs(out[2.0]["avg_speed_kmh"] - 64.8) < 1e-9
    assert out[3.0]["avg_speed_kmh"] == 10.0 and out[4.0]["avg_speed_kmh"] == 10.0


def test_gear_rules_in_order(spark):
    cases = [("2022-08-31 10:00:00", "Fietsrit", "Proracer", None),
             ("2022-09-01 00:00:00", "Fietsrit", "Proracer", "Trek E-MTB"),
             ("2020-01-01 10:00:00", "Wandelen", " merida x ", "Trek E-MTB"),
             ("2020-01-01 10:00:00", "Wandelen", "nan", None),
             ("2020-01-01 10:00:00", "Wandelen", "None", None),
             ("2020-01-01 10:00:00", "Wandelen", "\tWolkloper  3 ", "Wolkloper  3"),
             ("2023-01-01 10:00:00", "Fietsrit", "", "Trek E-MTB")]
    rows = frame(spark, [row(started=s, activity_type=t, gear=g, calories=str(i)) for i, (s, t, g, _) in enumerate(cases)])
    out = _by(cleaning.clean_activities(rows), "calories")
    assert [out[float(i)]["gear"] for i in range(len(cases))] == [w for *_, w in cases]


def test_duplicate_lines_stay_separate(spark):
    rows = frame(spark, [row(), row(), row(started="junk")])
    assert cleaning.clean_activities(rows).count() == 2


def test_strict_months_rejects_unknown_names(spark):
    rows = frame(spark, [row(started="4 oct 2025", name="a"), row(started="4 okt 2025", name="b")])
    lenient = {r["name"] for r in cleaning.normalize_timestamps(rows).collect()}
    strict = {r["name"] for r in cleaning.normalize_timestamps(rows, strict_months=True).collect()}
    assert lenient == {"a", "b"} and strict == {"b"}


def test_gear_cutover_is_local_time_in_every_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Amsterdam")
    time.tzset()
    try:
        rows = frame(spark, [row(started=s, activity_type="Fietsrit", gear="Old") for s in ("2022-08-31 23:30:00", "2022-09-01 00:00:00")])
        out = cleaning.clean_activities(rows).orderBy("started_at").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r["gear"] for r in out] == ["Old", "Trek E-MTB"]
