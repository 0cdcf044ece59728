"""Refresh-stage behaviour: calories, backfill rounds, changes and the run report."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
from pyspark.sql import Window, functions as F

from stridelog.operators import ingest
from stridelog.operators.backfill_rounds import calorie_backfill_rounds
from stridelog.plans import refresh
from stridelog.sources import details as details_src
from stridelog.sources import feed as feed_src
from stridelog.sources import tables

from .rows import frame

FEED_SCHEMA = "landing_id bigint, athlete_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, payload string"


def _activity(i, start, name="Rit", kind="Ride", gear=None):
    # Made-up feed element for the test.
    return {"id": i, "name": name, "type": kind, "start_date_local": start, "distance": 10000.0,
            "moving_time": 1800, "average_speed": 5.0, "gear_id": gear, "athlete": {"id": 1}}


def test_payload_kinds_and_status(spark):
    t = dt.datetime(2026, 11, 1, 10, 0)
    feed = spark.createDataFrame([
        (1, 1, 1, t, 200, json.dumps([_activity(1, "2026-10-01T10:00:00Z")])),
        (2, 1, 2, t, 200, "[]"),
        (3, 2, 1, t, 429, '{"message": "Rate Limit Exceeded"}'),
        (4, 3, 1, t, 200, '[{"id": 5, "name": "cut'),
        (5, 4, 1, t, 200, "[]"),
        (6, 5, 1, t, 200, '{"message": "Authorization Error"}'),
        (7, 5, 2, t - dt.timedelta(days=1), 200, '{"message": "Earlier Error"}'),
    ], FEED_SCHEMA)
    status = {r["athlete_id"]: (r["status"], r["message"], r["activities"]) for r in
              feed_src.validate_feed_pages(feed).collect()}
    assert status == {1: ("ok", None, 1), 2: ("error", "Rate Limit Exceeded", 0), 3: ("malformed", None, 0),
                      4: ("empty", None, 0), 5: ("error", "Earlier Error", 0)}
    assert feed_src.read_feed_pages(feed).count() == 1
    assert {r["landing_id"] for r in feed_src.quarantined_landings(feed).collect()} == {3, 4, 6, 7}


def test_whole_payload_must_be_one_json_value(spark):
    one = json.dumps([_activity(1, "2026-10-01T10:00:00Z")])
    kinds = {one: "array", one + " <html>502": "malformed", one + "]": "malformed", one + "," + one: "malformed", "[1, 2]": "array",
             " [] ": "array", "[]x": "malformed", "": "malformed", "7": "other", '{"message": "no"}': "object", '{"message": "no"} x': "malformed"}
    t = dt.datetime(2026, 11, 1)
    feed = spark.createDataFrame([(i, i, 1, t, 200, p) for i, p in enumerate(kinds)], FEED_SCHEMA)
    assert {r["payload"]: r["kind"] for r in feed_src.classify_landings(feed).collect()} == kinds
    elements = feed_src.read_feed_pages(feed)
    assert sorted((r["landing_id"], r["item_no"], r["activity_id"]) for r in elements.collect()) == [(0, 0, 1), (4, 0, None), (4, 1, None)]
    assert ingest.flatten_activities(elements).count() == 1


def test_damaged_page_keeps_the_snapshot(spark):
    """A page with text after its activities must not replace what is known of the athlete."""
    t = dt.datetime(2026, 11, 1)
    page = json.dumps([_activity(1, "2026-10-01T10:00:00Z") | {"moving_time": 1800.0}])
    feed = spark.createDataFrame([(1, 1, 1, t, 200, page), (2, 2, 1, t, 200, page + "<html>502 Bad Gateway</html>")], FEED_SCHEMA)
    nothing = {name: spark.createDataFrame([], schema) for name, schema in {
        "details": "activity_id bigint, athlete_id bigint, fetched_at timestamp_ntz, http_status int, body string",
        "catalog": "gear_id string, athlete_id bigint, gear_name string", "types": "api_type string, label string", "periods": PERIODS}.items()}
    fr = refresh.refresh_frames(feed, frame(spark, []), nothing["details"], nothing["catalog"], nothing["periods"], nothing["types"])
    assert [(r["athlete_id"], r["moving_s"]) for r in fr.snapshot.collect()] == [(1, 1800)]


PERIODS = "period_id bigint, athlete_id bigint, activity_type string, valid_from timestamp_ntz, valid_to timestamp_ntz, gear_name string"


def test_gear_of_many_overlapping_rules(spark):
    """Against a search through all rules for every ride."""
    pick, start = random.Random(4), dt.datetime(2024, 1, 1)
    day = lambda: start + dt.timedelta(days=pick.randrange(60))
    rules = [(i, pick.randrange(3), pick.choice(["Fietsrit", "Wandelen"]), day(), pick.choice([None, day(), day()]), f"gear {i}") for i in range(80)]
    rides = [(pick.randrange(4), i, pick.choice(["Fietsrit", "Wandelen"]), str(day()), "old") for i in range(300)] + [(0, 300, "Fietsrit", None, "old")]
    flat = spark.createDataFrame(rides, "athlete_id bigint, activity_id bigint, activity_type string, started string, gear string")
    got = {r["activity_id"]: r["gear"] for r in ingest.assign_gear_by_date(flat, spark.createDataFrame(rules, PERIODS)).collect()}

    def want(athlete, kind, started):
        valid = [(r[3], r[0], r[5]) for r in rules if started and kind == "Fietsrit" and r[1:3] == (athlete, kind)
                 and str(r[3]) <= started and (r[4] is None or started < str(r[4]))]
        return max(valid)[2] if valid else "old"
    assert got == {i: want(a, kind, started) for a, i, kind, started, _ in rides}
    assert len(set(got.values())) > 10


def test_latest_version_wins_and_units(spark):
    early, late = dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 3)
    feed = spark.createDataFrame([
        (1, 1, 1, early, 200, json.dumps([_activity(7, "2026-10-01T10:00:00Z", "Old name")])),
        (2, 1, 2, late, 200, json.dumps([_activity(7, "2026-10-01T10:00:00Z", "New name ✓ ")])),
        (2, 1, 2, late, 200, json.dumps([_activity(7, "2026-10-01T10:00:00Z", "New name ✓ ")])),
    ], FEED_SCHEMA)
    flat = ingest.flatten_activities(feed_src.read_feed_pages(feed, dedupe=False)).collect()
    assert len(flat) == 1
    r = flat[0]
    assert (r["name"], r["started"], r["distance_km"], r["avg_speed_kmh"], r["elevation_m"]) == (
        "New name ✓ ", "2026-10-01 10:00:00", 10.0, 18.0, 0.0)


def test_cached_calories_win_over_details(spark):
    cached = spark.createDataFrame([(1, 10, "2026-10-02", 500.0), (1, 11, "2026-10-01", 0.0)],
                                   "athlete_id bigint, activity_id bigint, start_date_local string, cached_calories double")
    ok = spark.createDataFrame([(1,)], "athlete_id bigint")
    det = spark.createDataFrame([
        (10, 1, dt.datetime(2026, 11, 2), 200, '{"id": 10, "calories": 600.0}'),
        (11, 1, dt.datetime(2026, 11, 2), 200, '{"id": 11, "calories": 600.0}'),
        (11, 1, dt.datetime(2026, 11, 1), 200, '{"id": 11, "calories": 999.0}'),
    ], "activity_id bigint, athlete_id bigint, fetched_at timestamp_ntz, http_status int, body string")
    best = details_src.latest_success(details_src.read_activity_details(det))
    cand = ingest.backfill_candidates(cached, ok)
    out = {r["activity_id"]: r["calories"] for r in ingest.enrich_calories(cached, cand, best, ok).collect()}
    assert out == {10: 500.0, 11: 600.0}


def _simulate_rounds(open_rows: pd.DataFrame, budget: int = 80) -> pd.DataFrame:
    out = []
    for athlete, g in open_rows.groupby("athlete_id"):
        g = g.sort_values(["start_date_local", "activity_id"], ascending=False)
        order, fill = list(g["activity_id"]), dict(zip(g["activity_id"], g["fill"]))
        pending, filled, k = list(order), {}, 0
        while True:
            k += 1
            hits = [a for a in pending[:budget] if fill[a]]
            filled.update({a: k for a in hits})
            pending = [a for a in pending if a not in filled]
            if not hits:
                break
        out += [(athlete, a, filled.get(a), k) for a in order]
    return pd.DataFrame(out, columns=["athlete_id", "activity_id", "filled_round", "rounds"])


def test_backfill_rounds_match_simulation(spark, medium):
    fr = refresh._frames(spark, medium)
    best = details_src.latest_success(details_src.read_activity_details(tables.activity_details(spark, medium)))
    for budget in (80, 3):
        got = calorie_backfill_rounds(fr.cached, fr.ok, best, budget=budget).toPandas()
        open_rows = (fr.cached.filter("cached_calories = 0").join(fr.ok, "athlete_id", "left_semi")
                     .join(best, ["athlete_id", "activity_id"], "left")
                     .select("athlete_id", "activity_id", "start_date_local",
                             F.coalesce(F.col("has_detail") & (F.col("detail_calories") > 0), F.lit(False)).alias("fill"))
                     .toPandas())
        want = _simulate_rounds(open_rows, budget)
        m = got.merge(want, on=["athlete_id", "activity_id"], how="outer", suffixes=("", "_w"), indicator=True)
        assert (m["_merge"] == "both").all()
        assert (m["filled_round"].fillna(-1) == m["filled_round_w"].fillna(-1)).all()
        assert (m["rounds"] == m["rounds_w"]).all()


def test_backfill_follows_only_activities_in_reach(spark, monkeypatch):
    """Behind a full window that cannot be filled, no run ever looks; jumps are not built for it."""
    starts = [f"2025-{9999 - i}" for i in range(600)]
    cached = spark.createDataFrame([(1, i, s, 0.0) for i, s in enumerate(starts)],
                                   "athlete_id long, activity_id long, start_date_local string, cached_calories double")
    best = spark.createDataFrame([(1, i, 5.0, True) for i in range(600) if not 10 <= i < 20],
                                 "athlete_id long, activity_id long, detail_calories double, has_detail boolean")
    written, checkpoint = [], type(cached).checkpoint
    monkeypatch.setattr(type(cached), "checkpoint", lambda df, *a, **k: written.append(df) or checkpoint(df, *a, **k))
    got = calorie_backfill_rounds(cached, cached.select("athlete_id").distinct(), best, budget=10).toPandas()
    filled = got.set_index("activity_id")["filled_round"]
    assert filled.notna().sum() == 10 and (filled.loc[list(range(10))] == 1).all() and (got["rounds"] == 2).all()
    assert len(written) <= 8


def test_snapshot_changes_match_brute_force(spark, medium):
    got = refresh.snapshot_changes(spark, medium).toPandas()
    ok = set(refresh.validate_feed_pages(spark, medium).filter("status = 'ok'").toPandas()["athlete_id"])
    prev = tables.activity_rows(spark, medium).select("athlete_id", "started", "name").toPandas()
    cur = refresh._flat(spark, medium).select("athlete_id", "started", "name").toPandas()
    prev, cur = prev[prev.athlete_id.isin(ok)], cur[cur.athlete_id.isin(ok)]
    want = []
    keys = set(map(tuple, prev[["athlete_id", "started"]].values)) | set(map(tuple, cur[["athlete_id", "started"]].values))
    pg = {k: list(g["name"]) for k, g in prev.groupby(["athlete_id", "started"], dropna=False)}
    cg = {k: list(g["name"]) for k, g in cur.groupby(["athlete_id", "started"], dropna=False)}
    for k in keys:
        p, c = pg.get(k), cg.get(k)
        change = "added" if p is None else "removed" if c is None else (
            "renamed" if set(map(str, p)) != set(map(str, c)) else "same")
        if change != "same":
            want.append((k[0], k[1], change, len(p or []), len(c or [])))
    got_set = set(map(tuple, got[["athlete_id", "started", "change", "prev_rows", "cur_rows"]].values))
    assert got_set == set(want)


def test_run_report_accounts_for_every_row(spark, small):
    rep = refresh.refresh_run_report(spark, small).toPandas()
    snap = refresh.refresh_snapshot(spark, small).groupBy("athlete_id").count().toPandas()
    merged = rep.merge(snap, on="athlete_id", how="left").fillna({"count": 0})
    assert (merged["written"] == merged["count"]).all()
    ok = rep[rep.status == "ok"]
    assert (ok["from_cache"] + ok["from_details"] + ok["zero_calories"] == ok["written"]).all()
    assert (rep[rep.status != "ok"][["written", "from_cache"]] == 0).all().all()


def test_latest_activities_of_a_busy_athlete_match_a_plain_window(spark):
    """Made-up feed in which one athlete has 50,000 activities, many at the same time."""
    flat = spark.range(50_300).selectExpr(
        "if(id < 50000, 1L, 2L) AS athlete_id", "id AS activity_id",
        "cast(timestamp_seconds(1.7e9 + pmod(xxhash64(id), 20000)) AS string) AS start_date_local")
    newest = Window.partitionBy("athlete_id").orderBy(F.desc("start_date_local"), F.desc("activity_id"))
    want = flat.withColumn("feed_rank", F.row_number().over(newest)).filter("feed_rank <= 1600")
    got = ingest.latest_activities(flat).select(*want.columns)
    assert got.count() == 1900
    assert got.exceptAll(want).isEmpty()
