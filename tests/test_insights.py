"""Overlapping recordings against a plain pairwise computation."""

from __future__ import annotations

import datetime as dt
import random

from stridelog.operators import insights

SCHEMA = "athlete_id bigint, activity_id bigint, started string, elapsed_s bigint, distance_km double"


def overlapping_groups(rows):
    """Groups of two or more activities, by comparing every pair of an athlete's."""
    spans = [(a, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(s) + dt.timedelta(seconds=e), km or 0.0)
             for a, _, s, e, km in rows]
    group = list(range(len(spans)))
    for i, x in enumerate(spans):
        for j, y in enumerate(spans):
            if x[0] == y[0] and (x[1] == y[1] or x[1] < y[1] < x[2]):
                group = [group[i] if g == group[j] else g for g in group]
    out = set()
    for g in set(group):
        members = [s for s, of in zip(spans, group) if of == g]
        if len(members) > 1:
            out.add((members[0][0], min(m[1] for m in members), max(m[2] for m in members), len(members),
                     round(sum(m[3] for m in members), 6), max(m[3] for m in members)))
    return out


def test_double_recordings_match_pairwise_comparison(spark):
    rng = random.Random(7)
    first = dt.datetime(2025, 3, 1, 22, 0)
    rows = [(rng.choice([1, 1, 1, 2]), i, str(first + dt.timedelta(minutes=10 * rng.randrange(600))),
             rng.choice([0, 600, 1200, 3600, 90000 if i % 40 == 0 else 600]), rng.choice([None, 1.5, 4.25]))
            for i in range(150)]
    got = insights.double_recordings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) > 5
    assert {(r.athlete_id, r.started_at, r.ended_at, r.activities, round(r.distance_km, 6), r.longest_km)
            for r in got} == overlapping_groups(rows)
