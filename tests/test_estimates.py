"""Approximate aggregates stay within their stated error; learned estimates
beat their baselines on held-out rows; quality counts match a direct count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stridelog.operators import approx, learning
from stridelog.plans import report
from stridelog.sources import tables


def test_quantiles_within_rank_error(spark, medium):
    clean = report.clean_activities(spark, medium)
    got = approx.approx_distance_quantiles(clean).toPandas()
    rows = clean.filter("distance_km > 0").select("year", "category", "distance_km").toPandas()
    for _, g in got.iterrows():
        vals = rows[(rows.year == g.year) & (rows.category == g.category)].distance_km.to_numpy()
        n = len(vals)
        assert n == g.n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert v in set(vals)
            assert (vals < v).sum() <= q * n + 0.01 * n
            assert (vals <= v).sum() >= q * n - 0.01 * n


def _within(approx_value, exact):
    return abs(approx_value - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_counts_within_bounds(spark, medium):
    clean = report.clean_activities(spark, medium)
    days = approx.approx_active_days(clean).toPandas().set_index("athlete_id")["active_days"]
    exact = (clean.groupBy("athlete_id").agg(F.countDistinct(F.to_date("started_at")).alias("n"))
             .toPandas().set_index("athlete_id")["n"])
    assert all(_within(days[a], exact[a]) for a in exact.index)
    months = approx.approx_monthly_active_athletes(clean).toPandas().set_index("month_start")["athletes"]
    exact_m = (clean.groupBy(F.trunc(F.to_date("started_at"), "month").alias("m"))
               .agg(F.countDistinct("athlete_id").alias("n")).toPandas().set_index("m")["n"])
    assert all(_within(months[m], exact_m[m]) for m in exact_m.index)


def test_calorie_estimator_beats_category_means(spark, medium):
    out = learning.calorie_estimator(report.clean_activities(spark, medium)).toPandas()
    assert out.predicted_calories.notna().all() and (out.predicted_calories >= 0).all()
    train = out[(out.calories > 0) & ~out.holdout]
    hold = out[out.holdout]
    assert len(hold) and (hold.calories > 0).all()
    means = train.groupby("category").calories.mean()
    base = np.abs(hold.category.map(means) - hold.calories).mean()
    mae = np.abs(hold.predicted_calories - hold.calories).mean()
    assert mae <= 0.6 * base


def test_type_classifier_accuracy(spark, medium):
    out = learning.activity_type_classifier(report.clean_activities(spark, medium)).toPandas()
    hold = out[out.holdout]
    assert set(out.predicted_type) <= set(learning.SNAPSHOT_TYPES)
    assert (hold.predicted_type == hold.activity_type).mean() >= 0.7


def test_quality_report_matches_direct_count(spark, data_dir):
    import os
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    folder = folder if os.path.isdir(folder) else os.path.join(data_dir, "sf0.01")
    got = report.snapshot_quality_report(spark, folder).toPandas().set_index("athlete_id")
    rows = tables.load(spark, folder, "activity_rows").toPandas()
    clean_starts = report.normalize_timestamps(spark, folder).toPandas()
    rej = report.rejected_rows(spark, folder).toPandas()
    for a, g in rows.groupby("athlete_id"):
        r = got.loc[a]
        assert r["rows"] == len(g)
        assert r["duplicate_rows"] == len(g) - len(g.astype(str).drop_duplicates())
        assert r["bad_dates"] == (rej.athlete_id == a).sum()
    assert got["rows"].sum() == len(rows)
    assert got["bad_dates"].sum() == len(rows) - len(clean_starts)
    assert isinstance(got, pd.DataFrame)


def test_training_rows_are_dealt_out(spark, monkeypatch):
    """However many rows one partition holds, a task trains on a bounded share."""
    monkeypatch.setattr(learning, "TASK_ROWS", 10)
    dealt = learning._dealt_out(spark.range(100, numPartitions=1))
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 20
