"""Plan properties: the range-partitioned ranking equals a plain window even
with one hot group, and no batch query plans Python evaluation, a Cartesian
product or a nested-loop join."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from stridelog.functions.numbers import exact_sum
from stridelog.operators.ranking import positions_within
from stridelog.plans import refresh, report


def test_positions_match_plain_window_with_hot_group(spark):
    hot = [(1, i % 50, float(i % 7)) for i in range(3000)]
    cold = [(g, i, float(i % 3)) for g in range(2, 40) for i in range(10)]
    df = spark.createDataFrame(hot + cold, "g long, t long, v double")
    got = positions_within(df, ["g"], [F.col("t").desc(), F.col("v")], out="pos", num_partitions=8,
                           sums={"run_v": F.col("v")})
    w = Window.partitionBy("g").orderBy(F.col("t").desc(), F.col("v"))
    ranked = got.withColumn("want_rank", F.rank().over(w))
    rows = ranked.collect()
    # Ties (equal t and v) may take their positions in any order, so compare
    # the position against the rank range of its tie group.
    ties = {}
    for r in rows:
        ties.setdefault((r["g"], r["t"], r["v"]), []).append(r["pos"])
    for r in rows:
        group = ties[(r["g"], r["t"], r["v"])]
        assert r["want_rank"] <= r["pos"] < r["want_rank"] + len(group)
    assert sorted(r["pos"] for r in rows if r["g"] == 1) == list(range(1, 3001))
    comp = positions_within(df, ["g"], [F.col("v").desc()], out="rk", method="rank", num_partitions=8)
    want = comp.withColumn("w", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert want.filter(F.col("rk") != F.col("w")).count() == 0
    totals = got.groupBy("g").agg(F.max("run_v").alias("m"), F.sum("v").alias("s"))
    assert totals.filter(F.abs(F.col("m") - F.col("s")) > 1e-9).count() == 0


BATCH_QUERIES = [n for n in ("clean_activities",
                              "streak_summary", "logbook",
                             "personal_records_all_time", "gear_usage_yearly", "athlete_distance_ranking",
                             "snapshot_quality_report", "approx_distance_quantiles")] + [
    "refresh_snapshot", "snapshot_changes", "unresolved_gear_ids", "latest_activities"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_stays_native(spark, small, name):
    job = getattr(report, name, None) or getattr(refresh, name)
    df = job(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("partitions", ["16", "200"])
def test_positions_and_ranks_do_not_depend_on_partitions(spark, data_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        book = report.logbook(spark, f"{data_dir}/sf0.1").toPandas()
        ranks = report.athlete_distance_ranking(spark, f"{data_dir}/sf0.1").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert (book.sort_values("position").groupby(["athlete_id", "year"]).position.apply(lambda p: list(p) == list(range(1, len(p) + 1)))).all()
    want = ranks.groupby(["year", "category"]).distance_km.rank(method="min", ascending=False)
    assert (ranks["rank"] == want).all()


def test_a_huge_measure_does_not_stop_a_sum(spark):
    df = spark.createDataFrame([(1e30,), (2.5,), (None,)], "v double")
    assert df.select(exact_sum(F.col("v"))).first()[0] == 1e30 + 2.5
    assert df.filter("v < 5").select(exact_sum(F.col("v"))).first()[0] == 2.5
