"""Approximate aggregates: sketches that merge partial results, so a hot
group never needs its rows in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.calendar import month_start

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01


def approx_distance_quantiles(clean: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate distance quantiles per year and category over all athletes."""
    q = F.percentile_approx("distance_km", list(quantiles), QUANTILE_ACCURACY)
    out = (clean.filter(F.col("distance_km") > 0).groupBy("year", "category")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return out.select("year", "category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_days(clean: DataFrame) -> DataFrame:
    """Approximate distinct active dates per athlete."""
    return clean.groupBy("athlete_id").agg(
        F.approx_count_distinct(F.to_date("started_at"), DISTINCT_RSD).alias("active_days"))


def approx_monthly_active_athletes(clean: DataFrame) -> DataFrame:
    """Approximate distinct active athletes per calendar month."""
    return (clean.withColumn("month_start", month_start(F.col("started_at")))
            .groupBy("month_start").agg(F.approx_count_distinct("athlete_id", DISTINCT_RSD).alias("athletes")))
