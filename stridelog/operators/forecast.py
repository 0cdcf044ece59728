"""Forecast of the distance at the end of the year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.calendar import as_date
from ..functions.numbers import exact_sum

# Days before the report date that show an athlete's present form.
RECENT_DAYS = 61


def year_end_forecast(clean: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Km so far and expected for the whole year, for the year of ``as_of`` and, as
    a test, for the year before up to the same day, where the actual km are known.

    The km still to come are a weighted sum of those so far and those of the last
    ``RECENT_DAYS`` days.  The weights fit the earlier years of all athletes best
    (least squares), so a forecast uses nothing that came after its day, and an
    athlete without earlier years gets one like any other."""
    last_year, day = F.year(as_date(as_of)), F.dayofyear(as_date(as_of))
    km, on = F.col("distance_km"), F.col("day_of_year")
    years = clean.withColumns({"_last": last_year, "_day": day}).groupBy("athlete_id", "year", "_last").agg(
        F.count_if(on <= F.col("_day")).alias("rows"), F.coalesce(exact_sum(F.when(on <= F.col("_day"), km)), F.lit(0.0)).alias("so_far_km"),
        F.coalesce(exact_sum(F.when((on <= F.col("_day")) & (on > F.col("_day") - RECENT_DAYS), km)), F.lit(0.0)).alias("recent"),
        F.coalesce(exact_sum(F.when(on > F.col("_day"), km)), F.lit(0.0)).alias("rest"), exact_sum(km).alias("total"))
    s, r, y = F.col("so_far_km"), F.col("recent"), F.col("rest")
    earlier = years.filter("rows > 0").withColumn("for_year", F.explode(F.array(F.col("_last") - 1, "_last"))).filter("year < for_year")
    sums = earlier.groupBy("for_year").agg(*[exact_sum(v).alias(n) for n, v in {"ss": s * s, "sr": s * r, "rr": r * r, "sy": s * y, "ry": r * y}.items()])
    spread = F.expr("ss * rr - sr * sr")
    # Where the two measures tell the same, the first one is enough.
    is_flat = spread <= 1e-9 * F.expr("ss * rr")
    weights = sums.select(F.col("for_year").alias("year"),
                          F.when(is_flat, F.try_divide("sy", "ss")).otherwise(F.try_divide(F.expr("sy * rr - ry * sr"), spread)).alias("of_so_far"),
                          F.when(is_flat, 0.0).otherwise(F.try_divide(F.expr("ry * ss - sy * sr"), spread)).alias("of_recent"))
    wanted = years.filter("rows > 0 and year between _last - 1 and _last").join(weights, "year", "left")
    to_come = F.coalesce(F.col("of_so_far") * s + F.col("of_recent") * r, F.lit(0.0))
    return wanted.select("athlete_id", "year", "so_far_km", (s + F.greatest(to_come, F.lit(0.0))).alias("forecast_km"),
                         F.when(F.col("year") < F.col("_last"), F.col("total")).alias("actual_km"))
