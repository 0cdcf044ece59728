"""Recordings and files that spoil an athlete's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import rules as R
from .ranking import positions_within
from .records import board_entries


def record_outliers(clean: DataFrame, factor: float = 5.0, boards=R.RECORD_BOARDS, depth: int = R.RECORD_DEPTH) -> DataFrame:
    """Values more than ``factor`` times the athlete's median on a record board, with
    the place each takes there (null beyond ``depth``).  These are the largest values
    of a board, so their order among themselves is that of the board."""
    keys = ["athlete_id", "category", "metric"]
    entries = board_entries(clean, boards)
    typical = entries.groupBy(*keys).agg(F.median("value").alias("typical"))
    far_off = entries.join(typical, keys).filter(F.col("value") > factor * F.col("typical"))
    placed = positions_within(far_off, keys, [F.desc("value"), F.asc("started_at")], out="place")
    return placed.select(*keys, "started_at", "value", "typical", F.when(F.col("place") <= depth, F.col("place")).alias("record_rank"))


def speed_unit_check(clean: DataFrame, category: str = "Mountainbike") -> DataFrame:
    """Per athlete, the unit that distances and times say the speeds are in, whether
    the guess by the mean speed was wrong, and the top speed of ``category`` as shown
    and as it should be.  ``clean`` has the columns avg_speed (as given) and converted."""
    given, hours = F.col("avg_speed"), F.col("moving_s") / 3600
    real = F.when((F.col("distance_km") > 0) & (hours > 0) & (given > 0), F.try_divide("distance_km", hours))
    is_ms = F.abs(R.MS_TO_KMH * given - real) < F.abs(given - real)
    in_category = F.col("category") == category
    per = clean.groupBy("athlete_id").agg(
        F.max("converted").alias("converted"), F.count_if(is_ms).alias("ms"), F.count(real).alias("votes"),
        F.max(F.when(in_category & (F.col("avg_speed_kmh") > 0), F.col("avg_speed_kmh"))).alias("shown_top_kmh"),
        F.max(F.when(in_category & (given > 0), given)).alias("top"))
    unit = F.when(F.col("votes") > 0, F.when(2 * F.col("ms") > F.col("votes"), F.lit("m/s")).otherwise(F.lit("km/h")))
    wrong = F.coalesce(F.col("converted") != (F.col("unit") == "m/s"), F.lit(False))
    true_top = F.when(~wrong, F.col("shown_top_kmh")).when(F.col("unit") == "m/s", F.col("top") * R.MS_TO_KMH).otherwise(F.col("top"))
    return per.withColumn("unit", unit).select("athlete_id", "unit", "converted", wrong.alias("wrong"), "shown_top_kmh", true_top.alias("true_top_kmh"))
