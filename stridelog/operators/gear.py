"""Gear usage: distance and time per gear, its dominant sport and kind.

Gear text is compared exactly (case and inner spaces matter).  The dominant
category is the one with most rows, ties to the alphabetically first; it is
found with a min over (-count, category) after a per-category count, so no
group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.numbers import exact_sum

SHOE_CATEGORY = "Wandelen"


def _kind(category_col):
    return F.when(category_col == SHOE_CATEGORY, F.lit("shoe")).otherwise(F.lit("bike"))


def _per_category(clean: DataFrame, keys: list[str]) -> DataFrame:
    return (clean.filter(F.col("gear").isNotNull())
            .groupBy(*keys, "category")
            .agg(F.count(F.lit(1)).alias("_n"), exact_sum(F.col("distance_km")).alias("_km"),
                 exact_sum(F.col("moving_s")).alias("_s")))


def _dominant(per_cat: DataFrame, keys: list[str]) -> DataFrame:
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("category").alias("c")))
    return per_cat.groupBy(*keys).agg(
        best["c"].alias("category"), (-best["neg"]).alias("_top_n"),
        F.sum("_n").alias("sessions"), exact_sum(F.col("_km")).alias("distance_km"),
        exact_sum(F.col("_s")).alias("moving_s"))


def gear_usage_yearly(clean: DataFrame) -> DataFrame:
    """Per athlete, gear and year: km and time that year beside the gear's
    all-time totals (later years included) and that year's dominant category."""
    keys = ["athlete_id", "gear", "year"]
    yearly = _dominant(_per_category(clean, keys), keys)
    career = Window.partitionBy("athlete_id", "gear")
    return yearly.select(
        *keys, "distance_km", "moving_s",
        exact_sum(F.col("distance_km"), career).cast("double").alias("total_distance_km"),
        exact_sum(F.col("moving_s"), career).cast("double").alias("total_moving_s"),
        "category")


def gear_usage_all_time(clean: DataFrame) -> DataFrame:
    """Career sessions, km and time per gear with its dominant category and kind."""
    keys = ["athlete_id", "gear"]
    out = _dominant(_per_category(clean, keys), keys)
    return out.select(*keys, "sessions", "distance_km", "moving_s", "category", _kind(F.col("category")).alias("kind"))


def gear_dominant_category(clean: DataFrame) -> DataFrame:
    """Dominant category per gear for each year (year set) and all time (year null)."""
    per_year = _per_category(clean, ["athlete_id", "gear", "year"])
    all_time = (per_year.groupBy("athlete_id", "gear", "category")
                .agg(F.sum("_n").alias("_n"), F.sum("_km").alias("_km"), F.sum("_s").alias("_s"))
                .withColumn("year", F.lit(None).cast("int")))
    both = per_year.unionByName(all_time)
    keys = ["athlete_id", "gear", "year"]
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("category").alias("c")))
    out = both.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, F.col("_best.c").alias("category"), (-F.col("_best.neg")).alias("sessions"),
                      _kind(F.col("_best.c")).alias("kind"))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from .cleaning import over_clean
    per_cat = """per_cat AS (
        SELECT athlete_id, gear, year, category, count(*) AS n, sum(distance_km) AS km, sum(moving_s) AS s
        FROM clean WHERE gear IS NOT NULL GROUP BY ALL)"""
    return {
        "gear_usage_yearly": over_clean("""
SELECT athlete_id, gear, year, sum(km) AS distance_km, sum(s) AS moving_s,
    sum(sum(km)) OVER (PARTITION BY athlete_id, gear) AS total_distance_km,
    sum(sum(s)) OVER (PARTITION BY athlete_id, gear) AS total_moving_s,
    arg_min(category, (-n, category)) AS category
FROM per_cat GROUP BY athlete_id, gear, year
""", per_cat),
        "gear_usage_all_time": over_clean("""
SELECT athlete_id, gear, sessions, distance_km, moving_s, category,
    CASE WHEN category = 'Wandelen' THEN 'shoe' ELSE 'bike' END AS kind
FROM (
    SELECT athlete_id, gear, sum(n) AS sessions, sum(km) AS distance_km, sum(s) AS moving_s,
        arg_min(category, (-n, category)) AS category
    FROM (SELECT athlete_id, gear, category, sum(n) AS n, sum(km) AS km, sum(s) AS s FROM per_cat GROUP BY ALL)
    GROUP BY athlete_id, gear)
""", per_cat),
        "gear_dominant_category": over_clean("""
SELECT athlete_id, gear, year, arg_min(category, (-n, category)) AS category, max(n) AS sessions,
    CASE WHEN arg_min(category, (-n, category)) = 'Wandelen' THEN 'shoe' ELSE 'bike' END AS kind
FROM (
    SELECT athlete_id, gear, year, category, n FROM per_cat
    UNION ALL
    SELECT athlete_id, gear, NULL, category, sum(n) FROM per_cat GROUP BY athlete_id, gear, category)
GROUP BY athlete_id, gear, year
""", per_cat),
    }


REFERENCE_SQL = _sql()
