"""Calendar totals, career totals, rankings and heart-rate zone shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.calendar import week_start
from ..functions.numbers import exact_sum
from .cleaning import hr_zones
from .ranking import positions_within

SUMS = ["distance_km", "moving_s", "calories", "elevation_m"]


def daily_totals(clean: DataFrame) -> DataFrame:
    """Sessions and sums per athlete and calendar day with activity."""
    return (clean.withColumn("date", F.to_date("started_at"))
            .groupBy("athlete_id", "date")
            .agg(F.count(F.lit(1)).alias("sessions"), *[exact_sum(F.col(c)).alias(c) for c in SUMS]))


def weekly_totals(clean: DataFrame) -> DataFrame:
    """Sessions, km, time and active days per athlete and Tuesday-to-Monday week."""
    daily = daily_totals(clean)
    return (daily.withColumn("week_start", week_start(F.col("date")))
            .groupBy("athlete_id", "week_start")
            .agg(F.sum("sessions").alias("sessions"), exact_sum(F.col("distance_km")).alias("distance_km"),
                 exact_sum(F.col("moving_s")).alias("moving_s"), F.count(F.lit(1)).cast("int").alias("active_days")))


def career_totals(clean: DataFrame, athletes: DataFrame) -> DataFrame:
    """Lifetime totals and span for every athlete (zeros when no activity)."""
    per = clean.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("sessions"), *[exact_sum(F.col(c)).alias(c) for c in SUMS],
        F.min("started_at").alias("first_started_at"), F.max("started_at").alias("last_started_at"),
        F.countDistinct(F.to_date("started_at")).alias("active_days"),
        F.size(F.collect_set(F.year("started_at"))).alias("active_years"))
    out = athletes.select("athlete_id").join(per, "athlete_id", "left")
    return out.fillna(0, subset=["sessions", "active_days", "active_years"]).fillna(0.0, subset=SUMS)


def athlete_distance_ranking(clean: DataFrame) -> DataFrame:
    """Competition rank of athletes by yearly km within each category; all
    athletes with km > 0 are ranked.  Ranking is range-partitioned so a
    (year, category) group of millions of athletes spreads over many tasks."""
    per = (clean.groupBy("year", "category", "athlete_id").agg(exact_sum(F.col("distance_km")).alias("distance_km"))
           .filter(F.col("distance_km") > 0))
    return positions_within(per, ["year", "category"], [F.col("distance_km").desc()], out="rank", method="rank")


def hr_zone_distribution(clean: DataFrame) -> DataFrame:
    """Sessions, time and session share per heart-rate zone, athlete and year."""
    keys = ["athlete_id", "year", "zone"]
    per = hr_zones(clean).groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"), exact_sum(F.col("moving_s")).alias("moving_s"))
    year_w = Window.partitionBy("athlete_id", "year")
    return per.withColumn("share", F.col("sessions") / F.sum("sessions").over(year_w))


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from .cleaning import over_clean
    return {
        "daily_totals": over_clean("""
SELECT athlete_id, CAST(started_at AS DATE) AS date, count(*) AS sessions, sum(distance_km) AS distance_km,
    sum(moving_s) AS moving_s, sum(calories) AS calories, sum(elevation_m) AS elevation_m
FROM clean GROUP BY ALL
"""),
        "weekly_totals": over_clean("""
SELECT athlete_id, CAST(CAST(started_at AS DATE) - CAST((isodow(started_at) + 5) % 7 AS INTEGER) AS DATE) AS week_start,
    count(*) AS sessions, sum(distance_km) AS distance_km, sum(moving_s) AS moving_s,
    CAST(count(DISTINCT CAST(started_at AS DATE)) AS INTEGER) AS active_days
FROM clean GROUP BY ALL
"""),
        "career_totals": over_clean("""
SELECT a.athlete_id, coalesce(count(c.athlete_id), 0) AS sessions, coalesce(sum(distance_km), 0) AS distance_km,
    coalesce(sum(moving_s), 0) AS moving_s, coalesce(sum(calories), 0) AS calories,
    coalesce(sum(elevation_m), 0) AS elevation_m, min(started_at) AS first_started_at,
    max(started_at) AS last_started_at, count(DISTINCT CAST(started_at AS DATE)) AS active_days,
    CAST(count(DISTINCT c.year) AS INTEGER) AS active_years
FROM athletes a LEFT JOIN clean c ON c.athlete_id = a.athlete_id GROUP BY a.athlete_id
"""),
        "athlete_distance_ranking": over_clean("""
SELECT year, category, athlete_id, km AS distance_km,
    CAST(rank() OVER (PARTITION BY year, category ORDER BY km DESC) AS INTEGER) AS rank
FROM (SELECT year, category, athlete_id, sum(distance_km) AS km FROM clean GROUP BY ALL) WHERE km > 0
"""),
        "hr_zone_distribution": over_clean("""
SELECT athlete_id, year, zone, sessions, moving_s, sessions / sum(sessions) OVER (PARTITION BY athlete_id, year) AS share
FROM (
    SELECT athlete_id, year,
        CASE WHEN avg_hr IS NULL OR avg_hr = 0 THEN 'Onbekend' WHEN avg_hr < 135 THEN 'Z1 Herstel'
             WHEN avg_hr < 152 THEN 'Z2 Duur' WHEN avg_hr < 168 THEN 'Z3 Tempo' WHEN avg_hr < 180 THEN 'Z4 Drempel'
             ELSE 'Z5 Max' END AS zone,
        count(*) AS sessions, sum(moving_s) AS moving_s
    FROM clean GROUP BY ALL)
"""),
    }


REFERENCE_SQL = _sql()
