"""Questions an athlete or coach asks of the whole history: goals, training
load, broken records, doubled recordings and gear used after its retirement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from .. import rules as R
from ..functions import dates
from ..functions.calendar import as_date
from ..functions.numbers import exact_sum
from .periods import yearly_kpis
from .ranking import greatest_before
from .records import board_entries


def yearly_goal_progress(clean: DataFrame, goals: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Km so far against the goal set last for each athlete and year, and the
    km a day that the days after ``as_of`` still ask for (null when none are left)."""
    keys = ["athlete_id", "year"]
    last = goals.groupBy(*keys).agg(F.max_by("goal_km", F.struct("set_at", "goal_id")).alias("goal_km"))
    done = yearly_kpis(clean).select(*keys, "distance_km")
    new_year = F.make_date("year", F.lit(1), F.lit(1))
    days_left = F.greatest(F.lit(0), F.datediff(F.make_date("year", F.lit(12), F.lit(31)),
                                                F.greatest(as_date(as_of), F.date_sub(new_year, 1))))
    return (last.join(done, keys, "left").fillna(0.0, subset=["distance_km"])
            .withColumn("remaining_km", F.greatest(F.lit(0.0), F.col("goal_km") - F.col("distance_km")))
            .withColumn("days_left", days_left)
            .select(*keys, "goal_km", "distance_km", "remaining_km", "days_left",
                    F.try_divide("remaining_km", "days_left").alias("needed_km_per_day")))


def training_load(clean: DataFrame) -> DataFrame:
    """Per training day: training time of the last 7 and 28 days, and the week
    as a multiple of the four weeks' weekly mean (null without training time)."""
    daily = (clean.groupBy("athlete_id", F.to_date("started_at").alias("date"))
             .agg(exact_sum(F.col("moving_s")).alias("_s")))
    days = Window.partitionBy("athlete_id").orderBy(F.unix_date("date"))
    loads = daily.select("athlete_id", "date",
                         exact_sum(F.col("_s"), days.rangeBetween(-6, 0)).alias("week_s"),
                         exact_sum(F.col("_s"), days.rangeBetween(-27, 0)).alias("four_weeks_s"))
    return loads.withColumn("ratio", F.try_divide(F.col("week_s"), F.col("four_weeks_s") / 4))


def record_progression(clean: DataFrame, boards=R.RECORD_BOARDS) -> DataFrame:
    """Each time an athlete's best value of a board rose, with the value it
    replaced (null for the first).  Equalling a record does not break it."""
    keys = ["athlete_id", "category", "metric"]
    best = board_entries(clean, boards).groupBy(*keys, "started_at").agg(F.max("value").alias("value"))
    known = greatest_before(best, keys, "started_at", "value", "previous_value")
    return (known.filter(F.col("previous_value").isNull() | (F.col("value") > F.col("previous_value")))
            .select(*keys, "started_at", "value", "previous_value"))


def double_recordings(flat: DataFrame) -> DataFrame:
    """Groups of an athlete's activities that overlap in time, directly or
    through others: when they ran, how many they are, their km and the longest.

    Activities of the same second belong together.  One that starts exactly
    when all earlier ones have ended begins a new group."""
    km = F.coalesce(F.col("distance_km"), F.lit(0.0))
    timed = flat.withColumn("started_at", dates.parse_iso(F.col("started"))).filter("started_at is not null")
    ends = F.timestamp_add("SECOND", F.col("elapsed_s").cast("int"), F.col("started_at"))
    starts = timed.groupBy("athlete_id", "started_at").agg(
        F.max(ends).alias("ended_at"), F.count(F.lit(1)).alias("activities"),
        exact_sum(km).alias("distance_km"), F.max(km).alias("longest_km"))
    after = greatest_before(starts, ["athlete_id"], "started_at", "ended_at", "_busy_until")
    begins = F.col("_busy_until").isNull() | (F.col("started_at") >= F.col("_busy_until"))
    marked = greatest_before(after.withColumn("_begin", F.when(begins, F.col("started_at"))),
                             ["athlete_id"], "started_at", "_begin", "_begun")
    return (marked.groupBy("athlete_id", F.coalesce("_begin", "_begun").alias("started_at"))
            .agg(F.max("ended_at").alias("ended_at"), F.sum("activities").alias("activities"),
                 exact_sum(F.col("distance_km")).alias("distance_km"), F.max("longest_km").alias("longest_km"))
            .filter(F.col("activities") > 1))


def late_gear_activities(flat: DataFrame, catalog: DataFrame, retirements: DataFrame) -> DataFrame:
    """Activities, of any athlete, logged with a retired gear after its retirement."""
    retired = catalog.filter("retired").select("gear_id").join(retirements.select("gear_id", "retired_at"), "gear_id")
    used = flat.select("gear_id", F.col("athlete_id").alias("used_by"), "activity_id",
                       dates.parse_iso(F.col("started")).alias("started_at"), "distance_km")
    return used.join(retired, "gear_id").filter(F.col("started_at") > F.col("retired_at"))


def gear_retirement_check(flat: DataFrame, catalog: DataFrame, retirements: DataFrame) -> DataFrame:
    """Every retired gear with the activities logged after its retirement:
    their number, km and latest start (null when the date was never noted)."""
    late = late_gear_activities(flat, catalog, retirements).groupBy("gear_id").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum(F.col("distance_km")).alias("_km"),
        F.max("started_at").alias("last_started_at"))
    dated = F.col("retired_at").isNotNull()
    return (catalog.filter("retired").select("gear_id", "athlete_id")
            .join(retirements.select("gear_id", "retired_at"), "gear_id", "left").join(late, "gear_id", "left")
            .select("gear_id", "athlete_id", "retired_at",
                    F.when(dated, F.coalesce("_n", F.lit(0))).alias("activities_after"),
                    F.when(dated, F.coalesce("_km", F.lit(0.0))).alias("distance_km_after"), "last_started_at"))


# --- reference SQL (DuckDB) for the default as_of 2026-10-31 ------------------

def _sql():
    from .cleaning import over_clean
    from .ingest import FEED_CTES
    return {
        "yearly_goal_progress": over_clean("""
SELECT g.athlete_id, g.year, g.goal_km, coalesce(k.km, 0) AS distance_km,
    greatest(0, g.goal_km - coalesce(k.km, 0)) AS remaining_km,
    CASE WHEN g.year < 2026 THEN 0 WHEN g.year = 2026 THEN 61
         ELSE make_date(g.year + 1, 1, 1) - make_date(g.year, 1, 1) END AS days_left,
    CASE WHEN days_left > 0 THEN remaining_km / days_left END AS needed_km_per_day
FROM (SELECT athlete_id, year, arg_max(goal_km, (set_at, goal_id)) AS goal_km FROM athlete_goals GROUP BY ALL) g
LEFT JOIN (SELECT athlete_id, year, sum(distance_km) AS km FROM clean GROUP BY ALL) k USING (athlete_id, year)
"""),
        "training_load": over_clean("""
SELECT d.athlete_id, d.date, sum(moving_s) FILTER (CAST(c.started_at AS DATE) > d.date - 7) AS week_s,
    sum(moving_s) AS four_weeks_s, CASE WHEN four_weeks_s <> 0 THEN week_s / (four_weeks_s / 4) END AS ratio
FROM (SELECT DISTINCT athlete_id, CAST(started_at AS DATE) AS date FROM clean) d
JOIN clean c ON c.athlete_id = d.athlete_id AND CAST(c.started_at AS DATE) BETWEEN d.date - 27 AND d.date
GROUP BY d.athlete_id, d.date
"""),
        "record_progression": over_clean("""
SELECT athlete_id, category, metric, started_at, value, previous_value FROM (
    SELECT *, max(value) OVER (PARTITION BY athlete_id, category, metric ORDER BY started_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_value
    FROM (SELECT athlete_id, category, metric, started_at, max(value) AS value FROM (
            UNPIVOT (SELECT athlete_id, category, started_at, distance_km, moving_s, avg_speed_kmh FROM clean)
            ON distance_km, moving_s, avg_speed_kmh INTO NAME metric VALUE value)
          WHERE value > 0 AND (category = 'Mountainbike' OR category = 'Wandelen' AND metric <> 'avg_speed_kmh')
          GROUP BY ALL))
WHERE previous_value IS NULL OR value > previous_value
"""),
        "gear_retirement_check": f"""
WITH {FEED_CTES.strip().rstrip(',')}
SELECT g.gear_id, g.athlete_id, r.retired_at,
    CASE WHEN r.retired_at IS NOT NULL THEN count(f.activity_id) END AS activities_after,
    CASE WHEN r.retired_at IS NOT NULL THEN coalesce(sum(f.distance_km), 0) END AS distance_km_after,
    max(CAST(f.started AS TIMESTAMP)) AS last_started_at
FROM gear_catalog g LEFT JOIN gear_retirements r USING (gear_id)
LEFT JOIN flat f ON f.gear_id = g.gear_id AND CAST(f.started AS TIMESTAMP) > r.retired_at
WHERE g.retired GROUP BY g.gear_id, g.athlete_id, r.retired_at
""",
    }


REFERENCE_SQL = _sql()
