"""Day and week streaks (gaps and islands).

Islands are computed over the distinct active dates (or week starts) of an
athlete, so the per-athlete window holds at most one row per calendar day,
however many activities a busy athlete logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.calendar import WEEK_START_DAYOFWEEK, as_date, week_start


def _islands(points: DataFrame, col: str, step_days: int) -> DataFrame:
    """Maximal runs of ``col`` values ``step_days`` apart, per athlete."""
    w = Window.partitionBy("athlete_id").orderBy(col)
    tagged = points.withColumn("_grp", F.date_sub(F.col(col), F.row_number().over(w) * step_days))
    return tagged.groupBy("athlete_id", "_grp").agg(
        F.min(col).alias("start"), F.max(col).alias("end"), F.count(F.lit(1)).cast("int").alias("length"))


def active_dates(clean: DataFrame) -> DataFrame:
    """Distinct active dates, the athletes dealt over all shuffle partitions.

    Rows this narrow take little room until they are sorted, so partitions merged
    by their size in bytes would put the dates of most athletes in one task."""
    dates = clean.select("athlete_id", F.to_date("started_at").alias("date")).distinct()
    return dates.repartition(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), "athlete_id")


def active_weeks(clean: DataFrame, start_dayofweek: int = WEEK_START_DAYOFWEEK) -> DataFrame:
    """Distinct week starts; weeks begin on ``start_dayofweek`` (Spark's
    dayofweek numbering, Sunday = 1; the default 3 is Tuesday)."""
    return active_dates(clean).select("athlete_id", week_start(F.col("date"), start_dayofweek).alias("week")).distinct()


def _longest(islands: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("s"), F.col("end").alias("e")))
    return islands.groupBy("athlete_id").agg(best.alias("_b")).select(
        "athlete_id", (-F.col("_b.neg")).alias("max_len"), F.col("_b.s").alias("start_date"),
        F.col("_b.e").alias("end_date"))


def _latest(islands: DataFrame) -> DataFrame:
    last = F.max(F.struct(F.col("end").alias("e"), F.col("length").alias("n")))
    return islands.groupBy("athlete_id").agg(last.alias("_l")).select(
        "athlete_id", F.col("_l.e").alias("last"), F.col("_l.n").alias("last_len"))


def _every_athlete(athletes: DataFrame, per: DataFrame) -> DataFrame:
    return athletes.select("athlete_id").join(per, "athlete_id", "left")


def longest_day_streak(clean: DataFrame, athletes: DataFrame) -> DataFrame:
    """Longest run of consecutive active days; the earliest wins ties."""
    out = _every_athlete(athletes, _longest(_islands(active_dates(clean), "date", 1)))
    return out.select("athlete_id", F.coalesce(F.col("max_len"), F.lit(0)).alias("max_days"),
                      "start_date", "end_date")


def current_day_streak(clean: DataFrame, athletes: DataFrame, as_of: dt.date | Column, reset_lapsed: bool = False) -> DataFrame:
    """Length of the latest daily run.  A run that ended before ``as_of`` - 1
    counts one short (``reset_lapsed`` gives 0 instead)."""
    out = _every_athlete(athletes, _latest(_islands(active_dates(clean), "date", 1)))
    fresh = F.col("last") >= F.date_sub(as_date(as_of), 1)
    lapsed = F.lit(0) if reset_lapsed else F.col("last_len") - 1
    cur = F.when(F.col("last").isNull(), F.lit(0)).when(fresh, F.col("last_len")).otherwise(lapsed)
    return out.select("athlete_id", cur.cast("int").alias("cur_days"), F.col("last").alias("last_date"))


def longest_week_streak(clean: DataFrame, athletes: DataFrame,
                        start_dayofweek: int = WEEK_START_DAYOFWEEK) -> DataFrame:
    """Longest run of consecutive active weeks; the end is the last week's
    final day (a Monday for the default Tuesday weeks)."""
    out = _every_athlete(athletes, _longest(_islands(active_weeks(clean, start_dayofweek), "week", 7)))
    return out.select("athlete_id", F.coalesce(F.col("max_len"), F.lit(0)).alias("max_weeks"),
                      "start_date", F.date_add(F.col("end_date"), 6).alias("end_date"))


def current_week_streak(clean: DataFrame, athletes: DataFrame, as_of: dt.date | Column,
                        start_dayofweek: int = WEEK_START_DAYOFWEEK) -> DataFrame:
    """Length of the latest weekly run if its last week starts at most 7 days
    before the ``as_of`` week, else 0."""
    as_of_week = week_start(as_date(as_of), start_dayofweek)
    out = _every_athlete(athletes, _latest(_islands(active_weeks(clean, start_dayofweek), "week", 7)))
    live = F.datediff(as_of_week, F.col("last")) <= 7
    cur = F.when(F.col("last").isNotNull() & live, F.col("last_len")).otherwise(F.lit(0))
    return out.select("athlete_id", cur.cast("int").alias("cur_weeks"), F.col("last").alias("last_week"))


def _runs(islands: DataFrame) -> DataFrame:
    """Longest run (earliest on ties) and latest run per athlete, in one pass."""
    longest = F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("s"), F.col("end").alias("e")))
    latest = F.max(F.struct(F.col("end").alias("e"), F.col("length").alias("n")))
    return islands.groupBy("athlete_id").agg(longest.alias("_b"), latest.alias("_l"))


def streak_summary(clean: DataFrame, athletes: DataFrame, as_of: dt.date | Column,
                   start_dayofweek: int = WEEK_START_DAYOFWEEK) -> DataFrame:
    """All four streak figures per athlete.  Day and week islands are built
    once each; longest and current runs come from the same aggregation."""
    dates = active_dates(clean)
    weeks = dates.select("athlete_id", week_start(F.col("date"), start_dayofweek).alias("week")).distinct()
    days_runs = _runs(_islands(dates, "date", 1)).select(
        "athlete_id", F.col("_b").alias("db"), F.col("_l").alias("dl"))
    week_runs = _runs(_islands(weeks, "week", 7)).select(
        "athlete_id", F.col("_b").alias("wb"), F.col("_l").alias("wl"))
    as_of_week = week_start(as_date(as_of), start_dayofweek)
    out = athletes.select("athlete_id").join(days_runs, "athlete_id", "left").join(week_runs, "athlete_id", "left")
    fresh = F.col("dl.e") >= F.date_sub(as_date(as_of), 1)
    cur_days = F.when(F.col("dl.e").isNull(), F.lit(0)).when(fresh, F.col("dl.n")).otherwise(F.col("dl.n") - 1)
    live = F.col("wl.e").isNotNull() & (F.datediff(as_of_week, F.col("wl.e")) <= 7)
    return out.select(
        "athlete_id", cur_days.cast("int").alias("cur_days"),
        F.coalesce(-F.col("db.neg"), F.lit(0)).cast("int").alias("max_days"),
        F.col("db.s").alias("max_day_start"), F.col("db.e").alias("max_day_end"),
        F.when(live, F.col("wl.n")).otherwise(F.lit(0)).cast("int").alias("cur_weeks"),
        F.coalesce(-F.col("wb.neg"), F.lit(0)).cast("int").alias("max_weeks"),
        F.col("wb.s").alias("max_week_start"), F.date_add(F.col("wb.e"), 6).alias("max_week_end"))


# --- reference SQL (DuckDB), as_of 2026-10-31 ---------------------------------

def _sql():
    from .cleaning import over_clean
    islands = """
days AS (SELECT DISTINCT athlete_id, CAST(started_at AS DATE) AS d FROM clean),
day_runs AS (
    SELECT athlete_id, min(d) AS s, max(d) AS e, CAST(count(*) AS INTEGER) AS n
    FROM (SELECT athlete_id, d, d - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY d) AS INTEGER) AS g FROM days)
    GROUP BY athlete_id, g),
weeks AS (SELECT DISTINCT athlete_id, CAST(d - CAST((isodow(d) + 5) % 7 AS INTEGER) AS DATE) AS w FROM days),
week_runs AS (
    SELECT athlete_id, min(w) AS s, max(w) AS e, CAST(count(*) AS INTEGER) AS n
    FROM (SELECT athlete_id, w, w - CAST(7 * row_number() OVER (PARTITION BY athlete_id ORDER BY w) AS INTEGER) AS g
          FROM weeks)
    GROUP BY athlete_id, g)"""
    return {
        "longest_day_streak": over_clean("""
SELECT a.athlete_id, coalesce(b.n, 0) AS max_days, b.s AS start_date, b.e AS end_date
FROM athletes a LEFT JOIN (
    SELECT athlete_id, arg_min(n, (-n, s)) AS n, arg_min(s, (-n, s)) AS s, arg_min(e, (-n, s)) AS e
    FROM day_runs GROUP BY athlete_id) b USING (athlete_id)
""", islands),
        "current_day_streak": over_clean("""
SELECT a.athlete_id,
    CAST(CASE WHEN l.e IS NULL THEN 0 WHEN l.e >= DATE '2026-10-30' THEN l.n ELSE l.n - 1 END AS INTEGER) AS cur_days,
    l.e AS last_date
FROM athletes a LEFT JOIN (SELECT athlete_id, max(e) AS e, arg_max(n, e) AS n FROM day_runs GROUP BY athlete_id) l
    USING (athlete_id)
""", islands),
        "longest_week_streak": over_clean("""
SELECT a.athlete_id, coalesce(b.n, 0) AS max_weeks, b.s AS start_date, CAST(b.e + 6 AS DATE) AS end_date
FROM athletes a LEFT JOIN (
    SELECT athlete_id, arg_min(n, (-n, s)) AS n, arg_min(s, (-n, s)) AS s, arg_min(e, (-n, s)) AS e
    FROM week_runs GROUP BY athlete_id) b USING (athlete_id)
""", islands),
        "current_week_streak": over_clean("""
SELECT a.athlete_id,
    CAST(CASE WHEN l.e IS NOT NULL AND DATE '2026-10-27' - l.e <= 7 THEN l.n ELSE 0 END AS INTEGER) AS cur_weeks,
    l.e AS last_week
FROM athletes a LEFT JOIN (SELECT athlete_id, max(e) AS e, arg_max(n, e) AS n FROM week_runs GROUP BY athlete_id) l
    USING (athlete_id)
""", islands),
    }


REFERENCE_SQL = _sql()
