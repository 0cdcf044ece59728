"""Report-stage jobs over the snapshot table ``activity_rows``.

``as_of`` replaces the wall clock.  When it is not given, a job uses the
date of the newest snapshot in the data (the moment the reports describe),
computed inside the job's own plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators import approx, cleaning, forecast, gear, insights, periods, records, streaks, suspects, totals
from ..sources import tables


def snapshot_date(rows: DataFrame) -> Column:
    """Date of the newest snapshot, as a scalar subquery evaluated inside the
    plan of the report that uses it."""
    return rows.select(F.max(F.to_date("snapshot_at"))).scalar()


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.activity_rows(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_activities(_rows(spark, root))


def _as_of(spark: SparkSession, root: str, as_of: dt.date | None):
    return as_of or snapshot_date(tables.load(spark, root, "activity_rows"))


# --- cleaning ---------------------------------------------------------------

def clean_activities(spark: SparkSession, root: str) -> DataFrame:
    """The typed, classified activity table every report reads."""
    return _clean(spark, root)


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot measure texts as numbers: decimal commas repaired, unreadable
    core measures 0, unreadable heart rate and watts null."""
    out = cleaning.coerce_numerics(_rows(spark, root))
    return out.select("athlete_id", "started", "name", "activity_type", "gear", "distance_km", "elevation_m",
                      "moving_s", "avg_speed", "calories", "avg_hr", "avg_watts")


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Start texts read as timestamps (Dutch day-month-year or ISO); unreadable rows dropped."""
    return cleaning.normalize_timestamps(_rows(spark, root)).select("athlete_id", "started", "started_at")


def classify_activities(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot row with its category from the ordered keyword rules."""
    return cleaning.classify_activities(_rows(spark, root)).select(
        "athlete_id", "started", "name", "activity_type", "category")


def add_calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of every clean row, with report weeks starting on Tuesday."""
    return cleaning.add_calendar_fields(_clean(spark, root).drop("year", "day_of_year")).select(
        "athlete_id", "started_at", "year", "month", "day_of_year", "hour", "weekday", "date", "week_start")


def normalize_speed_units(spark: SparkSession, root: str) -> DataFrame:
    """Per-athlete speed unit guess: speeds converted from m/s when the athlete's mean is below 10."""
    rows = cleaning.normalize_timestamps(cleaning.coerce_numerics(_rows(spark, root)))
    return cleaning.normalize_speed_units(rows).select(
        "athlete_id", "started_at", F.col("avg_speed").alias("speed_raw"), "avg_speed_kmh", "converted")


def canonicalize_gear(spark: SparkSession, root: str) -> DataFrame:
    """Gear names cleaned and relabelled by the ordered gear rules."""
    rows = cleaning.normalize_timestamps(_rows(spark, root))
    rows = cleaning.classify_activities(rows)
    return cleaning.canonicalize_gear(rows).select("athlete_id", "started_at", "category", "gear_raw", "gear")


def hr_zones(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate zone of every clean row."""
    return cleaning.hr_zones(_clean(spark, root)).select("athlete_id", "started_at", "avg_hr", "zone")


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows dropped for an unreadable start time, with the reason."""
    return cleaning.rejected_rows(_rows(spark, root)).select("athlete_id", "started", "name", "reason")


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-athlete data-quality counts of the snapshot."""
    return cleaning.snapshot_quality_report(_rows(spark, root))


# --- year report panels -----------------------------------------------------

def active_years(spark: SparkSession, root: str) -> DataFrame:
    """Years with data per athlete, newest first."""
    return periods.active_years(_clean(spark, root))


def yearly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and totals per athlete and year."""
    return periods.yearly_kpis(_clean(spark, root))


def comparable_period(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each athlete-year paired with the prior year's rows, cut at the report date's day in the current year."""
    out = periods.comparable_period(_clean(spark, root), _as_of(spark, root, as_of))
    return out.select("athlete_id", "year", "started_at", "category", "distance_km", "moving_s", "calories",
                      "elevation_m")


def yearly_kpi_deltas(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Yearly measures against the comparable prior period, with direction."""
    return periods.yearly_kpi_deltas(_clean(spark, root), _as_of(spark, root, as_of))


def yearly_kpi_labels(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Yearly headline figures as display text."""
    return periods.yearly_kpi_labels(_clean(spark, root), _as_of(spark, root, as_of))


def sport_summary(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Sport cards per athlete, year and category with prior-period values."""
    return periods.sport_summary(_clean(spark, root), _as_of(spark, root, as_of))


def monthly_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sessions of three categories, this year beside the whole prior year."""
    return periods.monthly_sessions(_clean(spark, root))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Sessions by start hour and weekday per athlete and year."""
    return periods.weekday_hour_heatmap(_clean(spark, root))


def cumulative_distance(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily and running km for each athlete's five latest years."""
    return periods.cumulative_distance(_clean(spark, root), _as_of(spark, root, as_of))


def athlete_year_overview(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Headline row per athlete and year: totals, changes, main sport."""
    return periods.athlete_year_overview(_clean(spark, root), _as_of(spark, root, as_of))


def kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Totals per athlete-year-category, athlete-year and athlete."""
    return periods.kpi_rollup(_clean(spark, root))


def hr_zone_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, time and share per heart-rate zone, athlete and year."""
    return totals.hr_zone_distribution(_clean(spark, root))


# --- gear, totals, streaks, records ----------------------------------------

def gear_usage_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Km and time per gear and year beside the gear's all-time totals."""
    return gear.gear_usage_yearly(_clean(spark, root))


def gear_usage_all_time(spark: SparkSession, root: str) -> DataFrame:
    """Career km and time per gear with its kind."""
    return gear.gear_usage_all_time(_clean(spark, root))


def gear_dominant_category(spark: SparkSession, root: str) -> DataFrame:
    """Dominant category per gear, per year and all time."""
    return gear.gear_dominant_category(_clean(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and totals per athlete and day."""
    return totals.daily_totals(_clean(spark, root))


def weekly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, km, time and active days per athlete and Tuesday-to-Monday week."""
    return totals.weekly_totals(_clean(spark, root))


def career_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime totals and span for every athlete."""
    return totals.career_totals(_clean(spark, root), tables.athletes(spark, root))


def athlete_distance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Athletes ranked by yearly km within each category."""
    return totals.athlete_distance_ranking(_clean(spark, root))


def longest_day_streak(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive active days per athlete."""
    return streaks.longest_day_streak(_clean(spark, root), tables.athletes(spark, root))


def current_day_streak(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Latest daily run per athlete at the report date (a lapsed run counts one short)."""
    return streaks.current_day_streak(_clean(spark, root), tables.athletes(spark, root), _as_of(spark, root, as_of))


def longest_week_streak(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive active weeks per athlete."""
    return streaks.longest_week_streak(_clean(spark, root), tables.athletes(spark, root))


def current_week_streak(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Current weekly run per athlete at the report date."""
    return streaks.current_week_streak(_clean(spark, root), tables.athletes(spark, root), _as_of(spark, root, as_of))


def streak_summary(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """All four streak figures per athlete."""
    return streaks.streak_summary(_clean(spark, root), tables.athletes(spark, root), _as_of(spark, root, as_of))


def personal_records_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Top three distances, durations and speeds per athlete, year and sport."""
    return records.personal_records_yearly(_clean(spark, root))


def personal_records_all_time(spark: SparkSession, root: str) -> DataFrame:
    """Top three distances, durations and speeds per athlete and sport."""
    return records.personal_records_all_time(_clean(spark, root))


def logbook(spark: SparkSession, root: str) -> DataFrame:
    """Every activity with its newest-first position in the athlete-year."""
    return records.logbook(_clean(spark, root))


def record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Every time an athlete broke a personal record, with the record it replaced."""
    return insights.record_progression(_clean(spark, root))


def training_load(spark: SparkSession, root: str) -> DataFrame:
    """Last week's training time against the last four weeks, on every training day."""
    return insights.training_load(_clean(spark, root))


def yearly_goal_progress(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Km so far against each athlete's yearly goal, and the daily km still needed."""
    return insights.yearly_goal_progress(_clean(spark, root), tables.athlete_goals(spark, root), _as_of(spark, root, as_of))


def record_outliers(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Recordings far above what the athlete usually does, with the record places they take."""
    return suspects.record_outliers(_clean(spark, root), factor)


def speed_unit_check(spark: SparkSession, root: str) -> DataFrame:
    """Athletes' speed units by distance and time, beside the guess by the mean speed."""
    return suspects.speed_unit_check(cleaning.clean_activities(_rows(spark, root), keep=["avg_speed", "converted"]))


def year_end_forecast(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Km expected by the end of the year, tested on the year before."""
    return forecast.year_end_forecast(_clean(spark, root), _as_of(spark, root, as_of))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distance quantiles per year and category."""
    return approx.approx_distance_quantiles(_clean(spark, root))


def approx_active_days(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active days per athlete."""
    return approx.approx_active_days(_clean(spark, root))


def approx_monthly_active_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active athletes per month."""
    return approx.approx_monthly_active_athletes(_clean(spark, root))


# --- learned estimates --------------------------------------------------------

def calorie_estimator(spark: SparkSession, root: str) -> DataFrame:
    """Calories learned from the other measures and estimated for every clean row."""
    from ..operators import learning
    return learning.calorie_estimator(_clean(spark, root))


def activity_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Activity type learned from distance, time, elevation, heart rate, watts and hour."""
    from ..operators import learning
    return learning.activity_type_classifier(_clean(spark, root))
