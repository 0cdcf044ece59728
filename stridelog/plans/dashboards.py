"""The report jobs: the year report (one dashboard per athlete and year), the
career report (all-time gear and records) and the two as one table.

The clean table is written once, with the rejected rows beside it; every panel
is computed from that copy and written as its own table.  Each job returns its
panels as one long table of shown values.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions import labels
from ..operators import cleaning, gear, periods, records, streaks, totals
from ..session import stage, work_path
from ..sources import tables
from .refresh import clean_stored, stored_snapshots
from .report import snapshot_date

# What identifies a row of each panel, besides athlete and year.
YEAR_PANELS = {
    "yearly_kpi_deltas": ["measure"],
    "sport_summary": ["category"],
    "gear_usage_yearly": ["gear"],
    "monthly_sessions": ["category", "month"],
    "weekday_hour_heatmap": ["hour"],
    "cumulative_distance": ["day_of_year"],
    "personal_records_yearly": ["category", "metric", "rank"],
    "logbook": ["position"],
    "streak_summary": [],
}
CAREER_PANELS = {"gear_usage_all_time": ["gear"], "personal_records_all_time": ["category", "metric", "rank"]}
# Written and returned by the year report only.
MORE_YEAR_PANELS = {"yearly_kpi_labels": [], "athlete_year_overview": [], "hr_zone_distribution": ["zone"]}


def clean_table(spark: SparkSession, root: str, out_root: str, snapshots: str | None = None) -> DataFrame:
    """Clean all athletes once, write the table and the rejected rows, and
    return the stored copy.  ``snapshots`` names a store that a refresh keeps;
    without it, the snapshots of the data folder are read."""
    rows = stored_snapshots(spark, root, snapshots) if snapshots else tables.activity_rows(spark, root)
    clean = clean_stored(rows) if snapshots else cleaning.clean_activities(rows)
    clean.write.mode("overwrite").parquet(f"{out_root}/clean")
    cleaning.rejected_rows(rows).write.mode("overwrite").parquet(f"{out_root}/rejected")
    return spark.read.parquet(f"{out_root}/clean")


def write_logbook(book: DataFrame, path: str) -> None:
    """Write the logbook with every athlete-year in newest-first order:
    range partitioning keeps each file a contiguous, sorted key range, and
    a hot athlete-year spans several files instead of one task."""
    keys = ["athlete_id", "year", "position"]
    (book.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))


def current_streaks(clean: DataFrame, athletes: DataFrame, as_of) -> DataFrame:
    """Streaks as shown on the tab of the report's year, for athletes active in it."""
    year = F.year(as_of if not isinstance(as_of, dt.date) else F.lit(as_of))
    active = clean.select("athlete_id", "year").distinct().filter(F.col("year") == year)
    return streaks.streak_summary(clean, athletes, as_of).join(active, "athlete_id")


def year_panels(clean: DataFrame, athletes: DataFrame, as_of) -> dict[str, DataFrame]:
    yearly = stage(periods.kpis_with_prior(clean, as_of))
    return {
        "yearly_kpi_deltas": periods.yearly_kpi_deltas(clean, as_of, yearly),
        "yearly_kpi_labels": periods.yearly_kpi_labels(clean, as_of, yearly),
        "athlete_year_overview": periods.athlete_year_overview(clean, as_of, yearly),
        "sport_summary": periods.sport_summary(clean, as_of),
        "monthly_sessions": periods.monthly_sessions(clean),
        "weekday_hour_heatmap": periods.weekday_hour_heatmap(clean),
        "cumulative_distance": periods.cumulative_distance(clean, as_of),
        "gear_usage_yearly": gear.gear_usage_yearly(clean),
        "personal_records_yearly": records.personal_records_yearly(clean),
        "logbook": records.logbook(clean),
        "streak_summary": current_streaks(clean, athletes, as_of),
        "hr_zone_distribution": totals.hr_zone_distribution(clean),
    }


def career_panels(clean: DataFrame) -> dict[str, DataFrame]:
    return {"gear_usage_all_time": gear.gear_usage_all_time(clean),
            "personal_records_all_time": records.personal_records_all_time(clean)}


def shown_values(panel: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row per value that a panel shows: the panel, the row's keys joined
    by '/', the column, and the value as a number or as text."""
    def value(field: T.StructField):
        col, number = F.col(field.name), isinstance(field.dataType, (T.NumericType, T.BooleanType))
        shown = F.date_format(col, "yyyy-MM-dd HH:mm:ss") if isinstance(field.dataType, T.TimestampNTZType) else col
        return F.struct(F.lit(field.name).alias("field"), (col if number else F.lit(None)).cast("double").alias("number"),
                        (F.lit(None) if number else shown).cast("string").alias("text"))
    year = F.col("year") if "year" in panel.columns else F.lit(None).cast("int")
    fields = [f for f in panel.schema if f.name not in ("athlete_id", "year", *keys)]
    item = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    return (panel.select("athlete_id", year.alias("year"), F.lit(name).alias("panel"), item.alias("item"),
                         F.inline(F.array(*map(value, fields))))
            .filter("number is not null or text is not null"))


def write_panels(panels: dict[str, DataFrame], out_root: str) -> None:
    for name, panel in panels.items():
        if name == "logbook":
            write_logbook(panel, f"{out_root}/panels/{name}")
        else:
            panel.write.mode("overwrite").parquet(f"{out_root}/panels/{name}")


def read_panels(spark: SparkSession, out_root: str, keys: dict[str, list[str]]) -> DataFrame:
    """Written panels as one table of shown values."""
    return reduce(DataFrame.unionByName, [
        shown_values(spark.read.parquet(f"{out_root}/panels/{name}"), name, k) for name, k in keys.items()])


def year_report(spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.date | None = None,
                snapshots: str | None = None) -> DataFrame:
    """Write every panel of every athlete-year and return their shown values.
    Without ``out_root``, they go to a fresh folder below the checkpoint folder."""
    out_root = out_root or work_path(spark, "year-report")
    clean = clean_table(spark, root, out_root, snapshots)
    as_of = as_of or snapshot_date(tables.activity_rows(spark, root))
    write_panels(year_panels(clean, tables.athletes(spark, root), as_of), out_root)
    return read_panels(spark, out_root, YEAR_PANELS | MORE_YEAR_PANELS)


def career_report(spark: SparkSession, root: str, out_root: str | None = None, snapshots: str | None = None) -> DataFrame:
    """Write the all-time gear and record panels and return their shown values."""
    out_root = out_root or work_path(spark, "career-report")
    write_panels(career_panels(clean_table(spark, root, out_root, snapshots)), out_root)
    return read_panels(spark, out_root, CAREER_PANELS)


def full_dashboard(spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.date | None = None,
                   snapshots: str | None = None) -> DataFrame:
    """Every panel of each year tab and of the career tab (null year), written
    as one finished table of shown values."""
    out_root = out_root or work_path(spark, "dashboard")
    clean = clean_table(spark, root, out_root, snapshots)
    as_of = as_of or snapshot_date(tables.activity_rows(spark, root))
    panels = year_panels(clean, tables.athletes(spark, root), as_of) | career_panels(clean)
    keys = YEAR_PANELS | CAREER_PANELS
    write_panels({name: panels[name] for name in keys}, out_root)
    read_panels(spark, out_root, keys).write.mode("overwrite").parquet(f"{out_root}/dashboard")
    return spark.read.parquet(f"{out_root}/dashboard")


def _record_labels(board: DataFrame, panel: str) -> DataFrame:
    value = (F.when(F.col("metric") == "moving_s", labels.short_duration(F.col("value")))
             .otherwise(F.concat(labels.one_decimal(F.col("value")), F.when(F.col("metric") == "distance_km", " km").otherwise(" km/u"))))
    year = F.col("year") if "year" in board.columns else F.lit(None).cast("int")
    return board.select("athlete_id", year.alias("year"), F.lit(panel).alias("panel"), F.concat_ws("/", "category", "metric", "rank").alias("item"),
                        value.alias("value_label"), F.date_format("started_at", "dd-MM-yy").alias("date_label"))


def dashboard_labels(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The values and dates of the streak box, the record boards and the logbook, as shown."""
    clean = stage(cleaning.clean_activities(tables.activity_rows(spark, root)))
    as_of = as_of or snapshot_date(tables.activity_rows(spark, root))

    def streak(item: str, unit: str, start_format: str):
        length, start, end = (F.col(c) for c in (f"max_{item}s", f"max_{item}_start", f"max_{item}_end"))
        return F.struct(F.lit(f"{item}s").alias("item"), F.concat(length.cast("string"), F.lit(f" {unit}")).alias("value_label"),
                        labels.span_label(start, end, length, start_format).alias("date_label"))
    box = current_streaks(clean, tables.athletes(spark, root), as_of).select(
        "athlete_id", "year", F.lit("streak_summary").alias("panel"),
        F.inline(F.array(streak("day", "dagen", "dd MMM"), streak("week", "weken", "dd MMM yy"))))
    book = records.logbook(clean)
    shown = lambda name, label: F.struct(F.concat(F.col("position").cast("string"), F.lit(f"/{name}")).alias("item"),
                                         F.coalesce(label, F.lit("-")).alias("value_label"))
    lines = book.select("athlete_id", "year", F.lit("logbook").alias("panel"), F.date_format("started_at", "dd-MM").alias("date_label"),
                        F.inline(F.array(shown("km", labels.one_decimal(F.col("distance_km"))), shown("bpm", labels.plain_whole(F.col("avg_hr"))))))
    boards = [_record_labels(records.personal_records_yearly(clean), "personal_records_yearly"),
              _record_labels(records.personal_records_all_time(clean), "personal_records_all_time")]
    return reduce(DataFrame.unionByName, [box, *boards, lines])
