"""Personal records and the logbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import rules as R
from .ranking import positions_within, top_k_within


def board_entries(clean: DataFrame, boards=R.RECORD_BOARDS) -> DataFrame:
    """One row per (clean row, board it qualifies for): metric name and value > 0."""
    entries = F.array(*[
        F.when(F.col("category") == cat, F.struct(F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value")))
        for cat, metric in boards])
    exploded = clean.select("athlete_id", "year", "category", "started_at", F.explode(entries).alias("_e"))
    return (exploded.filter(F.col("_e").isNotNull())
            .select("athlete_id", "year", "category", "started_at", "_e.metric", "_e.value")
            .filter(F.col("value") > 0))


def personal_records_yearly(clean: DataFrame, boards=R.RECORD_BOARDS, depth: int = R.RECORD_DEPTH) -> DataFrame:
    """Top ``depth`` values per athlete, year, category and metric; ties go to
    the earlier start."""
    keys = ["athlete_id", "year", "category", "metric"]
    top = top_k_within(board_entries(clean, boards), keys, [F.col("value").desc(), F.col("started_at").asc()], depth)
    return top.select(*keys, F.col("rank").cast("int"), "value", "started_at")


def personal_records_all_time(clean: DataFrame, boards=R.RECORD_BOARDS, depth: int = R.RECORD_DEPTH) -> DataFrame:
    """Top ``depth`` values per athlete, category and metric over all years."""
    keys = ["athlete_id", "category", "metric"]
    top = top_k_within(board_entries(clean, boards), keys, [F.col("value").desc(), F.col("started_at").asc()], depth)
    return top.select(*keys, F.col("rank").cast("int"), "value", "started_at")


def logbook(clean: DataFrame) -> DataFrame:
    """Every activity with its position in the athlete-year, newest first;
    those of the same second go by category, name, heart rate and km.
    Heart rate and km show only when positive."""
    rows = clean.select(
        "athlete_id", "year", "started_at", "category", "name",
        F.when(F.col("avg_hr") > 0, F.col("avg_hr")).alias("avg_hr"),
        F.when(F.col("distance_km") > 0, F.col("distance_km")).alias("distance_km"))
    order = [F.col("started_at").desc(), *[F.col(c).asc_nulls_first() for c in ("category", "name", "avg_hr", "distance_km")]]
    ranked = positions_within(rows, ["athlete_id", "year"], order, out="position")
    return ranked.select("athlete_id", "year", "position", "started_at", "category", "name", "avg_hr", "distance_km")


# --- reference SQL (DuckDB) ---------------------------------------------------

def _sql():
    from .cleaning import over_clean
    entries = """
entries AS (
    SELECT athlete_id, year, category, started_at, 'distance_km' AS metric, distance_km AS value FROM clean
        WHERE category IN ('Mountainbike', 'Wandelen')
    UNION ALL SELECT athlete_id, year, category, started_at, 'moving_s', moving_s FROM clean
        WHERE category IN ('Mountainbike', 'Wandelen')
    UNION ALL SELECT athlete_id, year, category, started_at, 'avg_speed_kmh', avg_speed_kmh FROM clean
        WHERE category = 'Mountainbike')"""
    return {
        "personal_records_yearly": over_clean("""
SELECT athlete_id, year, category, metric, CAST(r AS INTEGER) AS rank, value, started_at FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, year, category, metric ORDER BY value DESC, started_at) AS r
    FROM entries WHERE value > 0) WHERE r <= 3
""", entries),
        "personal_records_all_time": over_clean("""
SELECT athlete_id, category, metric, CAST(r AS INTEGER) AS rank, value, started_at FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id, category, metric ORDER BY value DESC, started_at) AS r
    FROM entries WHERE value > 0) WHERE r <= 3
""", entries),
    }


REFERENCE_SQL = _sql()
