"""Audits over the refresh inputs: which recording device logged what, and
how catalog gear is actually used."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.numbers import exact_sum


def device_usage(flat: DataFrame, parsed_details: DataFrame) -> DataFrame:
    """Per athlete and recording device (of each activity's latest successful
    detail; 'unknown' when it names none): activities, km and moving time."""
    latest = (parsed_details.filter(F.col("http_status") == 200)
              .groupBy("athlete_id", "activity_id")
              .agg(F.max(F.struct("fetched_at", F.coalesce(F.col("device_name"), F.lit("unknown")).alias("d")))
                   .alias("_l"))
              .select("athlete_id", "activity_id", F.col("_l.d").alias("device_name")))
    joined = flat.join(latest, ["athlete_id", "activity_id"])
    return joined.groupBy("athlete_id", "device_name").agg(
        F.count(F.lit(1)).alias("activities"), exact_sum(F.col("distance_km")).alias("distance_km"),
        F.sum("moving_s").alias("moving_s"))


def gear_catalog_usage(flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog gear with its use in the feed: activities, km, first and
    last start, and whether it was used before it was added to the catalog."""
    use = (flat.filter(F.col("gear_id").isNotNull())
           .withColumn("_start", F.col("started").try_cast("timestamp_ntz"))
           .groupBy("gear_id").agg(
               F.count(F.lit(1)).alias("activities"), exact_sum(F.col("distance_km")).alias("distance_km"),
               F.min("_start").alias("first_started_at"), F.max("_start").alias("last_started_at")))
    out = catalog.join(use, "gear_id", "left")
    return out.select(
        "athlete_id", "gear_id", "gear_name", "kind", "retired", "added_at",
        F.coalesce(F.col("activities"), F.lit(0)).alias("activities"),
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        "first_started_at", "last_started_at",
        F.coalesce(F.col("first_started_at") < F.col("added_at"), F.lit(False)).alias("used_before_added"))


def _sql():
    from .ingest import FEED_CTES
    return {
        "device_usage": f"""WITH {FEED_CTES.strip()},
latest AS (
    SELECT athlete_id, activity_id,
        arg_max(d, (fetched_at, d)) AS device_name
    FROM (SELECT *, coalesce(json_extract_string(body, '$.device_name'), 'unknown') AS d FROM activity_details)
    WHERE http_status = 200 GROUP BY ALL)
SELECT f.athlete_id, l.device_name, count(*) AS activities, sum(f.distance_km) AS distance_km,
    sum(f.moving_s) AS moving_s
FROM flat f JOIN latest l USING (athlete_id, activity_id) GROUP BY ALL""",
        "gear_catalog_usage": f"""WITH {FEED_CTES.strip()},
used AS (
    SELECT gear_id, count(*) AS activities, sum(distance_km) AS distance_km,
        min(CAST(started AS TIMESTAMP)) AS first_started_at, max(CAST(started AS TIMESTAMP)) AS last_started_at
    FROM flat WHERE gear_id IS NOT NULL GROUP BY gear_id)
SELECT g.athlete_id, g.gear_id, g.gear_name, g.kind, g.retired, g.added_at, coalesce(u.activities, 0) AS activities,
    coalesce(u.distance_km, 0) AS distance_km, u.first_started_at, u.last_started_at,
    coalesce(u.first_started_at < g.added_at, false) AS used_before_added
FROM gear_catalog g LEFT JOIN used u USING (gear_id)""",
    }


REFERENCE_SQL = _sql()
