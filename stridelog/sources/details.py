"""The detail fetch log: one row per detail request with its JSON body."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

BODY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("calories", T.DoubleType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("message", T.StringType()),
])


def read_activity_details(details: DataFrame) -> DataFrame:
    """Typed rows, every request kept.  ``calories`` only for status 200."""
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    return details.select(
        "activity_id", "athlete_id", "fetched_at", "http_status",
        F.when(F.col("http_status") == 200, body["calories"]).alias("calories"),
        body["message"].alias("message"), body["device_name"].alias("device_name"))


def latest_success(parsed: DataFrame) -> DataFrame:
    """Per activity, the status-200 detail with the latest fetch (ties: the
    larger calories, absent lowest).  ``has_detail`` marks activities with one."""
    ok = parsed.filter(F.col("http_status") == 200)
    best = F.max(F.struct("fetched_at", F.col("calories").isNotNull().alias("has"), F.col("calories").alias("c")))
    return (ok.groupBy("athlete_id", "activity_id").agg(best.alias("_b"))
            .select("athlete_id", "activity_id", F.col("_b.c").alias("detail_calories"),
                    F.lit(True).alias("has_detail")))


def detail_fetch_audit(details: DataFrame) -> DataFrame:
    """Per-athlete outcome counts of detail requests."""
    parsed = details.withColumn(
        "_has_cal", (F.col("http_status") == 200) & F.from_json(F.col("body"), BODY_SCHEMA)["calories"].isNotNull())
    per_activity = parsed.groupBy("athlete_id", "activity_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("http_status") == 200).alias("ok"),
        F.count_if(F.col("http_status") == 404).alias("nf"), F.count_if(F.col("http_status") == 429).alias("rl"),
        F.count_if(F.col("_has_cal")).alias("wc"))
    return per_activity.groupBy("athlete_id").agg(
        F.sum("n").alias("requests"), F.sum("ok").alias("ok"), F.sum("nf").alias("not_found"),
        F.sum("rl").alias("rate_limited"), F.sum("wc").alias("with_calories"),
        F.count(F.lit(1)).alias("activities"), F.count_if(F.col("n") > 1).alias("refetched"))


# --- reference SQL (DuckDB) ---------------------------------------------------

REFERENCE_SQL = {
    "read_activity_details": """
SELECT activity_id, athlete_id, fetched_at, http_status,
    CASE WHEN http_status = 200 THEN TRY_CAST(json_extract(body, '$.calories') AS DOUBLE) END AS calories,
    json_extract_string(body, '$.message') AS message, json_extract_string(body, '$.device_name') AS device_name
FROM activity_details""",
    "detail_fetch_audit": """
SELECT athlete_id, count(*) AS requests, count(*) FILTER (WHERE http_status = 200) AS ok,
    count(*) FILTER (WHERE http_status = 404) AS not_found, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
    count(*) FILTER (WHERE http_status = 200 AND json_extract(body, '$.calories') IS NOT NULL
                     AND json_type(json_extract(body, '$.calories')) <> 'NULL') AS with_calories,
    count(DISTINCT activity_id) AS activities,
    (SELECT count(*) FROM (SELECT activity_id FROM activity_details d2 WHERE d2.athlete_id = d.athlete_id
                           GROUP BY activity_id HAVING count(*) > 1)) AS refetched
FROM activity_details d GROUP BY athlete_id""",
}
