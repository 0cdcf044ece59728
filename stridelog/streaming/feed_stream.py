"""Continuous ingest of landed feed pages and detail records.

Landings arrive as files in any order, some twice, some days late.  Every
job keeps its progress in a checkpoint folder, so a restart resumes without
losing or double-counting landings, and its sink writes one folder per
micro-batch id in overwrite mode, so a batch replayed after a failure replaces
its own output instead of duplicating it.  No watermark is set: late landings
are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.numbers import exact_sum
from ..operators.ingest import FLAT_FIELDS
from ..session import work_path
from ..sources import details as details_src
from ..sources import feed as feed_src
from ..sources import versions

FEED_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()), T.StructField("athlete_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("payload", T.StringType())])
DETAIL_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()), T.StructField("athlete_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType())])


def landing_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """A glob that matches exactly the table file ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def _version(elements: DataFrame) -> DataFrame:
    """Feed elements with the ordering key and snapshot-shaped fields."""
    return elements.select(
        "athlete_id", "activity_id",
        F.struct("fetched_at", "page_no", "item_no",
                 F.regexp_replace(F.regexp_replace("start_date_local", "T", " "), "Z", "").alias("started"),
                 "start_date_local", "name", "api_type",
                 (F.col("distance") / 1000.0).alias("distance_km"),
                 F.coalesce(F.col("total_elevation_gain"), F.lit(0.0)).alias("elevation_m"),
                 F.col("moving_time").alias("moving_s"), (F.col("average_speed") * 3.6).alias("avg_speed_kmh"),
                 F.col("average_heartrate").alias("avg_hr"), F.col("average_watts").alias("avg_watts"),
                 "gear_id").alias("v"))


def _batch_sink(out_root: str, reduce=lambda batch: batch):
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")
    return write


def _run(query_writer, checkpoint: str, sink, available_now: bool):
    writer = query_writer.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_feed_ingest(landings: DataFrame, checkpoint: str, out_root: str, quarantine_root: str,
                      available_now: bool = True):
    """Start the ingest: each micro-batch writes the latest version, by
    (fetched_at, page_no, item_no), of the activities it holds.  Error and
    unparseable payloads go to ``quarantine_root`` through an exactly-once file sink."""
    elements = _version(feed_src.read_feed_pages(landings, dedupe=False))
    main = _run(elements.writeStream, f"{checkpoint}/versions", _batch_sink(out_root, _latest), available_now)
    bad = (feed_src.classify_landings(landings).filter(F.col("kind").isin("object", "malformed"))
           .select(*feed_src.LANDING_COLUMNS, "kind", "message", "payload"))
    side = (bad.writeStream.format("parquet").option("path", quarantine_root)
            .option("checkpointLocation", f"{checkpoint}/quarantine"))
    side = side.trigger(availableNow=True) if available_now else side.trigger(processingTime="30 seconds")
    return main, side.start()


def _latest(found: DataFrame) -> DataFrame:
    return found.groupBy("athlete_id", "activity_id").agg(F.max("v").alias("v"))


def _versions_so_far(spark: SparkSession, out_root: str, compact_root: str | None) -> tuple[DataFrame, DataFrame]:
    """The latest version of every activity, and the batches newer than the compacted table."""
    batches = spark.read.parquet(out_root)
    compacted = versions.read_version(spark, compact_root) if compact_root else None
    if compacted is None:
        return _latest(batches), batches
    newer = batches.filter(F.col("batch_id") > compacted.select(F.max("through")).scalar())
    return _latest(compacted.drop("through").unionByName(newer.drop("batch_id"))), newer


def compact_versions(spark: SparkSession, out_root: str, compact_root: str) -> None:
    """Write the latest versions as one table, so that readers need only the
    batches after it.  Run it between runs of the stream, as often as suits."""
    latest, newer = _versions_so_far(spark, out_root, compact_root)
    through = newer.agg(F.max("batch_id")).first()[0]
    if through is not None:
        table = latest.withColumn("through", F.lit(through))
        versions.switch_version(spark, compact_root, versions.write_version(table, compact_root))


def current_versions(spark: SparkSession, out_root: str, compact_root: str | None = None) -> DataFrame:
    """The ingest result: the latest version of every activity seen so far."""
    latest, _ = _versions_so_far(spark, out_root, compact_root)
    return latest.select("athlete_id", "activity_id", *[F.col(f"v.{c}").alias(c) for c in FLAT_FIELDS
                                                       if c != "start_date_local"],
                         F.col("v.fetched_at").alias("fetched_at"))


def daily_totals(current: DataFrame) -> DataFrame:
    """Per athlete and day: activities in their current version, km and moving time."""
    return current.groupBy("athlete_id", F.to_date(F.substring("started", 1, 10)).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), exact_sum(F.col("distance_km")).alias("distance_km"),
        F.sum("moving_s").alias("moving_s"))


# --- latest calories per activity from the detail log ---------------------

def start_calorie_details(details: DataFrame, checkpoint: str, out_root: str, available_now: bool = True):
    """Start the detail stream: a keyed aggregate per activity counts requests
    and keeps the latest successful calories (ties: the larger value)."""
    parsed = details_src.read_activity_details(details)
    agg = parsed.groupBy("activity_id").agg(
        F.max("athlete_id").alias("athlete_id"), F.count(F.lit(1)).alias("requests"),
        F.max(F.when(F.col("calories").isNotNull(), F.struct("fetched_at", "calories")))["calories"].alias("calories"),
        F.max("fetched_at").alias("last_fetched_at"))
    return _run(agg.writeStream.outputMode("update"), checkpoint, _batch_sink(out_root), available_now)


def calorie_details_state(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest emitted aggregate of every activity."""
    changes = spark.read.parquet(out_root)
    latest = changes.groupBy("activity_id").agg(F.max(F.struct(
        F.col("batch_id"), "athlete_id", "requests", "calories", "last_fetched_at")).alias("s"))
    return latest.select("activity_id", "s.athlete_id", "s.requests", "s.calories", "s.last_fetched_at")


# --- jobs over a data folder -----------------------------------------------

def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_feed_ingest(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream ``feed_pages`` to completion and return the current versions."""
    work = work_root or work_path(spark, "stream-feed-ingest")
    landings = landing_stream(spark, table_glob(root, "feed_pages"), FEED_SCHEMA, base_path=root)
    _await(*start_feed_ingest(landings, f"{work}/checkpoint", f"{work}/versions", f"{work}/quarantine"))
    return current_versions(spark, f"{work}/versions")


def stream_daily_totals(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Stream ``feed_pages`` to completion and total the current versions by day."""
    return daily_totals(stream_feed_ingest(spark, root, work_root))


def stream_calorie_details(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    work = work_root or work_path(spark, "stream-calorie-details")
    details = landing_stream(spark, table_glob(root, "activity_details"), DETAIL_SCHEMA, base_path=root)
    _await(start_calorie_details(details, f"{work}/checkpoint", f"{work}/state"))
    return calorie_details_state(spark, f"{work}/state")
