"""Landed pages of the paged activity feed.

A landing is one HTTP response: a JSON array of activity objects, ``[]``
(end of the feed), a JSON error object with a ``message``, or text cut off
mid-way.  Payloads are parsed with a declared schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

ELEMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("start_date_local", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    # Whole seconds, sometimes written as 12.0.
    T.StructField("moving_time", T.DoubleType()),
    T.StructField("elapsed_time", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("total_elevation_gain", T.DoubleType()),
    T.StructField("average_heartrate", T.DoubleType()),
    T.StructField("average_watts", T.DoubleType()),
    T.StructField("gear_id", T.StringType()),
])
ERROR_SCHEMA = T.StructType([T.StructField("message", T.StringType())])
# Enough of an element to validate a feed: its id.
ID_SCHEMA = T.StructType([T.StructField("id", T.LongType())])

LANDING_COLUMNS = ["landing_id", "athlete_id", "page_no", "fetched_at", "http_status"]


def _in_array(payload: Column) -> Column:
    """A payload as the first of two elements, the second being ``[]``.  The parser
    ignores what follows a value; here such text spoils the array or its length."""
    return F.concat(F.lit("["), payload, F.lit(",[]]"))


def _only(values: Column) -> Column:
    """The payload's own value in a parsed ``_in_array``."""
    return F.when(F.size(values) == 2, values[0])


def _elements(payload: Column, element_schema: T.StructType) -> Column:
    """The elements of an array payload; null when it is not valid JSON.  Elements
    that are no objects, which the schema rejects, count as objects without fields."""
    def parse(kind: T.DataType) -> Column:
        return _only(F.from_json(_in_array(payload), T.ArrayType(T.ArrayType(kind))))
    loose = F.transform(parse(T.StringType()), lambda e: F.from_json(e, element_schema))
    return F.coalesce(parse(element_schema), loose)


def classify_landings(feed: DataFrame, element_schema: T.StructType = ELEMENT_SCHEMA) -> DataFrame:
    """Add ``kind`` (array, object, malformed or other), ``items`` (the
    parsed array) and ``message`` (of an error object).  The whole payload must be
    one JSON value: text before or after it makes it malformed.  Each payload is
    parsed once; the kind then only looks at the parsed column."""
    head = F.regexp_extract(F.col("payload"), r"^\s*(.)", 1)
    staged = feed.withColumn("_head", head).withColumn(
        "items", F.when(F.col("_head") == "[", _elements(F.col("payload"), element_schema)))
    is_array = F.col("_head") == "["
    is_json = F.coalesce(F.json_array_length(_in_array(F.col("payload"))) == 2, F.lit(False))
    kind = (F.when(is_array & F.col("items").isNotNull(), F.lit("array"))
            .when(is_array | ~is_json, F.lit("malformed"))
            .when(F.col("_head") == "{", F.lit("object"))
            .otherwise(F.lit("other")))
    classified = staged.withColumn("kind", kind)
    return (classified.withColumn("message", F.when(F.col("kind") == "object",
                                                    F.from_json(F.col("payload"), ERROR_SCHEMA)["message"]))
            .drop("_head"))


def read_feed_pages(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per activity element of every array payload, with its
    0-based ``item_no``.  Copies of a landing count once when ``dedupe``."""
    found = elements(classify_landings(feed))
    return found.dropDuplicates(["landing_id", "item_no"]) if dedupe else found


def elements(landings: DataFrame) -> DataFrame:
    """Activity elements of already classified landings."""
    parsed = landings.filter(F.col("kind") == "array")
    exploded = parsed.select(*LANDING_COLUMNS, F.posexplode("items").alias("item_no", "e"))
    return exploded.select(
        "landing_id", "athlete_id", "page_no", "fetched_at", F.col("item_no").cast("int"),
        F.col("e.id").alias("activity_id"), F.col("e.name").alias("name"), F.col("e.type").alias("api_type"),
        F.col("e.start_date_local").alias("start_date_local"), F.col("e.distance").alias("distance"),
        F.round("e.moving_time").cast("long").alias("moving_time"), F.col("e.average_speed").alias("average_speed"),
        F.col("e.total_elevation_gain").alias("total_elevation_gain"),
        F.col("e.average_heartrate").alias("average_heartrate"),
        F.col("e.average_watts").alias("average_watts"), F.col("e.gear_id").alias("gear_id"),
        F.round("e.elapsed_time").cast("long").alias("elapsed_time"))


def quarantined_landings(feed: DataFrame) -> DataFrame:
    """Error objects and unparseable payloads, kept with their landing id."""
    return (classify_landings(feed.dropDuplicates(["landing_id"]))
            .filter(F.col("kind").isin("object", "malformed"))
            .select(*LANDING_COLUMNS, "kind", "message", "payload"))


def validate_feed_pages(feed: DataFrame) -> DataFrame:
    """Per athlete: distinct landings and activities, and a status.

    error: a non-200 landing or an error object; malformed: a payload that is
    not valid JSON; empty: no activity at all; else ok.  ``message`` is that
    of the earliest error object (ties: lowest landing id)."""
    return validate_landings(classify_landings(feed, ID_SCHEMA))


def validate_landings(landings: DataFrame) -> DataFrame:
    """``validate_feed_pages`` over already classified landings."""
    ids = F.when(F.col("kind") == "array", F.col("items.id"))
    rows = landings.select("athlete_id", "landing_id", "http_status", "fetched_at", "kind", "message",
                           F.explode_outer(ids).alias("activity_id"))
    out = rows.groupBy("athlete_id").agg(
        F.countDistinct("landing_id").alias("landings"),
        F.countDistinct("activity_id").alias("activities"),
        F.max((F.col("http_status") != 200) | (F.col("kind") == "object")).alias("_error"),
        F.max(F.col("kind") == "malformed").alias("_malformed"),
        F.min(F.when(F.col("kind") == "object",
                     F.struct("fetched_at", "landing_id", "message")))["message"].alias("message"))
    status = (F.when(F.col("_error"), F.lit("error")).when(F.col("_malformed"), F.lit("malformed"))
              .when(F.col("activities") == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return out.select("athlete_id", "landings", "activities", status.alias("status"), "message")


def ok_athletes(validation: DataFrame) -> DataFrame:
    return validation.filter(F.col("status") == "ok").select("athlete_id")
