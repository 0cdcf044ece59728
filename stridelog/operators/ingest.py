"""Refresh-stage operators: feed elements become snapshot rows.

flatten -> translate types -> resolve gear names -> date-bounded gear rules
-> carry calories forward from the previous snapshot -> pick backfill
candidates -> enrich calories from detail records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .. import rules as R
from ..functions import dates, numbers
from .ranking import top_k_within

FLAT_FIELDS = ["started", "start_date_local", "name", "api_type", "distance_km", "elevation_m", "moving_s",
               "avg_speed_kmh", "avg_hr", "avg_watts", "gear_id"]

# Parts that each athlete's feed is ranked in before the parts are ranked together.
FEED_PARTS = 64


def feed_order() -> list:
    """Feed order, newest first: start text descending, then id descending."""
    return [F.col("start_date_local").desc(), F.col("activity_id").desc()]


def flatten_activities(elements: DataFrame) -> DataFrame:
    """One row per (athlete_id, activity_id): the occurrence from the latest
    landing (then highest page, then highest item), units converted.  Elements
    without an id are no activities."""
    version = F.struct(
        "fetched_at", "page_no", "item_no",
        F.regexp_replace(F.regexp_replace("start_date_local", "T", " "), "Z", "").alias("started"),
        "start_date_local", "name", "api_type",
        (F.col("distance") / 1000.0).alias("distance_km"),
        F.coalesce(F.col("total_elevation_gain"), F.lit(0.0)).alias("elevation_m"),
        F.col("moving_time").alias("moving_s"),
        (F.col("average_speed") * R.MS_TO_KMH).alias("avg_speed_kmh"),
        F.col("average_heartrate").alias("avg_hr"), F.col("average_watts").alias("avg_watts"), "gear_id",
        F.coalesce("elapsed_time", "moving_time", F.lit(0)).alias("elapsed_s"))
    latest = elements.filter("activity_id is not null").groupBy("athlete_id", "activity_id").agg(F.max(version).alias("_v"))
    return latest.select("athlete_id", "activity_id", *[F.col(f"_v.{c}").alias(c) for c in FLAT_FIELDS],
                         F.col("_v.elapsed_s").alias("elapsed_s"), F.col("_v.fetched_at").alias("fetched_at"))


def translate_types(flat: DataFrame, sport_types: DataFrame) -> DataFrame:
    """``activity_type``: the label of the exactly matching API type, else the API type."""
    lookup = sport_types.select(F.col("api_type").alias("_api"), F.col("label").alias("_label"))
    return (flat.join(lookup, flat["api_type"] == lookup["_api"], "left")
            .withColumn("activity_type", F.coalesce(F.col("_label"), F.col("api_type")))
            .drop("_api", "_label"))


def resolve_gear_names(flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """``gear``: the catalog name of the gear id, the id itself when unnamed
    or unknown, empty text when there is no id."""
    names = catalog.select(F.col("gear_id").alias("_gid"), F.col("gear_name").alias("_gname"))
    joined = flat.join(names, flat["gear_id"] == names["_gid"], "left")
    gear = (F.when(F.col("gear_id").isNull() | (F.col("gear_id") == ""), F.lit(""))
            .when(F.col("_gname").isNotNull(), F.col("_gname")).otherwise(F.col("gear_id")))
    return joined.withColumn("gear", gear).drop("_gid", "_gname")


def _gear_timeline(periods: DataFrame) -> DataFrame:
    """One row per athlete and activity type: ``_changes``, the moments at which
    the gear of the valid rule changes, as (at, gear) from the earliest on.

    Only a rule's start and end can change it.  At each of these the latest
    ``valid_from`` (then highest ``period_id``) among the valid rules wins."""
    rules = F.col("_rules")

    def winner(at: Column) -> Column:
        valid = F.filter(rules, lambda r: (r["valid_from"] <= at) & (r["valid_to"].isNull() | (at < r["valid_to"])))
        return F.struct(at.alias("at"), F.get(valid, F.lit(0))["gear_name"].alias("gear"))
    gathered = (periods.filter("valid_from is not null")
                .groupBy(F.col("athlete_id").alias("_pa"), F.col("activity_type").alias("_pt"))
                .agg(F.sort_array(F.collect_list(F.struct("valid_from", "period_id", "valid_to", "gear_name")), asc=False).alias("_rules")))
    moments = F.array_sort(F.array_distinct(F.array_compact(F.concat(rules["valid_from"], rules["valid_to"]))))
    return gathered.select("_pa", "_pt", F.transform(moments, winner).alias("_changes"))


def _latest_change(changes: Column, at: Column) -> Column:
    """The last of the sorted ``changes`` not after ``at``, by halving the array."""
    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        is_after = F.get(changes, middle)["at"] > at
        return F.when(span["low"] >= span["high"], span).when(
            is_after, F.struct(span["low"].alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), span["high"].alias("high")))
    whole = F.struct(F.lit(0).alias("low"), F.size(changes).alias("high"))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(changes) + 1)).cast("int"))
    return F.get(changes, F.aggregate(steps, whole, halve, lambda span: span["low"] - 1))


def assign_gear_by_date(flat: DataFrame, periods: DataFrame, ride_types: list[str] = R.RIDE_TYPES) -> DataFrame:
    """Rides take the gear of the athlete's rule valid at their start (latest
    ``valid_from``, then highest ``period_id``); ``gear_resolved`` keeps the
    name before the rule.

    An athlete's rules become one sorted array, which each ride searches in its
    own row, so neither many rules nor many rides multiply rows or need sorting."""
    base = (flat.withColumn("started_at", dates.parse_iso(F.col("started")))
            .withColumnRenamed("gear", "gear_resolved"))
    timeline = _gear_timeline(periods.filter(F.col("activity_type").isin(*ride_types)))
    joined = base.join(timeline, (base["athlete_id"] == timeline["_pa"]) & (base["activity_type"] == timeline["_pt"]), "left")
    rule = F.when(F.col("_changes").isNotNull() & F.col("started_at").isNotNull(), _latest_change(F.col("_changes"), F.col("started_at")))
    return joined.withColumn("gear", F.coalesce(rule["gear"], F.col("gear_resolved"))).drop("_pa", "_pt", "_changes")


def calorie_cache(rows: DataFrame) -> DataFrame:
    """Positive calories of the previous snapshot keyed by (athlete, start text);
    the largest value wins for a repeated key."""
    value = numbers.parse_optional(F.col("calories"))
    return (rows.select("athlete_id", "started", value.alias("_cal")).filter(F.col("_cal") > 0)
            .groupBy("athlete_id", "started").agg(F.max("_cal").alias("cached_calories")))


def carry_forward_calories(flat: DataFrame, rows: DataFrame) -> DataFrame:
    """``cached_calories``: the cache value for (athlete_id, started), else 0."""
    return (flat.join(calorie_cache(rows), ["athlete_id", "started"], "left")
            .fillna(0.0, subset=["cached_calories"]))


def backfill_candidates(cached: DataFrame, ok: DataFrame, budget: int = R.DETAIL_BUDGET) -> DataFrame:
    """The first ``budget`` activities per ok athlete, newest first, whose
    calories are still 0."""
    open_rows = cached.filter(F.col("cached_calories") == 0).join(ok, "athlete_id", "left_semi")
    return top_k_within(open_rows, ["athlete_id"], feed_order(), budget).withColumn("rank", F.col("rank").cast("int"))


def enrich_calories(cached: DataFrame, candidates: DataFrame, best_details: DataFrame, ok: DataFrame) -> DataFrame:
    """``calories``: the cached value if positive, else the latest successful
    detail of a budgeted candidate (0 when its field is absent), else 0.
    Adds ``calorie_source`` (cache, details or none)."""
    cand = candidates.select("athlete_id", "activity_id", F.lit(True).alias("_cand"))
    out = (cached.join(ok, "athlete_id", "left_semi")
           .join(cand, ["athlete_id", "activity_id"], "left")
           .join(best_details, ["athlete_id", "activity_id"], "left"))
    from_details = F.col("_cand") & F.col("has_detail")
    calories = (F.when(F.col("cached_calories") > 0, F.col("cached_calories"))
                .when(from_details, F.coalesce(F.col("detail_calories"), F.lit(0.0)))
                .otherwise(F.lit(0.0)))
    source = (F.when(F.col("cached_calories") > 0, F.lit("cache"))
              .when(from_details, F.lit("details")).otherwise(F.lit("none")))
    return (out.withColumn("calories", calories).withColumn("calorie_source", source)
            .withColumn("is_candidate", F.coalesce(F.col("_cand"), F.lit(False)))
            .drop("_cand", "detail_calories", "has_detail"))


def latest_activities(flat: DataFrame, page_size: int = R.FEED_PAGE_SIZE, stop_after: int = R.FEED_STOP_AFTER) -> DataFrame:
    """The feed as the paged fetcher reads it: whole pages until the page that
    reaches ``stop_after`` items (1,600 with 200-item pages), newest first."""
    cap = ((stop_after + page_size - 1) // page_size) * page_size
    # A busy athlete's feed is cut in several tasks before the final ranking.
    part = F.pmod(F.xxhash64("activity_id"), F.lit(FEED_PARTS))
    early = top_k_within(flat.withColumn("_part", part), ["athlete_id", "_part"], feed_order(), cap, out="feed_rank")
    top = top_k_within(early.drop("_part"), ["athlete_id"], feed_order(), cap, out="feed_rank")
    return top.withColumn("feed_rank", F.col("feed_rank").cast("int"))


def unresolved_gear_ids(flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gear ids used in the feed that the catalog cannot name."""
    names = catalog.select(F.col("gear_id").alias("_gid"), F.col("gear_name").alias("_gname"),
                           F.lit(True).alias("_in"))
    used = (flat.filter(F.col("gear_id").isNotNull() & (F.col("gear_id") != ""))
            .groupBy("athlete_id", "gear_id").agg(F.count(F.lit(1)).alias("activities")))
    joined = used.join(names, used["gear_id"] == names["_gid"], "left")
    return (joined.filter(F.col("_gname").isNull())
            .select("athlete_id", "gear_id", "activities", F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog")))


def snapshot_changes(rows: DataFrame, flat: DataFrame, ok: DataFrame) -> DataFrame:
    """Start-time keys added, removed or renamed by a refresh (ok athletes only).
    Name sets are compared with a distributed full outer join on
    (athlete, start, name), never by collecting names."""
    prev = rows.join(ok, "athlete_id", "left_semi").select("athlete_id", "started", "name")
    cur = flat.join(ok, "athlete_id", "left_semi").select("athlete_id", "started", "name")
    keys = ["athlete_id", "started"]
    prev_n = prev.groupBy(*keys).agg(F.count(F.lit(1)).alias("prev_rows"))
    cur_n = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("cur_rows"))
    p = prev.distinct().withColumn("_p", F.lit(True))
    c = cur.distinct().withColumn("_c", F.lit(True))
    names = p.join(c, (p["athlete_id"] == c["athlete_id"]) & (p["started"] == c["started"])
                   & p["name"].eqNullSafe(c["name"]), "full_outer")
    mismatch = (names.select(F.coalesce(p["athlete_id"], c["athlete_id"]).alias("athlete_id"),
                             F.coalesce(p["started"], c["started"]).alias("started"),
                             (p["_p"].isNull() | c["_c"].isNull()).alias("_diff"))
                .groupBy(*keys).agg(F.max("_diff").alias("_diff")))
    counts = prev_n.join(cur_n, keys, "full_outer").join(mismatch, keys, "left")
    change = (F.when(F.col("cur_rows").isNull(), F.lit("removed")).when(F.col("prev_rows").isNull(), F.lit("added"))
              .when(F.col("_diff"), F.lit("renamed")).otherwise(F.lit("same")))
    return (counts.withColumn("change", change).filter(F.col("change") != "same")
            .select(*keys, "change", F.coalesce(F.col("prev_rows"), F.lit(0)).alias("prev_rows"),
                    F.coalesce(F.col("cur_rows"), F.lit(0)).alias("cur_rows")))


# --- reference SQL (DuckDB JSON functions over the raw tables) ----------------

_ELEMENT_JSON = ('[{"id":"BIGINT","name":"VARCHAR","type":"VARCHAR","start_date_local":"VARCHAR",'
                 '"distance":"DOUBLE","moving_time":"BIGINT","average_speed":"DOUBLE",'
                 '"total_elevation_gain":"DOUBLE","average_heartrate":"DOUBLE","average_watts":"DOUBLE",'
                 '"gear_id":"VARCHAR"}]')

FEED_CTES = f"""
landings AS (SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS jt FROM feed_pages),
arrays AS (
    SELECT landing_id, athlete_id, page_no, fetched_at, from_json(payload, '{_ELEMENT_JSON}') AS l
    FROM (SELECT DISTINCT ON (landing_id) * FROM landings ORDER BY landing_id) WHERE jt = 'ARRAY'),
elements AS (
    SELECT landing_id, athlete_id, page_no, fetched_at, CAST(i - 1 AS INTEGER) AS item_no, l[i] AS e
    FROM arrays, range(1, len(l) + 1) AS t(i)),
validation AS (
    SELECT p.athlete_id, p.landings,
        coalesce(a.activities, 0) AS activities,
        CASE WHEN p.err THEN 'error' WHEN p.mal THEN 'malformed' WHEN coalesce(a.activities, 0) = 0 THEN 'empty'
             ELSE 'ok' END AS status,
        p.message
    FROM (SELECT athlete_id, count(DISTINCT landing_id) AS landings,
                 bool_or(http_status <> 200 OR jt = 'OBJECT') AS err, bool_or(jt IS NULL) AS mal,
                 arg_min_null(CASE WHEN jt = 'OBJECT' THEN json_extract_string(payload, '$.message') END,
                              (fetched_at, landing_id)) FILTER (WHERE jt = 'OBJECT') AS message
          FROM landings GROUP BY athlete_id) p
    LEFT JOIN (SELECT athlete_id, count(DISTINCT e.id) AS activities FROM elements GROUP BY athlete_id) a
        USING (athlete_id)),
ok AS (SELECT athlete_id FROM validation WHERE status = 'ok'),
flat AS (
    SELECT athlete_id, e.id AS activity_id,
        arg_max_null(replace(replace(e.start_date_local, 'T', ' '), 'Z', ''), k) AS started,
        arg_max_null(e.start_date_local, k) AS start_date_local,
        arg_max_null(e.name, k) AS name, arg_max_null(e.type, k) AS api_type,
        arg_max_null(e.distance / 1000.0, k) AS distance_km,
        arg_max_null(coalesce(e.total_elevation_gain, 0.0), k) AS elevation_m,
        arg_max_null(e.moving_time, k) AS moving_s, arg_max_null(e.average_speed * 3.6, k) AS avg_speed_kmh,
        arg_max_null(e.average_heartrate, k) AS avg_hr, arg_max_null(e.average_watts, k) AS avg_watts,
        arg_max_null(e.gear_id, k) AS gear_id
    FROM (SELECT *, (fetched_at, page_no, item_no) AS k FROM elements)
    GROUP BY athlete_id, e.id),
typed AS (
    SELECT f.*, coalesce(st.label, f.api_type) AS activity_type
    FROM flat f LEFT JOIN sport_types st ON st.api_type = f.api_type),
resolved AS (
    SELECT t.*, CASE WHEN t.gear_id IS NULL OR t.gear_id = '' THEN '' WHEN g.gear_name IS NOT NULL THEN g.gear_name
                     ELSE t.gear_id END AS gear_resolved
    FROM typed t LEFT JOIN gear_catalog g ON g.gear_id = t.gear_id),
geared AS (
    SELECT r.*, CAST(strptime(r.started, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS started_at,
        coalesce((SELECT arg_max(p.gear_name, (p.valid_from, p.period_id)) FROM gear_periods p
                  WHERE p.athlete_id = r.athlete_id AND p.activity_type = r.activity_type
                    AND r.activity_type IN ('Fietsrit', 'Virtuele fietsrit')
                    AND p.valid_from <= strptime(r.started, '%Y-%m-%d %H:%M:%S')
                    AND (p.valid_to IS NULL OR strptime(r.started, '%Y-%m-%d %H:%M:%S') < p.valid_to)),
                 r.gear_resolved) AS gear
    FROM resolved r),
cache AS (
    SELECT athlete_id, started, max(v) AS v FROM (
        SELECT athlete_id, started,
            CASE WHEN regexp_full_match(regexp_replace(calories, '^\\s+|\\s+$', '', 'g'),
                                        '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(calories, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v
        FROM activity_rows) WHERE v > 0 AND isfinite(v) GROUP BY ALL),
cached AS (
    SELECT g.*, coalesce(c.v, 0) AS cached_calories
    FROM geared g LEFT JOIN cache c ON c.athlete_id = g.athlete_id AND c.started = g.started),
candidates AS (
    SELECT athlete_id, activity_id, CAST(r AS INTEGER) AS rank FROM (
        SELECT athlete_id, activity_id,
            row_number() OVER (PARTITION BY athlete_id ORDER BY start_date_local DESC, activity_id DESC) AS r
        FROM cached WHERE cached_calories = 0 AND athlete_id IN (SELECT athlete_id FROM ok)) WHERE r <= 80),
best_detail AS (
    SELECT athlete_id, activity_id,
        arg_max_null(c, (fetched_at, c IS NOT NULL, coalesce(c, 0))) AS detail_calories
    FROM (SELECT *, TRY_CAST(json_extract(body, '$.calories') AS DOUBLE) AS c FROM activity_details
          WHERE http_status = 200) GROUP BY ALL),
enriched AS (
    SELECT c.*,
        CASE WHEN c.cached_calories > 0 THEN c.cached_calories
             WHEN k.activity_id IS NOT NULL AND b.activity_id IS NOT NULL THEN coalesce(b.detail_calories, 0)
             ELSE 0 END AS calories
    FROM cached c
    LEFT JOIN candidates k ON k.athlete_id = c.athlete_id AND k.activity_id = c.activity_id
    LEFT JOIN best_detail b ON b.athlete_id = c.athlete_id AND b.activity_id = c.activity_id
    WHERE c.athlete_id IN (SELECT athlete_id FROM ok))"""


def _feed_sql(select_sql: str) -> str:
    return f"WITH {FEED_CTES.strip()}\n{select_sql}"


REFERENCE_SQL = {
    "read_feed_pages": _feed_sql("""
SELECT landing_id, athlete_id, page_no, fetched_at, item_no, e.id AS activity_id, e.name AS name, e.type AS api_type,
    e.start_date_local AS start_date_local, e.distance AS distance, e.moving_time AS moving_time,
    e.average_speed AS average_speed, e.total_elevation_gain AS total_elevation_gain,
    e.average_heartrate AS average_heartrate, e.average_watts AS average_watts, e.gear_id AS gear_id
FROM elements"""),
    "validate_feed_pages": _feed_sql("SELECT * FROM validation"),
    "flatten_activities": _feed_sql("""
SELECT athlete_id, activity_id, started, name, api_type, distance_km, elevation_m, moving_s, avg_speed_kmh, avg_hr,
    avg_watts, gear_id FROM flat"""),
    "translate_types": _feed_sql("SELECT athlete_id, activity_id, api_type, activity_type FROM typed"),
    "resolve_gear_names": _feed_sql("SELECT athlete_id, activity_id, gear_id, gear_resolved AS gear FROM resolved"),
    "assign_gear_by_date": _feed_sql(
        "SELECT athlete_id, activity_id, activity_type, started_at, gear_resolved, gear FROM geared"),
    "carry_forward_calories": _feed_sql(
        "SELECT athlete_id, activity_id, started, cached_calories FROM cached"),
    "backfill_candidates": _feed_sql("SELECT * FROM candidates"),
    "enrich_calories": _feed_sql("SELECT athlete_id, activity_id, calories FROM enriched"),
    "refresh_snapshot": _feed_sql("""
SELECT athlete_id, activity_id, started, name, activity_type, distance_km, elevation_m, moving_s, avg_speed_kmh,
    avg_hr, avg_watts, gear, calories FROM enriched"""),
    "latest_activities": _feed_sql("""
SELECT athlete_id, activity_id, started, CAST(r AS INTEGER) AS feed_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_date_local DESC, activity_id DESC) AS r
    FROM flat) WHERE r <= 1600"""),
    "unresolved_gear_ids": _feed_sql("""
SELECT f.athlete_id, f.gear_id, count(*) AS activities, bool_or(g.gear_id IS NOT NULL) AS in_catalog
FROM flat f LEFT JOIN gear_catalog g ON g.gear_id = f.gear_id
WHERE f.gear_id IS NOT NULL AND f.gear_id <> '' AND g.gear_name IS NULL
GROUP BY f.athlete_id, f.gear_id"""),
}
