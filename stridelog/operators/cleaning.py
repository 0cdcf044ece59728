"""Report-stage cleaning: snapshot text rows become the typed, classified
activity table every report reads.

The steps compose with ``DataFrame.transform`` and keep the columns they do
not touch, so callers can carry extra columns (``snapshot_at``, ids) along.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, functions as F

from .. import rules as R
from ..functions import dates, numbers, text
from ..functions.calendar import iso_weekday, week_start
from ..schema import CLEAN_COLUMNS

MEASURES = [("distance", "distance_km"), ("elevation", "elevation_m"), ("moving", "moving_s"),
            ("speed", "avg_speed"), ("calories", "calories")]
OPTIONAL_MEASURES = ["avg_hr", "avg_watts"]


def coerce_numerics(rows: DataFrame) -> DataFrame:
    """Measure texts -> doubles.  The five core measures repair decimal commas
    and fall back to 0; heart rate and watts are read as-is or become null.
    Each text is stripped once into a helper column before it is read."""
    texts = {f"_txt_{new}": numbers.measure_text(F.col(old)) for old, new in MEASURES}
    texts.update({f"_txt_{c}": numbers.plain_text(F.col(c)) for c in OPTIONAL_MEASURES})
    staged = rows.withColumns(texts)
    values = {new: numbers.read_decimal(F.col(f"_txt_{new}")) for _, new in MEASURES}
    values.update({c: numbers.read_decimal(F.col(f"_txt_{c}")) for c in OPTIONAL_MEASURES})
    read = staged.drop(*[old for old, new in MEASURES if old != new]).withColumns(values)
    final = {new: F.coalesce(numbers.finite(F.col(new)), F.lit(0.0)) for _, new in MEASURES}
    final.update({c: numbers.finite(F.col(c)) for c in OPTIONAL_MEASURES})
    return read.withColumns(final).drop(*texts.keys())


def normalize_timestamps(rows: DataFrame, months: list[str] = R.DUTCH_MONTHS,
                         keep_unreadable: bool = False, strict_months: bool = False, english: bool = False) -> DataFrame:
    """Add ``started_at`` read from ``started``; rows that cannot be read are
    dropped (or kept with a null start when ``keep_unreadable``).  By default
    an unknown month name reads as January; ``strict_months`` rejects it.
    ``english`` also reads the month-first dates of English-language exports."""
    out = text.with_settled_column(rows, "started_at",
                                   dates.parse_start(F.col("started"), months, strict_months, english))
    return out if keep_unreadable else out.filter(F.col("started_at").isNotNull())


def category_expr(t, n, rules=R.CATEGORY_RULES, fallback=R.FALLBACK_CATEGORY):
    """Category from lower-cased, stripped type ``t`` and name ``n`` columns."""
    expr = F.lit(fallback)
    for label, type_words, name_words in reversed(rules):
        expr = F.when(text.contains_any(t, type_words) | text.contains_any(n, name_words), F.lit(label)).otherwise(expr)
    return expr


def classify_activities(rows: DataFrame, rules=R.CATEGORY_RULES, fallback: str = R.FALLBACK_CATEGORY) -> DataFrame:
    """Add ``category``: the first keyword rule matching type or name."""
    staged = rows.withColumns({"_t": F.lower(text.strip(F.col("activity_type"))),
                               "_n": F.lower(text.strip(F.col("name")))})
    return staged.withColumn("category", category_expr(F.col("_t"), F.col("_n"), rules, fallback)).drop("_t", "_n")


def add_calendar_fields(clean: DataFrame) -> DataFrame:
    """Year, month, day of year, hour, weekday (1 = Monday), date and the
    Tuesday that starts the report week."""
    ts = F.col("started_at")
    return clean.withColumns({
        "year": F.year(ts),
        "month": F.month(ts),
        "day_of_year": F.dayofyear(ts),
        "hour": F.hour(ts),
        "weekday": iso_weekday(ts),
        "date": F.to_date(ts),
    }).withColumn("week_start", week_start(F.col("date")))


def normalize_speed_units(rows: DataFrame, speed_unit: str = "auto",
                          threshold: float = R.SPEED_GUESS_THRESHOLD) -> DataFrame:
    """Add ``avg_speed_kmh`` and ``converted`` from ``avg_speed``.

    ``auto`` converts an athlete's speeds from m/s when that athlete's mean
    speed is below ``threshold``; ``kmh`` keeps them; ``ms`` always converts.
    The per-athlete mean is a partial aggregation joined back on athlete_id:
    its side has one row per athlete, and adaptive execution broadcasts it
    once its real size is known (or splits a hot athlete's partition)."""
    if speed_unit == "kmh":
        flag = rows.withColumn("converted", F.lit(False))
    elif speed_unit == "ms":
        flag = rows.withColumn("converted", F.lit(True))
    elif speed_unit == "auto":
        means = rows.groupBy("athlete_id").agg(numbers.exact_avg(F.col("avg_speed")).alias("_mean_speed"))
        flag = (rows.join(means, "athlete_id", "left")
                .withColumn("converted", F.coalesce(F.col("_mean_speed") < threshold, F.lit(False)))
                .drop("_mean_speed"))
    else:
        raise ValueError(f"speed_unit must be auto, kmh or ms, not {speed_unit!r}")
    return flag.withColumn(
        "avg_speed_kmh",
        F.when(F.col("converted"), F.col("avg_speed") * R.MS_TO_KMH).otherwise(F.col("avg_speed")))


def canonicalize_gear(clean: DataFrame, renames=R.GEAR_RENAMES, cutover=R.GEAR_CUTOVER) -> DataFrame:
    """Keep the text in ``gear_raw`` and replace ``gear`` by its canonical
    name: 'nan'/'None'/null become empty, edges are stripped, the rename
    rules apply in order, rides from the cut-over date take its gear, and
    empty becomes null."""
    raw = F.col("gear_raw")
    staged = clean.withColumn("gear_raw", F.col("gear")).withColumn(
        "_g", text.strip(F.when(raw.isNull() | raw.isin("nan", "None"), F.lit("")).otherwise(raw)))
    g = F.col("_g")
    for needle, replacement in renames:
        staged = staged.withColumn("_g", F.when(F.lower(g).contains(needle), F.lit(replacement)).otherwise(g))
    since, category, label = cutover
    g = F.when((F.col("category") == category) & (F.col("started_at") >= F.lit(since).cast("timestamp_ntz")), F.lit(label)).otherwise(g)
    return staged.withColumn("gear", F.when(g != "", g)).drop("_g")


def zone_expr(hr_col, zones=R.HR_ZONES, top=R.TOP_ZONE, unknown=R.UNKNOWN_ZONE):
    expr = F.lit(top)
    for label, bound in reversed(zones):
        expr = F.when(hr_col < bound, F.lit(label)).otherwise(expr)
    return F.when(hr_col.isNull() | (hr_col == 0), F.lit(unknown)).otherwise(expr)


def hr_zones(clean: DataFrame, zones=R.HR_ZONES, top: str = R.TOP_ZONE, unknown: str = R.UNKNOWN_ZONE) -> DataFrame:
    """Add ``zone`` from the mean heart rate."""
    return clean.withColumn("zone", zone_expr(F.col("avg_hr"), zones, top, unknown))


def clean_activities(rows: DataFrame, speed_unit: str = "auto", months: list[str] = R.DUTCH_MONTHS,
                     category_rules=R.CATEGORY_RULES, renames=R.GEAR_RENAMES, cutover=R.GEAR_CUTOVER,
                     keep: list[str] | None = None, english: bool = False) -> DataFrame:
    """The full cleaning chain over snapshot text rows of all athletes.

    Exact duplicate lines stay separate rows.  ``keep`` names extra input
    columns to carry through (for example an id used as a tie-breaker);
    ``english`` is that of ``normalize_timestamps``."""
    out = (rows.transform(coerce_numerics)
           .transform(normalize_timestamps, months, english=english)
           .transform(classify_activities, category_rules)
           .transform(normalize_speed_units, speed_unit)
           .transform(canonicalize_gear, renames, cutover)
           .withColumn("year", F.year("started_at"))
           .withColumn("day_of_year", F.dayofyear("started_at")))
    return out.select(*CLEAN_COLUMNS, *(keep or []))


def rejected_rows(rows: DataFrame, months: list[str] = R.DUTCH_MONTHS) -> DataFrame:
    """Snapshot rows whose start cannot be read, with the reason."""
    staged = text.with_settled_column(rows, "_start", dates.parse_start(F.col("started"), months))
    return (staged.filter(F.col("_start").isNull())
            .withColumn("reason", dates.start_reason(F.col("started"))).drop("_start"))


def snapshot_quality_report(rows: DataFrame, months: list[str] = R.DUTCH_MONTHS) -> DataFrame:
    """Per-athlete counts of duplicate lines, unreadable dates, numbers and
    heart rates, and start times shared by different rows."""
    cols = rows.columns
    texts = {f"_txt_{old}": numbers.measure_text(F.col(old)) for old, _ in MEASURES}
    texts["_txt_hr"] = numbers.plain_text(F.col("avg_hr"))
    staged = rows.withColumns(texts)
    bad_number = None
    for old, _ in MEASURES:
        t = F.col(f"_txt_{old}")
        hit = (t != "") & numbers.finite(numbers.read_decimal(t)).isNull()
        bad_number = hit if bad_number is None else (bad_number | hit)
    hr = F.col("_txt_hr")
    flagged = staged.select(
        "athlete_id",
        dates.parse_start(F.col("started"), months).alias("_start"),
        bad_number.alias("_bad_number"),
        ((hr != "") & numbers.finite(numbers.read_decimal(hr)).isNull()).alias("_bad_hr"),
        F.struct(*cols).alias("_row"))
    per_row = flagged.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_start").isNull()).alias("bad_dates"),
        F.count_if(F.col("_bad_number")).alias("bad_numbers"),
        F.count_if(F.col("_bad_hr")).alias("bad_hr"))
    distinct_rows = flagged.select("athlete_id", "_start", "_row").distinct()
    dup = distinct_rows.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_distinct"))
    collisions = (distinct_rows.filter(F.col("_start").isNotNull())
                  .groupBy("athlete_id", "_start").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") >= 2)
                  .groupBy("athlete_id").agg(F.count(F.lit(1)).alias("start_collisions")))
    return (per_row.join(dup, "athlete_id", "left").join(collisions, "athlete_id", "left")
            .select("athlete_id", "rows",
                    (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
                    "bad_dates", "bad_numbers", "bad_hr",
                    F.coalesce(F.col("start_collisions"), F.lit(0)).cast("bigint").alias("start_collisions")))


# --- reference SQL (DuckDB, over views named after the input tables) --------

CLEAN_ACTIVITIES_SQL = (Path(__file__).with_name("clean_activities.sql")).read_text()


def over_clean(select_sql: str, ctes: str = "") -> str:
    """A query over the clean table, written as the CTE ``clean``, with
    further CTEs after it."""
    body = "\n".join(line for line in CLEAN_ACTIVITIES_SQL.splitlines() if not line.startswith("--"))
    extra = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH clean AS (\n{body}\n){extra}\n{select_sql}"


_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _sql_number(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


COERCE_NUMERICS_SQL = f"""
SELECT athlete_id, started, name, activity_type, gear,
    coalesce({_sql_number("replace(distance, ',', '.')")}, 0) AS distance_km,
    coalesce({_sql_number("replace(elevation, ',', '.')")}, 0) AS elevation_m,
    coalesce({_sql_number("replace(moving, ',', '.')")}, 0) AS moving_s,
    coalesce({_sql_number("replace(speed, ',', '.')")}, 0) AS avg_speed,
    coalesce({_sql_number("replace(calories, ',', '.')")}, 0) AS calories,
    {_sql_number("avg_hr")} AS avg_hr,
    {_sql_number("avg_watts")} AS avg_watts
FROM activity_rows
"""

CLASSIFY_ACTIVITIES_SQL = """
SELECT athlete_id, started, name, activity_type,
    CASE
        WHEN contains(t, 'train') OR contains(n, 'train') OR contains(t, 'padel') OR contains(t, 'tennis')
             OR contains(t, 'squash') OR contains(t, 'work') OR contains(t, 'fit') THEN 'Padel'
        WHEN contains(t, 'fiets') OR contains(t, 'rit') OR contains(t, 'mtb') OR contains(t, 'mountainbike')
             OR contains(t, 'ride') OR contains(t, 'cycle') OR contains(t, 'gravel') OR contains(t, 'velomobiel')
             OR contains(t, 'e-bike') OR contains(n, 'fiets') OR contains(n, 'rit') OR contains(n, 'mtb')
             OR contains(n, 'mountainbike') THEN 'Mountainbike'
        WHEN contains(t, 'wandel') OR contains(t, 'hike') OR contains(t, 'walk') THEN 'Wandelen'
        ELSE 'Overig'
    END AS category
FROM (SELECT *, lower(regexp_replace(activity_type, '^\\s+|\\s+$', '', 'g')) AS t,
             lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS n FROM activity_rows)
"""

HR_ZONES_SQL = over_clean("""
SELECT athlete_id, started_at, avg_hr,
    CASE WHEN avg_hr IS NULL OR avg_hr = 0 THEN 'Onbekend' WHEN avg_hr < 135 THEN 'Z1 Herstel'
         WHEN avg_hr < 152 THEN 'Z2 Duur' WHEN avg_hr < 168 THEN 'Z3 Tempo' WHEN avg_hr < 180 THEN 'Z4 Drempel'
         ELSE 'Z5 Max' END AS zone
FROM clean
""")

ADD_CALENDAR_FIELDS_SQL = over_clean("""
SELECT athlete_id, started_at, year, CAST(month(started_at) AS INTEGER) AS month, day_of_year,
    CAST(hour(started_at) AS INTEGER) AS hour, CAST(isodow(started_at) AS INTEGER) AS weekday,
    CAST(started_at AS DATE) AS date,
    CAST(CAST(started_at AS DATE) - CAST(((isodow(started_at) - 2 + 7) % 7) AS INTEGER) AS DATE) AS week_start
FROM clean
""")


def _over_clean_steps(select_sql: str) -> str:
    """A query over the intermediate CTEs of the clean-table SQL (src, dated,
    parsed, classified, geared) instead of its final select."""
    body = "\n".join(line for line in CLEAN_ACTIVITIES_SQL.splitlines() if not line.startswith("--"))
    prefix = body[:body.rindex("\nSELECT ")]
    return f"{prefix}\n{select_sql}"


NORMALIZE_TIMESTAMPS_SQL = _over_clean_steps("""
SELECT athlete_id, started, CAST(started_at AS TIMESTAMP) AS started_at FROM dated WHERE started_at IS NOT NULL
""")

REJECTED_ROWS_SQL = _over_clean_steps("""
SELECT athlete_id, started, name,
    CASE WHEN started IS NULL OR st_trim = '' THEN 'blank'
         WHEN len(tok) >= 3 AND regexp_full_match(tok[1], '[0-9]+') AND regexp_full_match(tok[3], '[0-9]+')
             THEN 'impossible_date'
         ELSE 'unrecognised' END AS reason
FROM dated WHERE started_at IS NULL
""")

CANONICALIZE_GEAR_SQL = _over_clean_steps("""
SELECT athlete_id, CAST(started_at AS TIMESTAMP) AS started_at, category, gear_text AS gear_raw, nullif(g1, '') AS gear
FROM geared
""")

NORMALIZE_SPEED_UNITS_SQL = _over_clean_steps("""
SELECT athlete_id, CAST(started_at AS TIMESTAMP) AS started_at, avg_speed AS speed_raw,
    CASE WHEN converted THEN avg_speed * 3.6 ELSE avg_speed END AS avg_speed_kmh, converted
FROM geared
""")
