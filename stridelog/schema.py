"""Column names and the snapshot CSV layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven text columns of a snapshot, in file order, with their headers.
SNAPSHOT_COLUMNS = [
    ("started", "Datum van activiteit"),
    ("name", "Naam activiteit"),
    ("activity_type", "Activiteitstype"),
    ("distance", "Afstand"),
    ("elevation", "Hoogtemeters"),
    ("moving", "Beweegtijd"),
    ("speed", "Gemiddelde snelheid"),
    ("avg_hr", "Gemiddelde hartslag"),
    ("avg_watts", "Gemiddeld wattage"),
    ("gear", "Uitrusting voor activiteit"),
    ("calories", "Calorieën"),
]
TEXT_COLUMNS = [c for c, _ in SNAPSHOT_COLUMNS]
HEADERS = [h for _, h in SNAPSHOT_COLUMNS]

# Alternative headers accepted on read; the first non-empty value wins.
HEADER_ALIASES = {
    "elevation": ["Hoogtemeters", "Hoogteverschil", "Elevatiewinst"],
    "avg_watts": ["Gemiddeld wattage", "Wattage"],
}
# Columns a snapshot file must have.
REQUIRED_COLUMNS = ["started", "name", "activity_type", "distance", "moving", "speed", "avg_hr"]
# Columns filled with a default when a file lacks them.
OPTIONAL_DEFAULTS = {"elevation": "0", "gear": "", "avg_watts": None, "calories": None}

CLEAN_SCHEMA = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("moving_s", T.DoubleType()),
    T.StructField("avg_speed_kmh", T.DoubleType()),
    T.StructField("avg_hr", T.DoubleType()),
    T.StructField("avg_watts", T.DoubleType()),
    T.StructField("gear", T.StringType()),
    T.StructField("calories", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("day_of_year", T.IntegerType()),
])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()
