"""Default rule tables.  Every job takes these as arguments, so a team can
swap in its own; the defaults are the dashboard's standard rules."""

from __future__ import annotations

# Category rules, tried in order; a rule matches when the lower-cased type
# contains one of its type keywords or the lower-cased name one of its name
# keywords.  Rows matching no rule get FALLBACK_CATEGORY.
CATEGORY_RULES = [
    ("Padel", ["train", "padel", "tennis", "squash", "work", "fit"], ["train"]),
    ("Mountainbike",
     ["fiets", "rit", "mtb", "mountainbike", "ride", "cycle", "gravel", "velomobiel", "e-bike"],
     ["fiets", "rit", "mtb", "mountainbike"]),
    ("Wandelen", ["wandel", "hike", "walk"], []),
]
FALLBACK_CATEGORY = "Overig"


# Categories of the monthly session charts.
MONTHLY_CATEGORIES = ["Mountainbike", "Wandelen", "Padel"]

# Dutch month abbreviations, January to December, for day-month-year texts.
DUTCH_MONTHS = ["jan", "feb", "mrt", "apr", "mei", "jun", "jul", "aug", "sep", "okt", "nov", "dec"]

# Heart-rate zones: label and exclusive upper bound, lowest first; the last
# label applies from the last bound upwards.  Null or 0 is UNKNOWN_ZONE.
HR_ZONES = [("Z1 Herstel", 135.0), ("Z2 Duur", 152.0), ("Z3 Tempo", 168.0), ("Z4 Drempel", 180.0)]
TOP_ZONE = "Z5 Max"
UNKNOWN_ZONE = "Onbekend"

# Gear rules of the report, applied in order (case-insensitive substrings).
GEAR_RENAMES = [("merida", "Trek E-MTB"), ("proracer", "")]
# Rides from this local time on are relabelled to this gear, whatever they had.
GEAR_CUTOVER = ("2022-09-01 00:00:00", "Mountainbike", "Trek E-MTB")

# Activity types whose gear the refresh job assigns from date-bounded rules.
RIDE_TYPES = ["Fietsrit", "Virtuele fietsrit"]

# Speed guess: an athlete whose mean speed is below this is taken to be in m/s.
SPEED_GUESS_THRESHOLD = 10.0
MS_TO_KMH = 3.6

# Refresh budgets: detail requests per athlete and run, and the feed cap
# (200-item pages, stopping after the page that reaches 1,500 items).
DETAIL_BUDGET = 80
FEED_PAGE_SIZE = 200
FEED_STOP_AFTER = 1500

# Personal-record boards: (category, metric) pairs and the board length.
RECORD_BOARDS = [
    ("Mountainbike", "distance_km"),
    ("Mountainbike", "moving_s"),
    ("Mountainbike", "avg_speed_kmh"),
    ("Wandelen", "distance_km"),
    ("Wandelen", "moving_s"),
]
RECORD_DEPTH = 3

# Years shown on the cumulative distance chart.
CUMULATIVE_YEARS = 5
