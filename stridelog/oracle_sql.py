"""Reference SQL for DuckDB, by query name.

Each statement restates what a query returns, over views named after the
input tables (``activity_rows``, ``feed_pages``, ...), for the default
report date 2026-10-31 of the bundled sample tables.  The statements live
beside the operators they describe; this module only gathers them.
"""

from __future__ import annotations

from .operators import cleaning


def by_query() -> dict[str, str]:
    out = {
        "clean_activities": cleaning.over_clean("SELECT * FROM clean"),
        "coerce_numerics": cleaning.COERCE_NUMERICS_SQL,
        "classify_activities": cleaning.CLASSIFY_ACTIVITIES_SQL,
        "hr_zones": cleaning.HR_ZONES_SQL,
        "normalize_timestamps": cleaning.NORMALIZE_TIMESTAMPS_SQL,
        "rejected_rows": cleaning.REJECTED_ROWS_SQL,
        "canonicalize_gear": cleaning.CANONICALIZE_GEAR_SQL,
        "normalize_speed_units": cleaning.NORMALIZE_SPEED_UNITS_SQL,
        "add_calendar_fields": cleaning.ADD_CALENDAR_FIELDS_SQL,
    }
    for module_name in ("gear", "totals", "streaks", "records", "ingest", "audits", "insights"):
        module = __import__(f"stridelog.operators.{module_name}", fromlist=["REFERENCE_SQL"])
        out.update(getattr(module, "REFERENCE_SQL", {}))
    from .sources import details, feed
    for module in (details, feed):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
