"""Reading start-time texts: Dutch day-month-year forms and ISO forms.

The stripped text and the day-month-year tokens are computed once per row
and shared by both readings.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, functions as F

from ..rules import DUTCH_MONTHS
from .text import let, strip

ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_DIGITS = r"^[0-9]+$"


def _month_number(abbrev: Column, months: list[str], strict: bool = False) -> Column:
    """1-12 for a known abbreviation; else 1 (January), or null when ``strict``."""
    lookup = F.create_map(*[x for i, m in enumerate(months) for x in (F.lit(m), F.lit(i + 1))])
    found = F.try_element_at(lookup, abbrev)
    return found if strict else F.coalesce(found, F.lit(1))


def dmy_tokens(col: Column) -> Column:
    """Lower-case, drop all but ASCII letters, digits, white space and ':', split."""
    cleaned = F.regexp_replace(F.lower(col), r"(?U)[^a-z0-9\s:]", "")
    return F.split(strip(cleaned), r"(?U)\s+")


def dmy_applies_tokens(tokens: Column) -> Column:
    """At least three tokens, and tokens 1 and 3 are all digits."""
    return F.coalesce((F.size(tokens) >= 3) & F.get(tokens, 0).rlike(_DIGITS) & F.get(tokens, 2).rlike(_DIGITS),
                      F.lit(False))


def dmy_from_tokens(tokens: Column, months: list[str] = DUTCH_MONTHS, strict_months: bool = False) -> Column:
    """'4 mrt. 2025, 08:15' -> 2025-03-04 12:00 (unknown month -> January,
    or unreadable with ``strict_months``)."""
    day = F.get(tokens, 0).try_cast("int")
    year = F.get(tokens, 2).try_cast("int")
    month = _month_number(F.substring(F.get(tokens, 1), 1, 3), months, strict_months)
    return F.try_make_timestamp_ntz(year, month, day, F.lit(12), F.lit(0), F.lit(0))


def iso_from_text(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd' (midnight),
    from stripped text; fixed positions once the pattern matched."""
    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")
    has_time = F.length(text) == 19
    hour = F.when(has_time, num(12, 2)).otherwise(0)
    minute = F.when(has_time, num(15, 2)).otherwise(0)
    second = F.when(has_time, num(18, 2)).otherwise(0)
    valid_clock = F.coalesce((hour < 24) & (minute < 60) & (second < 60), F.lit(False))
    return F.when(text.rlike(ISO_PATTERN) & valid_clock,
                  F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), hour, minute, second))


def _start_from(parts: Column, months: list[str], strict_months: bool) -> Column:
    tokens, stripped = parts["tokens"], parts["text"]
    return F.when(dmy_applies_tokens(tokens), dmy_from_tokens(tokens, months, strict_months)).otherwise(
        iso_from_text(stripped))


_CLOCK = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?: ?([ap])m)?)?"
# Month (a name or a number), day, year, and the parts of the clock time.
_MONTH_FIRST = rf"^(?:([a-z]+) ([0-9]{{1,2}}) |([0-9]{{1,2}}) ?/ ?([0-9]{{1,2}}) ?/ ?)([0-9]{{4}}){_CLOCK}$"
_ENGLISH_MONTHS = [calendar.month_name[i].lower() for i in range(1, 13)]


def month_first(col: Column) -> Column:
    """English month-first texts such as 'Mar 4, 2025, 8:15:07 PM' or '3/4/2025
    20:15'; without a time midnight.  Between slashes, a first number above 12 is the day."""
    text = strip(F.regexp_replace(F.lower(col), r"(?U)[,\s]+", " "))
    numbers = {name: i for i, full in enumerate(_ENGLISH_MONTHS, 1) for name in (full, full[:3])}
    named = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])

    def read(parts: Column) -> Column:
        def number(i: int) -> Column:
            return F.get(parts, i).try_cast("int")
        is_named, first, second = F.get(parts, 0) != "", number(2), number(3)
        month = F.when(is_named, F.try_element_at(named, F.get(parts, 0))).when(first > 12, second).otherwise(first)
        day = F.when(is_named, number(1)).when(first > 12, first).otherwise(second)
        half, hour = F.get(parts, 8), F.coalesce(number(5), F.lit(0))
        hour = F.when(half == "", hour).when(hour.between(1, 12), hour % 12 + F.when(half == "p", 12).otherwise(0))
        minute, second = F.coalesce(number(6), F.lit(0)), F.coalesce(number(7), F.lit(0))
        return F.when((hour < 24) & (minute < 60) & (second < 60), F.try_make_timestamp_ntz(number(4), month, day, hour, minute, second))
    groups = "|".join(f"${i}" for i in range(1, 10))
    return let(text, lambda t: F.when(t.rlike(_MONTH_FIRST), let(F.split(F.regexp_replace(t, _MONTH_FIRST, groups), r"\|"), read)))


def parse_start(col: Column, months: list[str] = DUTCH_MONTHS, strict_months: bool = False, english: bool = False) -> Column:
    """The start time of ``col``, or null when it cannot be read.  The
    stripped text and its tokens are computed once per row.  With ``english``,
    texts that the other rules cannot read may be month-first dates."""
    parts = F.struct(strip(col).alias("text"), dmy_tokens(col).alias("tokens"))
    start = let(parts, lambda p: _start_from(p, months, strict_months))
    return F.coalesce(start, month_first(col)) if english else start


def start_reason(col: Column) -> Column:
    """Why a start text cannot be read: blank, impossible_date or unrecognised."""
    parts = F.struct(strip(col).alias("text"), dmy_tokens(col).alias("tokens"))
    return let(parts, lambda p: F.when(col.isNull() | (p["text"] == ""), F.lit("blank"))
               .when(dmy_applies_tokens(p["tokens"]), F.lit("impossible_date"))
               .otherwise(F.lit("unrecognised")))


def parse_iso(col: Column) -> Column:
    """ISO start text of a feed record."""
    return let(strip(col), iso_from_text)
