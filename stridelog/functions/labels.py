"""Display labels: durations, rounded totals and signed changes.

Rounding is half to even on the exact binary value of a double, like
Python's ``format``.  Spark's ``format_number`` and ``format_string`` round
the shortest decimal form instead (0.35 -> 0.4 where Python gives 0.3), so
the rounding step is done exactly here: the product ``x * 10^d`` is split
into its rounded value and its exact error term (Dekker's two-product), and
the fraction is compared with one half using both parts.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, Veltkamp split for IEEE doubles


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    return hi, a - hi


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    """(p, e) with p = fl(a * b) and p + e == a * b exactly."""
    p = a * F.lit(b)
    a_hi, a_lo = _split(a)
    b_col = F.lit(b)
    c = b_col * F.lit(_SPLITTER)
    b_hi = c - (c - b_col)
    b_lo = b_col - b_hi
    e = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    return p, e


def round_half_even_scaled(x: Column, decimals: int) -> Column:
    """round(x * 10^decimals) half to even on the exact value, as a bigint."""
    p, e = _two_product(x.cast("double"), float(10 ** decimals))
    f = F.floor(p)
    frac = p - f
    up = (frac > 0.5) | ((frac == 0.5) & (e > 0)) | ((frac == 0.5) & (e == 0) & (F.pmod(f, F.lit(2)) == 1))
    return F.when(up, f + 1).otherwise(f).cast("bigint")


def whole_with_commas(x: Column) -> Column:
    """'1,235' for 1234.6: rounded to a whole number with thousands commas."""
    return F.format_number(round_half_even_scaled(x, 0).cast("double"), 0)


def one_decimal(x: Column) -> Column:
    """Absolute-value style label with one decimal, no thousands separator."""
    r = round_half_even_scaled(x, 1)
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(r)
    return F.concat(sign, (a / 10).cast("bigint").cast("string"), F.lit("."), F.pmod(a, F.lit(10)).cast("string"))


def duration_label(seconds: Column) -> Column:
    """'1u 05m' (whole hours, two-digit minutes, seconds dropped); '-' when <= 0 or null."""
    s = F.floor(seconds).cast("bigint")
    return F.when(seconds.isNull() | (seconds <= 0), F.lit("-")).otherwise(
        F.format_string("%du %02dm", (s / 3600).cast("bigint"), ((s % 3600) / 60).cast("bigint")))


def delta_label(delta: Column, unit: str) -> Column:
    """'▲ 3.5 km' for a rise (or no change), '▼ 1.2 km' for a fall."""
    arrow = F.when(delta >= 0, F.lit("▲")).otherwise(F.lit("▼"))
    return F.concat(arrow, F.lit(" "), one_decimal(F.abs(delta)), F.lit(" " + unit))


def plain_whole(x: Column) -> Column:
    """'1235' for 1234.6."""
    return round_half_even_scaled(x, 0).cast("string")


def short_duration(seconds: Column) -> Column:
    """'1u 05m', and '45m' below one hour; seconds dropped."""
    minutes = F.floor(seconds / 60).cast("bigint")
    return F.when(minutes < 60, F.format_string("%dm", minutes)).otherwise(duration_label(seconds))


def span_label(start: Column, end: Column, length: Column, start_format: str = "dd MMM yy") -> Column:
    """'(04 Mar 25 - 10 Mar 25)', or only the start for a length of 1."""
    shown = F.date_format(start, start_format)
    return F.when(length == 1, F.concat(F.lit("("), shown, F.lit(")"))).otherwise(
        F.concat(F.lit("("), shown, F.lit(" - "), F.date_format(end, "dd MMM yy"), F.lit(")")))
