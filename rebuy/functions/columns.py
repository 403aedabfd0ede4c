"""Scalar column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days(n: int) -> Column:
    """A day-time interval of ``n`` whole days; adding it keeps the time of day."""
    return F.make_dt_interval(days=F.lit(int(n)))


def purchase_month(ts: str | Column) -> Column:
    """Month 1 to 12 of a wall-clock timestamp."""
    return F.month(ts).cast("bigint")


def purchase_dow(ts: str | Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6 (``dayofweek`` gives Sunday = 1)."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def has_review_text(text: str | Column, min_chars: int = 3) -> Column:
    """True for text longer than ``min_chars`` Unicode characters, untrimmed; null is false."""
    return F.coalesce(F.char_length(text) > min_chars, F.lit(False))


def mask_customer_id(customer_id: str | Column, keep: int = 8) -> Column:
    """First ``keep`` characters followed by an ellipsis (U+2026); null stays null."""
    return F.concat(F.substring(customer_id, 1, keep), F.lit("…"))


def round_half_even(x: str | Column, places: int) -> Column:
    """Half-even rounding of a double, as published metrics are rounded."""
    return F.bround(x, places)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                              F.col(end) if isinstance(end, str) else end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
