"""Rounding and text formatting of profile values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
HOURS_PER_DAY = 24

# Header line of a written activity profile, and its column order.
PROFILE_COLUMNS = ["node_id", "avg_hours_per_day", "active_span_days", "start_epoch", "end_epoch"]
PROFILE_HEADER = ",".join(PROFILE_COLUMNS)


def hours_per_day(uptime_s: Column, span_s: Column) -> Column:
    """Average active hours per day over the span, rounded half up to 4 places."""
    return F.round(uptime_s * HOURS_PER_DAY / span_s, 4)


def span_days(span_s: Column) -> Column:
    """Span in days, rounded half up to 2 places."""
    return F.round(span_s / SECONDS_PER_DAY, 2)


def full_decimals(value: Column, places: int) -> Column:
    """Text with ``places`` decimals and a decimal point, whatever the locale.

    A value with more decimals keeps them all, so reading the text back gives
    the same double. ``format_number`` and ``format_string`` follow the JVM
    locale or add grouping, so the text is built from a decimal.
    """
    fixed = F.when(F.round(value, places) == value, value.try_cast(f"decimal(38,{places})"))
    return F.coalesce(fixed.cast("string"), value.cast("string"))
