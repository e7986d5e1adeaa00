"""Column expressions that parse trace and profile text.

All of them are built-in Spark SQL expressions (regex tests and ``try_cast``),
so they run inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of trace text: runs of space, tab, LF, CR, VT or FF.
TRACE_SEPARATOR = "[ \\t\\n\\r\\x0B\\f]+"

# An integer token: optional sign, then ASCII digits.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"

# A decimal token: optional sign, ASCII digits with an optional fraction,
# optional exponent. NaN, Infinity, hex, commas and colons do not match.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# A line whose characters are all at or below U+0020 counts as blank.
BLANK_PATTERN = "^[\\x00-\\x20]*\\z"

# The value of an event type token (or column) that marks an active interval.
ACTIVE_EVENT_TYPE = "1"


def parse_long(token: Column) -> Column:
    """Signed 64-bit integer from an ASCII integer token, else null."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


MAX_DOUBLE = 1.7976931348623157e308


def parse_double(token: Column) -> Column:
    """Finite double from a decimal token, else null (overflow to infinity is rejected)."""
    value = token.try_cast("double")
    return F.when(token.rlike(DECIMAL_PATTERN) & (F.abs(value) <= MAX_DOUBLE), value)


def truncate_seconds(value: Column) -> Column:
    """Whole seconds, truncated toward zero; null when out of 64-bit range or not finite."""
    return value.try_cast("bigint")


def parse_seconds(token: Column) -> Column:
    """Epoch seconds from a decimal token, truncated toward zero, else null."""
    return truncate_seconds(parse_double(token))


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_PATTERN)


def is_comment(line: Column) -> Column:
    return line.startswith("#")


def trace_tokens(line: Column) -> Column:
    """Tokens of a trace line; a leading separator gives an empty first token."""
    return F.split(line, TRACE_SEPARATOR, -1)


def checked(value: Column, message: str) -> Column:
    """``value``, or a job failure with ``message`` where it is null."""
    return F.coalesce(value, F.raise_error(F.lit(message)))


def checked_difference(left: Column, right: Column) -> Column:
    """``left - right`` on 64-bit integers; overflow fails the job instead of wrapping."""
    return checked(F.try_subtract(left, right), "64-bit overflow in an interval length")


def checked_sum(value: Column) -> Column:
    """Sum of 64-bit integers; overflow fails the job instead of wrapping."""
    return checked(F.try_sum(value), "64-bit overflow in an uptime sum")
