"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none of them evaluates Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_int(c: Column | str) -> Column:
    """Integer value of integer text (blanks around it ignored); NULL for NULL, empty,
    non-integer or out-of-range text. Spark's string-to-int cast accepts exactly an optional
    sign and digits after trimming whitespace, so ``try_cast`` is the test; the empty string,
    the common failure, is answered before the cast, whose failure path is slow."""
    c = _col(c)
    return F.when(c != F.lit(""), c.try_cast("int"))


def as_float(c: Column | str) -> Column:
    """Double value of decimal number text; NULL for NULL, empty or anything else (``n/a``,
    ``NaN``, ``Infinity``)."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))


def _time_fields(c: Column | str) -> Column:
    return F.split(_col(c), ":", -1)


def time_field(c: Column | str, position: int) -> Column:
    """The 1-based ``:``-separated field of a service-day time as an integer, NULL when the
    field is missing or not integer text."""
    return as_int(F.try_element_at(_time_fields(c), F.lit(position)))


def time_seconds(c: Column | str) -> Column:
    """Seconds after service-day midnight of ``H:MM:SS`` text; hours past 23 are not wrapped.
    NULL when any of the three fields is NULL or the value does not fit an int. The text is
    split once and the three fields read from that array."""
    total = (
        time_field(c, 1).cast("long") * 3600
        + time_field(c, 2).cast("long") * 60
        + time_field(c, 3).cast("long")
    )
    return total.try_cast("int")


def time_hour(c: Column | str) -> Column:
    """The hour field alone, so ``08:05`` still has hour 8."""
    return time_field(c, 1)


def join_non_null(separator: str, *cols: Column) -> Column:
    """Joins the non-NULL strings with ``separator``; all NULL gives the empty string."""
    return F.concat_ws(separator, *cols)


def strip_feed_prefix(c: Column | str) -> Column:
    """The text after the last ``:`` (a planner's feed prefix removed), or all of it."""
    return F.substring_index(_col(c), ":", -1)


def round_half_even(c: Column | str, scale: int = 0) -> Column:
    """Rounding with exact halves to even, on the stored binary value."""
    return F.bround(_col(c), scale)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp (read in the session zone, which jobs pin to UTC)."""
    return F.timestamp_seconds(_col(c))


def non_empty(c: Column | str) -> Column:
    """True when the text is non-NULL and not the empty string (a single blank counts)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))
