"""String helpers for comparison modes, ID generation and timestamp formatting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    md5,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    when,
)

NULL_TEXT = "<NULL>"

# Normalizes a value for change detection; equal normalized values count as unchanged.
Comparison = Callable[[Column], Column]


def exact_value(value: Column) -> Column:
    """Return ``value`` unchanged for a typed, case- and whitespace-sensitive comparison."""
    return value


def as_text(value: Column) -> Column:
    """Cast ``value`` to a string, replacing null with the ``NULL_TEXT`` placeholder."""
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def case_insensitive_text(value: Column) -> Column:
    """Lowercase and trim trailing spaces to emulate a case-insensitive warehouse collation."""
    return lower(rtrim(as_text(value)))


def differs(
    left: Column, right: Column, comparison: Comparison = exact_value
) -> Column:
    """Check whether two values differ under ``comparison``, using null-safe equality."""
    return ~comparison(left).eqNullSafe(comparison(right))


def name_based_uuid(name: Column) -> Column:
    """Generate a version 3 UUID from ``name``, so IDs are stable across task retries and reruns."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-a$4-$5"
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ISO 8601, with six fractional digits unless they are all zero."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def format_date_path(timestamp: Column) -> Column:
    """Format a date or TIMESTAMP_NTZ as a ``yyyy/MM/dd`` path."""
    return replace(timestamp.cast("date").cast("string"), lit("-"), lit("/"))
