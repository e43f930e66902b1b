"""Header-based CSV parsing, so one query plan can read files with different column orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches one RFC 4180 field and its trailing comma. The capture group excludes enclosing quotes.
_FIELD_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def is_record(line: Column) -> Column:
    """Check whether a line contains a record, i.e. is not null, empty or only spaces."""
    return line.isNotNull() & (ltrim(line) != "")


def parse_header(header: Column) -> Column:
    """Split a header into lowercase column names. A null header yields an empty array."""
    return coalesce(split(lower(header), ","), array())


def header_index(names: Column, name: str | Column) -> Column:
    """Return the zero-based index of the first ``name`` in ``names``, or -1 if not found."""
    return array_position(names, name).cast("int") - 1


def split_fields(line: Column) -> Column:
    """Split a record into unquoted fields. Lines without quotes skip the field regex."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field. An empty field becomes null."""
    return when(field != "", replace(field, lit('""'), lit('"')))
