"""Strict parsing of strings into typed values.

Spark's casts accept ``' 7'``, ``'1e3'``, ``'yes'`` and ``'2026-5'``. Raw data must use a single
format per type, and anything else is treated as malformed.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when
from pyspark.sql.types import DataType

from tenantlake.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, TIMESTAMP

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FOLDER_DATE_PATTERN = "(?!0000)[0-9]{8}"

# The accepted format for each type. The cast then validates ranges and calendar dates.
TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DOUBLE: _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    BOOLEAN: "true|false",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed."""
    value = text.try_cast(data_type.simpleString())
    pattern = TYPE_PATTERNS.get(data_type)
    return when(is_full_match(text, pattern), value) if pattern else value


def parse_literal(text: str, data_type: DataType) -> Column:
    """Parse a string into a typed literal using the same rules as :func:`parse_as`."""
    pattern = TYPE_PATTERNS.get(data_type)
    is_valid = pattern is None or re.fullmatch(pattern, text)
    return lit(text if is_valid else None).try_cast(data_type.simpleString())


def folder_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` folder name as a date, returning null if it is invalid."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(is_full_match(text, _FOLDER_DATE_PATTERN), iso_date.try_cast("date"))


def parse_folder_date(text: str | None) -> date | None:
    """Parse a parameter or folder name on the driver, using the rules of :func:`folder_date`."""
    if not text or not re.fullmatch(_FOLDER_DATE_PATTERN, text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None
