"""Strict JSON validation on top of Spark's permissive parser."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    to_json,
)
from pyspark.sql.types import VariantType

from tenantlake.schemas import STRING, columns

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE = " \t\r\n"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing JSON whitespace from ``text``."""
    return btrim(text, lit(_WHITESPACE))


def is_strict_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark ignores content after the first value, so the text is wrapped in an array with its own
    MD5 digest as a sentinel it can't contain. It is valid if the second element is that digest.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    second_element = get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
    return coalesce(second_element == digest, lit(False))


def extract_json_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract top-level fields as strings by exact name, using a duplicate key's last value."""
    return from_json(
        text, columns(**dict.fromkeys(names, STRING)), _STRICT_JSON_OPTIONS
    )


def extract_json_number(text: Column, name: str) -> Column:
    """Extract a JSON number field as a double. Other values, even quoted numbers, yield null."""
    field = from_json(text, columns(**{name: VariantType()}), _STRICT_JSON_OPTIONS)[
        name
    ]
    return to_json(field).try_cast("double")
