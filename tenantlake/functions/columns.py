"""Column helpers for predicates, labels and literals."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    when,
)

from tenantlake.schemas import WAREHOUSE_PREFIX


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name. Use for names that come from files or mappings."""
    return col(quote_identifier(name))


def is_true(flag: str) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return col(flag).eqNullSafe(True)


def is_non_empty(name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return coalesce(col(name) != "", lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching condition, or ``otherwise`` if none match."""
    return coalesce(
        *(when(cond, label) for label, cond in cases.items()), lit(otherwise)
    )


def explode_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Explode the labels of all matching conditions into one row each."""
    labels = array(*(when(cond, label) for label, cond in cases.items()))
    return explode(array_compact(labels))


def concat_matching_labels(cases: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels of all matching conditions, or return null if none match."""
    labels = concat_ws(separator, *(when(cond, label) for label, cond in cases.items()))
    return nullif(labels, lit(""))


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal that is independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def add_prefix(prefix: str, name: str) -> Column:
    """Prepend ``prefix`` to the string column ``name``, preserving nulls."""
    return concat(lit(prefix), name)


def warehouse_name() -> Column:
    """Derive the warehouse name from the row's ``tenant_id``."""
    return add_prefix(WAREHOUSE_PREFIX, "tenant_id")
