"""Helpers for order-independent comparison of results with expected rows or DuckDB queries."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from tenantlake.schemas import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view over each exported table."""
    conn = duckdb.connect()
    for name in TABLES:
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if given."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` sorted with nulls first."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating rounding error in sums of doubles."""
    actual = Counter(map(_hashable, actual))
    expected = Counter(map(_hashable, expected))
    unexpected = in_order((actual - expected).elements())
    missing = in_order((expected - actual).elements())
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for found, wanted in zip(unexpected, missing):
        assert all(map(_is_close, found, wanted)), f"found {found}, expected {wanted}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignore_columns: Iterable[str] = ()
):
    """Assert that ``df``, excluding ``ignore_columns``, matches the schema and rows of ``sql``."""
    expected = connect(data_dir).sql(sql)
    actual_df = df.drop(*ignore_columns)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types))
    assert_same_rows(map(tuple, actual_df.collect()), expected.fetchall())


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _hashable(row: tuple) -> tuple:
    return tuple("NaN" if value != value else value for value in row)


def _sort_key(value: object) -> tuple:
    return (
        (0,) if value is None else (2, value) if isinstance(value, str) else (1, value)
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
