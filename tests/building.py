"""Helpers for building small test DataFrames and landing files. All test data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlake.schemas import TABLES
from tenantlake.session import create_local_dataframe
from tenantlake.sources.lake import Lake
from tenantlake.sources.storage import Folder
from tenantlake.sources.table import Table


def may_date(day: int) -> date:
    """Return the given day of May 2026."""
    return date(2026, 5, day)


def timestamp_at_minute(minutes: float) -> datetime:
    """Return midnight on 1 April 2026, offset by ``minutes``."""
    return datetime(2026, 4, 1) + timedelta(minutes=minutes)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema string."""
    return create_local_dataframe(spark, rows, StructType.fromDDL(ddl))


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with a platform table's schema. Omitted columns default to null."""
    schema = TABLES[name]
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def lines_table(
    spark: SparkSession, files: Mapping[tuple, Sequence[str | None]]
) -> DataFrame:
    """Create ``bronze_lines`` from a mapping of (tenant, date, source) to a header and lines."""
    rows = [
        (*file_key, datetime(2026, 5, 6, 3), header, line)
        for file_key, (header, *lines) in files.items()
        for line in lines or [None]
    ]
    return create_local_dataframe(spark, rows, TABLES["bronze_lines"])


def rules_table(spark: SparkSession, *rules: tuple) -> DataFrame:
    """Create active data quality rules from (entity, type, column, list, severity) tuples."""
    return create_local_dataframe(
        spark, [(*rule, True) for rule in rules], TABLES["data_quality_rules"]
    )


def mapped(
    target_table: str, target_column: str, *flags: str, **overrides: Any
) -> dict[str, Any]:
    """Build an active column mapping with ``flags`` set. The source column defaults to the target."""
    return {
        "column_map_id": f"{target_table}.{target_column}",
        "table_map_id": "1",
        "source_table": "staging",
        "source_column": target_column,
        "target_column": target_column,
        "target_table": target_table,
        "is_active": True,
        **dict.fromkeys(flags, True),
        **overrides,
    }


def local_path(folder: Folder | Table) -> Path:
    """Return the local filesystem path of a folder or table in a test lake."""
    return Path(folder.path.removeprefix("file:"))


def data_files(lake: Lake, subdir: str = "") -> set[Path]:
    """Return all Parquet files under ``subdir`` of ``lake``, including superseded ones."""
    return set((local_path(lake.folder) / subdir).rglob("*.parquet"))


def write_landing_file(
    lake: Lake, tenant_id: str, ingestion_date: str, source: str, text: str
) -> Path:
    """Write a CSV file to the landing zone to simulate an upstream delivery."""
    path = (
        local_path(lake.landing.folder)
        / f"tenant_id={tenant_id}/ingestion_date={ingestion_date}/{source}.csv"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def logged_events(lake: Lake, *fields: str) -> list[tuple]:
    """Return the given ``fields`` of the run events logged in ``lake``, oldest first."""
    files = (local_path(lake.folder) / "logs").rglob("[!.]*.json")
    events = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    events.sort(key=lambda event: (event["event_time"], event["tenant_id"] or ""))
    return [tuple(event[name] for name in fields) for event in events]


@contextmanager
def override_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
