"""Copy an export and inject edge cases: nulls, duplicates, unusual values and one hot key.

The added rows are deliberately corrupted, synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tenantlake.schemas import (
    AUDIT,
    DIM_PRODUCTS,
    FILE_KEY,
    LOG_TABLE,
    PRODUCT_DIMENSION,
    TABLES,
)

# Tables that receive edge-case rows, mapped to (non-nullable columns, hot key columns).
TABLE_SPECS = {
    "bronze_lines": ({*FILE_KEY, "landed_at"}, (*FILE_KEY, "csv_header", "csv_line")),
    "silver_orders": (set(AUDIT.names), ("tenant_id", "order_id")),
    "silver_products": (set(AUDIT.names), ("tenant_id", "product_id")),
    DIM_PRODUCTS: (PRODUCT_DIMENSION.required, ("tenant_id", "product_id")),
    LOG_TABLE: ({"event_id", "event_time"}, ("tenant_id", "run_id")),
    "data_quality_results": (
        {"run_id", "tenant_id", "entity_name", "failed_count", "status", "event_time"},
        ("tenant_id", "entity_name", "rule_type", "column_name"),
    ),
}

EDGE_CASE_VALUES = {
    "tenant_id": ["", " tenant1", "TENANT1", "a/b=c%", "ü🔩", "t" * 51],
    "csv_line": ["", " ", "\t", ",", '""', "order_id"],
    "csv_header": ["", "QTY,qty,,a b", "tenant_id"],
    "status": ["", "failed", "FAILED", "ERROR"],
    "product_name": ["", " ", "É", "🔩" * 100, "<NULL>"],
    "message": ["", "\n", "'"],
    "list_price": [0.0, float("nan")],
    "unit_price": [0.0, float("nan")],
    "duration_seconds": [0.0, float("inf")],
    "qty": [2**31 - 1],
}


def copy_with_edge_cases(export_dir: Path, target_dir: Path) -> None:
    """Copy all tables to ``target_dir``, adding 50% edge-case rows to those in ``TABLE_SPECS``."""
    rng = random.Random(11)
    for table_name in TABLES:
        source_table = pq.read_table(export_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        if table_name in TABLE_SPECS:
            rows += [
                _make_edge_case_row(rng, table_name, rows)
                for _ in range(len(rows) // 2)
            ]
        if table_name.startswith("silver_"):
            rows = list({str(row): row for row in rows}.values())
        elif table_name != "tenant_info":
            rows += rng.sample(rows, len(rows) // 8)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )


def _make_edge_case_row(
    rng: random.Random, table_name: str, rows: list[dict[str, Any]]
) -> dict[str, Any]:
    required_columns, hot_key_columns = TABLE_SPECS[table_name]
    row = dict(rng.choice(rows))
    if rng.random() < 0.5:
        row.update({column: rows[0][column] for column in hot_key_columns})
    for column in row:
        if column in EDGE_CASE_VALUES and rng.random() < 0.1:
            row[column] = rng.choice(EDGE_CASE_VALUES[column])
        elif column not in required_columns and rng.random() < 0.1:
            row[column] = None
    if "event_id" in row:
        row["event_id"] = f"odd-{rng.random()}"
    return row
