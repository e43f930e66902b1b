"""Row-by-row reference implementation of the SCD dimension merge in plain Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from tenantlake.operators.merge_spec import MergeSpec
from tenantlake.schemas import OPEN_END_DATE

Record = dict[str, Any]


def normalize_caseless(value: Any) -> str:
    """Normalize a value to match a case-insensitive warehouse collation."""
    return ("<NULL>" if value is None else str(value)).rstrip(" ").lower()


def latest_records(
    rows: Iterable[Record], key_columns: Iterable[str], *order_by: str
) -> list[Record]:
    """Return the last row per key, ordered by ``order_by`` and then all columns, nulls first."""

    def sort_key(row: Record) -> list[tuple]:
        return [(row[name] is not None, row[name]) for name in (*order_by, *row)]

    return list(
        {
            tuple(row[name] for name in key_columns): row
            for row in sorted(rows, key=sort_key)
        }.values()
    )


def reference_merge(
    dimension: Iterable[Record],
    staged: Iterable[Record],
    spec: MergeSpec,
    normalize: Callable[[Any], Any] | None = None,
    run_date: date | None = None,
) -> list[Record]:
    """Return the dimension with staged rows merged as of ``run_date`` or their ingestion date."""
    normalize = normalize or (lambda value: value)
    rows = [dict(row) for row in dimension]

    def has_changed(old: Record, new: Record, columns: Iterable[str]) -> bool:
        return any(normalize(old[name]) != normalize(new[name]) for name in columns)

    for new in sorted(staged, key=lambda row: row["ingestion_date"]):
        effective_date = run_date or new["ingestion_date"]
        active_rows = [
            r for r in rows if r["is_active"] and all(r[n] == new[n] for n in spec.key)
        ]
        if not active_rows or any(
            has_changed(old, new, spec.type2_tracked) for old in active_rows
        ):
            for old in active_rows:
                old.update(valid_to=effective_date, is_active=False)
            rows.append(
                {
                    **new,
                    "valid_from": effective_date,
                    "valid_to": OPEN_END_DATE,
                    "is_active": True,
                }
            )
            continue
        for old in active_rows:
            if has_changed(old, new, spec.type1_tracked):
                old.update({name: new[name] for name in spec.type1})
    return rows
