"""Tenant selection, table routing and per-tenant failure isolation."""

from __future__ import annotations

import random
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tenantlake.errors import LakeError
from tenantlake.functions.allow_list import is_valid_identifier
from tenantlake.operators.extract import INCREMENTAL
from tenantlake.operators.mapping import LAYERS
from tenantlake.plans.run import Run, EventContext
from tenantlake.schemas import DATE, TIMESTAMP
from tenantlake.session import collect_control_rows, distinct_values

SKIPPED = "SKIPPED"
NO_CONNECTION = "NO_CONNECTION"
OUTAGE = "OUTAGE"

# This many consecutive single-tenant failures suggest an outage rather than bad tenant data.
OUTAGE_FAILURE_THRESHOLD = 4


class Route(NamedTuple):
    """An active table mapping; ``loadable`` if its source and silver names are safe identifiers."""

    source_table: str | None
    silver_table: str | None
    staging_table: str | None
    gold_table: str | None
    tenant_id: str | None = None
    loadable: bool = True
    load_strategy: str | None = None
    watermark_column: str | None = None

    def serves(self, tenant_id: str) -> bool:
        """Return whether the mapping applies to a tenant; one without a tenant applies to all."""
        return self.tenant_id in (None, tenant_id)

    def served(self, tenants: Iterable[str]) -> list[str]:
        """Return the ``tenants`` that the mapping applies to."""
        return list(filter(self.serves, tenants))


def active_routes(table_mapping: DataFrame) -> list[Route]:
    """Return the distinct active table mappings in a deterministic order."""
    is_loadable = is_valid_identifier(col("source_table")) & is_valid_identifier(
        col("silver_table")
    )
    fields = [*LAYERS, "tenant_id", is_loadable, "load_strategy", "watermark_column"]
    rows = collect_control_rows(table_mapping.filter("is_active").select(*fields))
    return sorted({Route(*row) for row in rows}, key=str)


def watermark_column(
    routes: Sequence[Route], tenant_id: str, schema: StructType
) -> str | None:
    """Return a tenant's watermark column for one silver table, or None for a full load.

    Tenant-specific ``routes`` override the defaults. The load is incremental only if all effective
    routes are incremental and use the same date or timestamp column.
    """
    tenant_routes = [route for route in routes if route.tenant_id == tenant_id]
    effective_routes = tenant_routes or [
        route for route in routes if route.tenant_id is None
    ]
    candidates = {
        r.watermark_column if r.load_strategy == INCREMENTAL else None
        for r in effective_routes
    }
    temporal_columns = {
        field.name for field in schema if field.dataType in (DATE, TIMESTAMP)
    }
    return (
        candidates.pop()
        if len(candidates) == 1 and candidates <= temporal_columns
        else None
    )


def tenant_ids(df: DataFrame) -> list[str]:
    """Return the distinct tenant ids in ``df``, in code point order."""
    return distinct_values(df, "tenant_id")


def active_tenants(tenant_info: DataFrame) -> list[str]:
    """Return the ids of active registered tenants, in code point order."""
    return tenant_ids(tenant_info.filter("is_active"))


def connection_errors(tenant_info: DataFrame) -> dict[str, str | None]:
    """Map each active tenant to NO_CONNECTION if it has no connection string, otherwise None."""
    active_rows = collect_control_rows(
        tenant_info.filter("is_active").select("tenant_id", "connection_string")
    )
    return {
        tenant_id: None if connection else NO_CONNECTION
        for tenant_id, connection in active_rows
    }


def apply_failure_policy(
    errors: Mapping[str, str | None], continue_on_failure: bool
) -> dict[str, str | None]:
    """Return each tenant's error in id order.

    Tenants after the first error are SKIPPED unless ``continue_on_failure`` is set.
    """
    outcomes, stopped = {}, False
    for tenant_id in sorted(errors):
        outcomes[tenant_id] = SKIPPED if stopped else errors[tenant_id]
        stopped = stopped or (errors[tenant_id] is not None and not continue_on_failure)
    return outcomes


def isolate_failures(
    run: Run, step: Callable[[Run, Sequence[str]], Any], tenants: Sequence[str]
) -> tuple[list, list[str]]:
    """Run an idempotent ``step`` for all tenants at once, isolating those that cause it to fail.

    Returns the results of successful attempts and the failed tenants. Only events from a tenant's
    last attempt are logged, so one tenant's failure is never attributed to another.

    After a failure, a few tenants are retried individually and the rest are bisected. Errors that
    don't depend on the data are raised. So are outages, after which the step can be retried. An
    outage is assumed when several tenants fail consecutively and either no tenant has succeeded or
    a previously successful one (the canary) now fails too.
    """
    results = []
    failed_events = {}
    consecutive_failures = 0
    canary = None
    groups = deque([list(tenants)])
    while groups:
        group = groups.popleft()
        attempt = replace(run, held_events=[])
        result, error = _try_step(step, attempt, group)
        if error is None:
            results.append(result)
            run.store(attempt.held_events)
            consecutive_failures, canary = 0, group[:1]
        elif len(group) == len(tenants) > 1:
            random.shuffle(group)
            groups += [group[:1], group[1:]]
        elif len(group) > 1:
            groups += [group[: len(group) // 2], group[len(group) // 2 :]]
        else:
            failed_events[group[0]] = attempt.held_events
            consecutive_failures += 1
            if consecutive_failures == min(OUTAGE_FAILURE_THRESHOLD, len(tenants)) > 1:
                if (
                    not canary
                    or _try_step(step, replace(run, held_events=[]), canary)[1]
                ):
                    run.log(
                        OUTAGE, [EventContext(None, f"tenants: {len(tenants)}")], error
                    )
                    raise error
                consecutive_failures = 0
            elif not canary and groups and len(groups[0]) > 1:
                groups.appendleft([groups[0].pop()])
    run.store([event for events in failed_events.values() for event in events])
    return results, sorted(failed_events)


def _try_step(
    step: Callable, run: Run, tenants: Sequence[str]
) -> tuple[Any, Exception | None]:
    try:
        return step(run, sorted(tenants)), None
    except (AnalysisException, LakeError):
        replace(run, held_events=None).store(run.held_events)
        raise
    except Exception as error:
        return None, error
