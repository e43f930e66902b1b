"""The tenant registry: registration, and audits against the data and the event log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, struct, when

from tenantlake.errors import RegistryError
from tenantlake.functions.columns import (
    explode_matching_labels,
    first_matching_label,
    is_non_empty,
    is_true,
    add_prefix,
    warehouse_name,
)
from tenantlake.operators import events as ev
from tenantlake.operators.keyed import upsert
from tenantlake.operators.profiling import tenant_row_counts
from tenantlake.schemas import WORKSPACE_PREFIX


def upsert_tenants(
    tenant_info: DataFrame,
    bindings: DataFrame,
    run_date: date,
    created_by: str = "system",
) -> DataFrame:
    """Upsert the tenants in ``bindings`` into the registry and mark them active.

    Existing tenants keep their creation date. Raises ``RegistryError`` on a null or duplicate ID.
    """
    id_counts = bindings.groupBy("tenant_id").count()
    invalid = id_counts.filter(col("tenant_id").isNull() | (col("count") > 1)).first()
    if invalid:
        raise RegistryError(
            f"tenant ids must be set and distinct, unlike {invalid.tenant_id!r}"
        )
    updates = bindings.withColumns(
        {
            "workspace_name": add_prefix(WORKSPACE_PREFIX, "tenant_id"),
            "warehouse_name": warehouse_name(),
            "date_created": lit(run_date),
            "created_by": lit(created_by),
            "is_active": lit(True),
            "last_update": lit(run_date),
            "deletion_flag": lit(False),
        }
    )
    return upsert(
        tenant_info, updates, ["tenant_id"], set(updates.columns) - {"date_created"}
    )


def audit_registry(
    tenant_info: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report isolation violations and mismatches with ``tables``, one row per tenant finding."""
    tenants_per_warehouse = count("warehouse_id").over(
        Window.partitionBy("warehouse_id")
    )
    case_variants = count("*").over(Window.partitionBy(lower("tenant_id")))
    registered = tenant_info.withColumns(
        {"sharing": tenants_per_warehouse, "spellings": case_variants}
    )
    row_counts = (
        tenant_row_counts(tables)
        .groupBy("tenant_id")
        .agg(F.sum("row_count").alias("data_rows"))
    )
    is_registered = col("spellings").isNotNull()
    is_active = is_true("is_active")
    has_data = col("data_rows") > 0
    finding = explode_matching_labels(
        {
            "UNREGISTERED": ~is_registered,
            "INACTIVE_WITH_DATA": is_registered & ~is_active & has_data,
            "NO_DATA": is_active & ~has_data,
            "ACTIVE_BUT_DELETED": is_active & is_true("deletion_flag"),
            "NO_CONNECTION": is_active & ~is_non_empty("connection_string"),
            "SHARED_WAREHOUSE": col("sharing") > 1,
            "CASE_CLASH": col("spellings") > 1,
        }
    )
    tenants = registered.join(row_counts, "tenant_id", "full").fillna(0, "data_rows")
    return tenants.select("tenant_id", finding.alias("finding"), "data_rows")


def audit_provisioning(events: DataFrame, tenant_info: DataFrame) -> DataFrame:
    """Reconcile the registry with the logged outcomes of each tenant with provisioning events."""
    event_types = {
        "workspaces_created": ev.WORKSPACE_CREATED,
        "warehouses_created": ev.WAREHOUSE_CREATED,
        "successes": ev.PROVISIONING_SUCCESS,
        "failures": ev.PROVISIONING_FAILED,
    }
    event_type = col("event_type")
    outcome = first_matching_label(
        {
            ev.SUCCESS: event_type == ev.PROVISIONING_SUCCESS,
            ev.FAILED: event_type == ev.PROVISIONING_FAILED,
        }
    )
    outcome_event = struct("event_time", "event_id", outcome.alias("outcome"))
    latest = F.max(when(outcome.isNotNull(), outcome_event))
    provisioning = events.filter(
        event_type.isin(*event_types.values()) & col("tenant_id").isNotNull()
    )
    tenants = (
        ev.deduplicate_events(provisioning, "tenant_id", "event_type", "event_time")
        .groupBy("tenant_id")
        .agg(
            *(
                count_if(event_type == value).alias(name)
                for name, value in event_types.items()
            ),
            latest.outcome.alias("last_outcome"),
            latest.event_time.alias("last_outcome_at"),
        )
    )
    is_unregistered = col("active").isNull()
    verdict = first_matching_label(
        {
            "NOT_REGISTERED": is_unregistered & (col("successes") > 0),
            "HALF_PROVISIONED": is_unregistered,
            "ACTIVE_AFTER_FAILURE": col("active") & (col("last_outcome") == ev.FAILED),
        },
        "OK",
    )
    registered = tenant_info.select("tenant_id", is_true("is_active").alias("active"))
    return tenants.join(registered, "tenant_id", "left").select(
        *tenants.columns, verdict.alias("verdict")
    )
