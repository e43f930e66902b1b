"""Roll out schema and mapping changes to active tenants' warehouses, and detect schema drift."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from tenantlake.errors import RegistryError
from tenantlake.operators.drift import detect_schema_drift
from tenantlake.plans.mapping_copies import sync_mappings
from tenantlake.plans.run import Run, EventContext
from tenantlake.plans.tenants import (
    NO_CONNECTION,
    SKIPPED,
    apply_failure_policy,
    connection_errors,
)
from tenantlake.schemas import BOOLEAN, INT, STRING, TABLES, WAREHOUSE_PREFIX, columns
from tenantlake.session import create_local_dataframe
from tenantlake.sources.warehouse import WarehouseTable

SCHEMA_ROLLOUT = "SCHEMA_ROLLOUT"
DEPLOYED = "DEPLOYED"
FAILED = "FAILED"

_STATUS_BY_ERROR = {None: DEPLOYED, NO_CONNECTION: FAILED, SKIPPED: SKIPPED}
_ROLLOUT_AUDIT_SCHEMA = columns(
    tenant_id=STRING,
    rollout_order=INT,
    database_name=STRING,
    status=STRING,
    has_new_column=BOOLEAN,
)


def roll_out_column(
    run: Run,
    tenant_info: DataFrame,
    table: WarehouseTable,
    new_column: StructField,
    continue_on_failure: bool = False,
) -> DataFrame:
    """Add a column for each active tenant in id order, and return the audit rows.

    A tenant without a connection is marked FAILED, and subsequent tenants are SKIPPED unless
    ``continue_on_failure`` is set. Failed and skipped warehouses are left unchanged, and later
    merges into them omit the column.
    """
    statuses = _roll_out(
        run,
        tenant_info,
        lambda tenants: table.add_column(tenants, new_column),
        f"column: {new_column.name}",
        continue_on_failure,
    )
    schemas = table.schemas(statuses)
    rows = [
        (
            tenant_id,
            order,
            WAREHOUSE_PREFIX + tenant_id,
            status,
            new_column.name in schemas[tenant_id].names,
        )
        for order, (tenant_id, status) in enumerate(statuses.items(), start=1)
    ]
    counts_df = (
        table.read(statuses)
        .groupBy("tenant_id")
        .agg(count("*").alias("dimension_rows"))
    )
    audit_df = create_local_dataframe(run.spark, rows, _ROLLOUT_AUDIT_SCHEMA).join(
        counts_df, "tenant_id", "left"
    )
    report_df = audit_df.select(
        *_ROLLOUT_AUDIT_SCHEMA.names[:-1], "dimension_rows", "has_new_column"
    )
    return run.record("rollout_audit", report_df.fillna(0, "dimension_rows"))


def roll_out_mappings(
    run: Run,
    tenant_info: DataFrame,
    table_mapping: DataFrame,
    column_mapping: DataFrame,
    release: int | None = None,
    continue_on_failure: bool = False,
) -> dict[str, str]:
    """Replace each active tenant's mapping copies, and return the status per tenant.

    Ordering and failure handling match :func:`roll_out_column`.
    """

    def deploy_mappings(tenants: list[str]) -> None:
        tenants_df = create_local_dataframe(
            run.spark, zip(tenants), columns(tenant_id=STRING)
        )
        sync_mappings(run.lake, tenants_df, table_mapping, column_mapping, release)

    return _roll_out(
        run,
        tenant_info,
        deploy_mappings,
        f"mapping release: {release}",
        continue_on_failure,
    )


def schema_drift(
    tenant_info: DataFrame,
    tables: Mapping[str, WarehouseTable],
    expected_schemas: Mapping[str, StructType],
) -> DataFrame:
    """Run :func:`detect_schema_drift` on the schemas stored in the warehouses."""
    actual_columns = [
        (tenant_id, name, field.name, field.dataType.simpleString())
        for name, table in tables.items()
        for tenant_id, schema in table.schemas().items()
        for field in schema
    ]
    expected_columns = [
        (name, f.name, f.dataType.simpleString())
        for name in expected_schemas
        for f in expected_schemas[name]
    ]
    return detect_schema_drift(
        tenant_info,
        create_local_dataframe(
            tenant_info.sparkSession, actual_columns, TABLES["warehouse_columns"]
        ),
        create_local_dataframe(
            tenant_info.sparkSession, expected_columns, TABLES["warehouse_definition"]
        ),
    )


def _roll_out(
    run: Run,
    tenant_info: DataFrame,
    deploy: Callable[[list[str]], None],
    details: str,
    continue_on_failure: bool,
) -> dict[str, str]:
    if not (errors := connection_errors(tenant_info)):
        raise RegistryError("the registry has no active tenant")
    statuses = {
        t: _STATUS_BY_ERROR[error]
        for t, error in apply_failure_policy(errors, continue_on_failure).items()
    }

    def get_contexts(status: str) -> list[EventContext]:
        return [EventContext(t, details) for t in statuses if statuses[t] == status]

    run.log(
        SCHEMA_ROLLOUT,
        get_contexts(FAILED),
        "the tenant has no connection",
        component="warehouse",
    )
    with run.step(SCHEMA_ROLLOUT, get_contexts(DEPLOYED), "warehouse"):
        deploy([context.tenant_id for context in get_contexts(DEPLOYED)])
    return statuses
