"""Tenant lifecycle: registration, warehouse creation, onboarding and purging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenantlake.functions.columns import warehouse_name
from tenantlake.operators import registry
from tenantlake.operators.events import (
    PROVISIONING_FAILED,
    PROVISIONING_SUCCESS,
    WAREHOUSE_CREATED,
)
from tenantlake.operators.merge_spec import MergeSpec
from tenantlake.operators.profiling import tenant_row_counts
from tenantlake.plans.gold_load import merge_latest
from tenantlake.plans.mapping_copies import sync_mappings
from tenantlake.plans.run import Run, EventContext
from tenantlake.plans.tenants import tenant_ids
from tenantlake.schemas import (
    COUNTERS_PREFIX,
    FACT_DATES,
    FACT_DEFINITIONS,
    GOLD_DEFINITIONS,
    STRING,
    VALIDITY,
    WAREHOUSE_PREFIX,
    columns,
)
from tenantlake.session import create_local_dataframe, materialize
from tenantlake.sources.lake import ControlTables, Lake
from tenantlake.sources.sql_names import warehouse_schema
from tenantlake.sources.table import ALL_PARTITIONS, Transaction, Table
from tenantlake.sources.warehouse import warehouse_location

_DIRECTORY_SCHEMA = columns(
    tenant_id=STRING, warehouse_name=STRING, location=STRING, sql_schema=STRING
)


def register_tenants(run: Run, bindings_df: DataFrame) -> DataFrame:
    """Atomically upsert ``bindings_df`` into the tenant registry, and return the updated registry."""
    table = run.lake.control("tenant_info")
    transaction = Transaction(table)
    transaction.write(
        registry.upsert_tenants(table.read(), bindings_df, run.run_date), ALL_PARTITIONS
    )
    transaction.publish()
    return table.read()


def create_warehouses(run: Run, tenants: Sequence[str]) -> DataFrame:
    """Create any missing predefined gold tables for ``tenants``.

    Returns the rows appended to ``warehouse_directory``: each warehouse's location within the lake,
    and the SQL schema that exposes its tables when the lake is served.
    """
    for name, definition in GOLD_DEFINITIONS.items():
        run.lake.dimension(name).extend(columns(definition.schema, VALIDITY), tenants)
    for name, definition in FACT_DEFINITIONS.items():
        run.lake.facts(name).extend(columns(definition.schema, FACT_DATES), tenants)
    rows = [
        (t, WAREHOUSE_PREFIX + t, warehouse_location(t), warehouse_schema(t))
        for t in tenants
    ]
    return run.record(
        "warehouse_directory",
        create_local_dataframe(run.spark, rows, _DIRECTORY_SCHEMA).coalesce(1),
    )


def onboard_new_tenants(
    run: Run, control: ControlTables, source_df: DataFrame, table_name: str
) -> list[str]:
    """Provision the unregistered tenants in ``source_df``, and return their ids.

    Registration comes last, so an interrupted attempt is safe to retry: its tenants are still
    unregistered, and every step is idempotent.
    """
    spec = MergeSpec.read(control.column_mapping, table_name)
    source_tenants_df = source_df.select("tenant_id").distinct()
    new_tenants = tenant_ids(
        source_tenants_df.join(control.tenant_info, "tenant_id", "left_anti")
    )
    if not new_tenants:
        return new_tenants
    new_tenants_df = create_local_dataframe(
        run.spark, zip(new_tenants), columns(tenant_id=STRING)
    )
    contexts = [
        EventContext(t, f"warehouse: {WAREHOUSE_PREFIX}{t}") for t in new_tenants
    ]
    connection_columns = {
        "warehouse_id": warehouse_name(),
        "connection_string": lit(run.lake.folder.path),
    }
    with run.step(PROVISIONING_SUCCESS, contexts, "provisioning", PROVISIONING_FAILED):
        with run.step(WAREHOUSE_CREATED, contexts, "provisioning"):
            create_warehouses(run, new_tenants)
            sync_mappings(
                run.lake, new_tenants_df, control.table_mapping, control.column_mapping
            )
        merge_latest(run, source_df.filter(col("tenant_id").isin(new_tenants)), spec)
        register_tenants(run, new_tenants_df.withColumns(connection_columns))
    return new_tenants


def purge_flagged_tenants(
    run: Run, tenant_info: DataFrame, tables: Mapping[str, Table]
) -> DataFrame:
    """Remove the tenants flagged for deletion from ``tables`` and the landing zone.

    Their rows are no longer visible to the library, SQL or a plain Parquet reader. Other tenants'
    files are not rewritten. Their data folders, and the quality counter checkpoints that contain
    their keys, are added to ``erasure_list`` for the storage owner to physically delete.
    Returns the before and after row counts recorded in ``purge_audit``.
    """
    flagged_tenants = tenant_ids(tenant_info.filter("deletion_flag"))

    def count_rows(count_column: str) -> DataFrame:
        counts_df = tenant_row_counts(
            {name: table.read() for name, table in tables.items()}
        )
        return counts_df.withColumnRenamed("row_count", count_column)

    before_df = materialize(count_rows("rows_before"), "held")
    folders = run.lake.landing.withdraw(flagged_tenants) + _counter_checkpoints(
        run.lake, flagged_tenants
    )
    for table in tables.values():
        table.drop(flagged_tenants)
        folders += table.unused_folders(flagged_tenants)
    run.record(
        "erasure_list",
        create_local_dataframe(run.spark, zip(folders), columns(folder=STRING)),
    )

    after_df = count_rows("rows_after")
    audit_df = before_df.join(after_df, ["table_name", "tenant_id"], "left").fillna(
        0, "rows_after"
    )
    return run.record(
        "purge_audit",
        audit_df.withColumn("purged", col("tenant_id").isin(flagged_tenants)),
    )


def _counter_checkpoints(lake: Lake, tenants: Sequence[str]) -> list[str]:
    """Return checkpoint paths of the streaming quality counters that have data for ``tenants``."""
    return [
        lake.checkpoint(name).path
        for name in lake.table_names("control")
        if name.startswith(COUNTERS_PREFIX)
        and not lake.control(name)
        .read()
        .filter(col("tenant_id").isin(tenants))
        .isEmpty()
    ]
