"""Lake maintenance: importing tables from an export and compacting small files."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, size

from tenantlake.schemas import LOG_TABLE, STORED_IN, STRING, TABLES, columns
from tenantlake.session import run_in_parallel, create_local_dataframe
from tenantlake.sources.inputs import Inputs, resolve_lake_table
from tenantlake.sources.lake import Lake
from tenantlake.sources.table import ALL_PARTITIONS, Transaction, Table
from tenantlake.sources.timed import with_time_columns
from tenantlake.sources.warehouse import WarehouseTable

SMALL_FILE_ROWS = 100_000


def import_tables(lake: Lake, export: Inputs) -> list[str]:
    """Overwrite the lake's tables with those in ``export``, and return their names.

    Bronze lines are written as files to the landing zone. Tables absent from the export are left
    unchanged, so an export of only the control tables updates just those.
    """

    def import_table(name: str) -> None:
        df = export[name]
        if name == "bronze_lines":
            lake.landing.land(df)
        elif name == LOG_TABLE:
            lake.operations(name).replace(
                with_time_columns(df.distinct(), "event_time")
            )
        else:
            resolve_lake_table(lake, name).replace(df)

    table_names = [name for name in TABLES if name in export]
    run_in_parallel(lake.spark, [partial(import_table, name) for name in table_names])
    return table_names


def compact_tables(lake: Lake) -> DataFrame:
    """Compact the small files left by appends, and return the folders no table references.

    Deleting those folders is up to the storage owner. No other job may run on the lake concurrently.
    """
    tables = lake.tables()
    run_in_parallel(lake.spark, [partial(compact, table) for table in tables.values()])
    unused_folders = [
        (name, folder)
        for name, table in tables.items()
        for folder in table.unused_folders()
    ]
    return create_local_dataframe(
        lake.spark, unused_folders, columns(table_name=STRING, folder=STRING)
    )


def compact(table: Table) -> None:
    """Compact the small files in each partition that has more than one."""
    transaction = Transaction(table)
    partitions_by_schema = defaultdict(list)
    if isinstance(table, WarehouseTable):
        for tenant_id, schema in table.schemas().items():
            partitions_by_schema[schema].append(tenant_id)
    else:
        partitions_by_schema[table.schema()] += ALL_PARTITIONS
    for schema, partitions in partitions_by_schema.items():
        rows_by_file = table.read(partitions, schema, located=True).groupBy(
            *table.partition_by, STORED_IN
        )
        small_files_df = rows_by_file.agg(count("*").alias("_rows")).filter(
            col("_rows") < SMALL_FILE_ROWS
        )
        partition_files_df = small_files_df.groupBy(*table.partition_by).agg(
            collect_list(STORED_IN).alias("files")
        )
        files_to_compact_df = partition_files_df.filter(size("files") > 1).select(
            explode("files").alias(STORED_IN)
        )
        rewrite_df = transaction.take_files(files_to_compact_df, schema)
        if not rewrite_df.isLocal():
            transaction.write(
                rewrite_df if table.partition_by else rewrite_df.hint("rebalance")
            )
    transaction.publish()
