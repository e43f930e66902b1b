"""Lake layout: the storage location and partitioning of each table."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlake.functions.columns import quote_identifier
from tenantlake.schemas import FACT_PREFIX, SILVER_NAMESPACE, PARTITION_KEY, TABLES
from tenantlake.sources.landing import LandingZone
from tenantlake.sources.log_files import LogFiles
from tenantlake.sources.sql_names import register_external_table, warehouse_schema
from tenantlake.sources.storage import Folder, folder_name
from tenantlake.sources.table import Table
from tenantlake.sources.timed import TimePartitionedTable
from tenantlake.sources.warehouse import WarehouseTable

TENANT_AREAS = (
    "bronze",
    "silver",
    "summaries",
    "quarantine",
    "warehouse",
    "facts",
    "dimension",
)
SHARED_AREAS = ("control", "operations")


@dataclass(frozen=True)
class ControlTables:
    """Manually maintained tables that configure loads, quality checks and merges per tenant."""

    tenant_info: DataFrame
    table_mapping: DataFrame
    column_mapping: DataFrame
    data_quality_rules: DataFrame
    env_config: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> ControlTables:
        """Load each control table by calling ``read_table`` with its name."""
        return cls(*(read_table(field.name) for field in fields(cls)))


class Lake:
    """The data lake for one environment, rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.landing = LandingZone(spark, self.folder / "landing")
        self._named: dict[str, StructType] | None = None

    def serve(self) -> None:
        """Register silver and gold tables in the session catalog and refresh them on publish.

        SQL then reads the data in place: silver tables as ``sales.<name>``, and gold tables under
        their warehouse's schema. Tables whose names aren't valid SQL identifiers are skipped.
        """
        self._named = {}
        for table in self.tables(("silver", "facts", "dimension")).values():
            table.on_publish()

    def bronze(self, name: str) -> Table:
        """Return a bronze table, which stores raw deliveries as one row per line."""
        return Table(
            self.folder, _table_path("bronze", name), ["tenant_id"], TABLES.get(name)
        )

    def silver(self, name: str) -> Table:
        """Return a multi-tenant silver table, overwritten by tenant and date partition."""
        on_publish = None if self._named is None else partial(self._name_silver, name)
        return Table(
            self.folder,
            _table_path("silver", name),
            PARTITION_KEY,
            TABLES.get(name),
            on_publish=on_publish,
        )

    def summaries(self, name: str) -> Table:
        """Return the table of small per-partition summaries for a silver table."""
        return Table(self.folder, _table_path("summaries", name), PARTITION_KEY)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for tenant rows rejected while loading ``name``."""
        return Table(self.folder, _table_path("quarantine", name), ["tenant_id"])

    def warehouse(self, name: str, rebalance: bool = True) -> WarehouseTable:
        """Return a warehouse table that is overwritten per tenant, such as a staging table."""
        table_path = _table_path("warehouse", name)
        return WarehouseTable(
            self.folder, table_path, ["tenant_id"], rebalance=rebalance
        )

    def facts(self, name: str) -> WarehouseTable:
        """Return a fact table, partitioned by creation date so that recent rows are colocated."""
        return self._gold("facts", name, "date_created")

    def dimension(self, name: str) -> WarehouseTable:
        """Return an SCD Type 2 dimension table. Merges never read its expired partitions."""
        return self._gold("dimension", name, "is_active")

    def gold(self, name: str) -> WarehouseTable:
        """Return a fact or dimension table, depending on the prefix of ``name``."""
        return (
            self.facts(name) if name.startswith(FACT_PREFIX) else self.dimension(name)
        )

    def control(self, name: str) -> Table:
        """Return a control, history or audit table."""
        return Table(self.folder, _table_path("control", name), schema=TABLES.get(name))

    def control_tables(self) -> ControlTables:
        """Read the current control tables."""
        return ControlTables.read(lambda name: self.control(name).read())

    def operations(self, name: str) -> TimePartitionedTable:
        """Return a table of operational events or their metrics, partitioned by day and minute."""
        return TimePartitionedTable(
            self.folder, _table_path("operations", name), TABLES.get(name)
        )

    def log_files(self, destination: str | None = None) -> LogFiles:
        """Return the JSON event files for the given log destination."""
        return LogFiles(
            self.spark, self.folder / _table_path("logs", destination or "default")
        )

    def progress(self, name: str) -> Folder:
        """Return the directory where a run or stream records its progress."""
        return Folder(self.spark, self.folder / _table_path("progress", name))

    def checkpoint(self, name: str) -> Folder:
        """Return the checkpoint directory holding the named stream's offsets and state."""
        return self.progress(f"stream-{name}")

    def table_names(self, area: str) -> list[str]:
        """List the published tables in ``area``. Each area is named after its accessor method."""
        metadata_paths = self.folder.find("*/_*.json", area)
        return sorted({unquote(path.split("/")[0]) for path in metadata_paths})

    def tables(
        self, areas: Sequence[str] = (*TENANT_AREAS, *SHARED_AREAS)
    ) -> dict[str, Table]:
        """Return the published tables in ``areas``, keyed by ``<area>/<name>``."""
        return {
            f"{area}/{name}": getattr(self, area)(name)
            for area in areas
            for name in self.table_names(area)
        }

    def tenant_tables(self) -> dict[str, Table]:
        """Return all tables that hold tenant business data."""
        return self.tables(TENANT_AREAS)

    def _gold(self, area: str, name: str, partition_column: str) -> WarehouseTable:
        partition_by = ["tenant_id", partition_column]
        table = WarehouseTable(
            self.folder, _table_path(area, name), partition_by, TABLES.get(name)
        )
        if self._named is not None:
            table.on_publish = partial(self._name_gold, name, table)
        return table

    def _name_silver(self, name: str) -> None:
        table = self.silver(name)
        self._name(SILVER_NAMESPACE, name, table.path, table.schema())

    def _name_gold(self, name: str, table: WarehouseTable) -> None:
        for warehouse, schema in table.schemas().items():
            self._name(
                warehouse_schema(warehouse),
                name,
                self.folder / table.home_of(warehouse),
                schema,
            )

    def _name(self, namespace: str, name: str, path: str, schema: StructType) -> None:
        if self._named.get(path) == schema:
            self.spark.catalog.refreshTable(
                f"{quote_identifier(namespace)}.{quote_identifier(name)}"
            )
        elif re.fullmatch("[A-Za-z0-9_]+", name):
            register_external_table(self.spark, namespace, name, path, schema)
            self._named[path] = schema


def _table_path(area: str, name: str) -> str:
    return f"{area}/{folder_name(name)}"
