"""Tables stored separately in each tenant's warehouse.

A warehouse is a single folder holding all of a tenant's tables and their schemas, so it can be
access-controlled, read or deleted independently::

    warehouses/_warehouse=dw_a/_table=gold_dim_products/_table.json
    warehouses/_warehouse=dw_a/_table=gold_dim_products/tenant_id=a/is_active=true/part-0.parquet

The folders are named like partitions, which lets one Spark scan cover any number of warehouses.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tenantlake.errors import MissingDataError, SchemaError
from tenantlake.schemas import (
    TABLE_FOLDER,
    WAREHOUSE_FOLDER,
    WAREHOUSE_PREFIX,
    merge_schemas,
)
from tenantlake.sources.storage import parallel_map, partition_folder, partition_value
from tenantlake.sources.table import ALL_PARTITIONS, STATE_FILE, Partitions, Table

WAREHOUSES = "warehouses"


def warehouse_location(tenant_id: str) -> str:
    """Return the lake-relative folder that holds a tenant's entire warehouse and nothing else."""
    return f"{WAREHOUSES}/{partition_folder(WAREHOUSE_FOLDER, WAREHOUSE_PREFIX + tenant_id)}"


class WarehouseTable(Table):
    """A table split across tenant warehouses, with ``tenant_id`` as its first partition column.

    Its ``home`` folder holds no committed rows, only the initial schema for new warehouses.
    """

    def home_of(self, tenant_id: str) -> str:
        """Return the table's folder in a tenant's warehouse."""
        return f"{warehouse_location(tenant_id)}/{self._folder}"

    def tenants(self) -> list[str]:
        """List the tenants whose warehouse contains the table."""
        state_files = (
            self.root.find(f"*/{self._folder}/{STATE_FILE}", WAREHOUSES)
            if self.exists()
            else []
        )
        return [
            _first_partition_value(path).removeprefix(WAREHOUSE_PREFIX)
            for path in state_files
        ]

    def starting_schema(self) -> StructType:
        """Return the initial schema, without any tenant-specific columns."""
        return super().schema()

    def schemas(self, tenants: Iterable[str] | None = None) -> dict[str, StructType]:
        """Return the table's schema per tenant, by default for all tenants that have the table."""
        initial_schema = self.starting_schema()
        existing_tenants = set(self.tenants())
        tenant_ids = sorted(existing_tenants) if tenants is None else list(tenants)
        state_files = {
            t: f"{self.home_of(t)}/{STATE_FILE}"
            for t in tenant_ids
            if t in existing_tenants
        }
        state_json = dict(
            zip(state_files, parallel_map(self.root.read_text, state_files.values()))
        )
        parsed = {
            s: StructType.fromJson(json.loads(s)["schema"])
            for s in set(state_json.values())
        }
        return {t: parsed.get(state_json.get(t), initial_schema) for t in tenant_ids}

    def schema(self, partitions: Partitions = ALL_PARTITIONS) -> StructType:
        """Return the merged schema of all warehouses covered by ``partitions``."""
        folders = self.folders(partitions)
        tenants = (
            None if "" in folders else sorted(set(map(_first_partition_value, folders)))
        )
        return merge_schemas(self.starting_schema(), *self.schemas(tenants).values())

    def read_tenant(self, tenant_id: str) -> DataFrame:
        """Read the table from one tenant's warehouse, using that tenant's schema."""
        return self.read([tenant_id])

    def add_column(self, tenants: Iterable[str], new_column: StructField) -> None:
        """Add a nullable column in the warehouses of ``tenants`` without rewriting any rows."""
        if not new_column.nullable:
            raise SchemaError(
                f"stored rows have no {new_column.name}, so it must be nullable"
            )
        if not self.starting_schema():
            raise MissingDataError(f"no table at {self.path}")
        self.extend(StructType([new_column]), tenants)

    def places(self, partitions: Partitions) -> list[str]:
        folders = self.folders(partitions)
        if "" in folders:
            return list(map(self.home_of, self.tenants()))
        return list(map(self.place, folders))

    def place(self, path: str) -> str:
        return f"{self.home_of(_first_partition_value(path))}/{path}"

    def definitions(
        self, declared_schemas: dict[str, StructType]
    ) -> dict[str, StructType]:
        by_tenant = {
            _first_partition_value(path): schema
            for path, schema in declared_schemas.items()
            if path
        }
        existing_tenants = set(self.tenants())
        schema_updates = {}
        if declared_schemas and not self.starting_schema():
            schema_updates[self.home] = merge_schemas(
                min(declared_schemas.values(), key=len)
            )
        for tenant_id, current_schema in self.schemas(by_tenant).items():
            merged_schema = merge_schemas(current_schema, by_tenant[tenant_id])
            if merged_schema != current_schema or tenant_id not in existing_tenants:
                schema_updates[self.home_of(tenant_id)] = merged_schema
        return schema_updates

    @property
    def _folder(self) -> str:
        return f"{TABLE_FOLDER}={self.home.rpartition('/')[2]}"


def _first_partition_value(path: str) -> str:
    return partition_value(path.split("/")[0])
