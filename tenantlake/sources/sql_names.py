"""Register stored Parquet folders in the session catalog so they can be queried with SQL."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import quote_identifier
from tenantlake.schemas import WAREHOUSE_PREFIX


def warehouse_schema(tenant_id: str) -> str:
    """Return the SQL schema name of a tenant's warehouse.

    The name needs no quoting and is distinct even for tenant IDs that differ only in case.
    """
    if re.fullmatch("[a-z0-9]{1,50}", tenant_id):
        return WAREHOUSE_PREFIX + tenant_id
    slug = re.sub("[^a-z0-9]", "", tenant_id.lower())[:50]
    return f"{WAREHOUSE_PREFIX}{slug}_{hashlib.sha256(tenant_id.encode()).hexdigest()[:12]}"


def register_external_table(
    spark: SparkSession,
    namespace: str,
    name: str,
    path: str,
    schema: StructType | None = None,
) -> None:
    """Register ``<namespace>.<name>`` as an external table over the Parquet files now at ``path``.

    An existing external table of that name is replaced without touching its files. A managed
    table would lose its files if dropped, so a conflict with one raises ``ParameterError``.
    """
    table = f"{quote_identifier(namespace)}.{quote_identifier(name)}"
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)}")
    elif spark.catalog.getTable(table).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")
    else:
        raise ParameterError(
            f"{namespace}.{name} is taken by a managed table or a view"
        )
    spark.catalog.createTable(table, path, "parquet", schema)
