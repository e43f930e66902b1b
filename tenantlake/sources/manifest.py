"""The JSON manifest that tells release tooling which warehouses to deploy to, and in what order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from tenantlake.errors import MissingDataError, RegistryError
from tenantlake.functions.columns import warehouse_name
from tenantlake.schemas import BOOLEAN, STRING, columns
from tenantlake.sources.storage import Folder, escape_glob

MANIFEST = columns(
    tenants=ArrayType(columns(tenantId=STRING, sqlServer=STRING, enabled=BOOLEAN))
)


def write_manifest(tenant_info_df: DataFrame, path: str) -> None:
    """Write the active tenants, sorted by ID, as one document in the new directory ``path``."""
    active_df = tenant_info_df.filter("is_active")
    if active_df.isEmpty():
        raise RegistryError("the registry has no active tenant")
    entry = struct(
        col("tenant_id").alias("tenantId"),
        coalesce("connection_string", lit("")).alias("sqlServer"),
        lit(True).alias("enabled"),
    )
    active_df.agg(sort_array(collect_list(entry)).alias("tenants")).write.json(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the enabled entries and their positions. Only an explicit ``false`` disables one."""
    if not Folder(spark, path).exists():
        raise MissingDataError(f"no tenant manifest at {path}")
    entries_df = (
        spark.read.json(escape_glob(path), MANIFEST, multiLine=True, mode="FAILFAST")
        .select(posexplode("tenants").alias("place", "entry"))
        .select(
            col("entry.tenantId").alias("tenant_id"),
            (col("place") + 1).alias("entry_no"),
            col("entry.sqlServer").alias("sql_server"),
            coalesce("entry.enabled", lit(True)).alias("enabled"),
        )
        .filter("enabled")
    )
    if entries_df.isEmpty():
        raise RegistryError(f"the manifest at {path} has no enabled tenant")
    return entries_df.withColumn("database_name", warehouse_name())
