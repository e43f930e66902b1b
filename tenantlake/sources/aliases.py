"""Stable local aliases for externally managed data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tenantlake.errors import MissingDataError
from tenantlake.functions.columns import quote_identifier
from tenantlake.sources.sql_names import register_external_table
from tenantlake.sources.storage import Folder, escape_glob


def register_aliases(
    spark: SparkSession, targets: Mapping[str, str | DataFrame]
) -> None:
    """Register an alias for each Parquet path or DataFrame without copying data.

    A path aliased as ``schema.table`` becomes an external table with that qualified name. Any
    other alias becomes a temporary view, with any dots treated as part of its name. If any path
    is missing, no alias is registered.
    """
    missing_targets = {
        alias: target
        for alias, target in targets.items()
        if isinstance(target, str) and not Folder(spark, target).exists()
    }
    if missing_targets:
        raise MissingDataError(f"aliases without a target: {missing_targets}")
    for alias, target in targets.items():
        if not isinstance(target, str):
            target.createOrReplaceTempView(quote_identifier(alias))
        elif alias.count(".") == 1:
            spark.catalog.dropTempView(alias)
            register_external_table(spark, *alias.split("."), target)
        else:
            spark.read.parquet(escape_glob(target)).createOrReplaceTempView(
                quote_identifier(alias)
            )


def read_alias(spark: SparkSession, alias: str) -> DataFrame:
    """Read the view or table registered as ``alias``."""
    is_view = spark.catalog.tableExists(quote_identifier(alias))
    return spark.table(
        quote_identifier(alias)
        if is_view
        else ".".join(map(quote_identifier, alias.split(".")))
    )
