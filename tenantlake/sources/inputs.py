"""Read the platform's tables by name from a lake or a lake export.

An *export* is a directory that stores each table as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantlake.schemas import LOG_TABLE, SILVER_TABLES, TABLES
from tenantlake.sources.lake import ControlTables, Lake
from tenantlake.sources.storage import Folder, escape_glob
from tenantlake.sources.table import Table


class Inputs:
    """Read-only access to the tables under ``path``, e.g. ``inputs["silver_orders"]``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self._lake = (
            Lake(spark, self.folder.path) if self.folder.exists("control") else None
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self._lake is None:
            path = escape_glob(self.folder / f"{name}.parquet")
            return self.spark.read.schema(TABLES[name]).parquet(path)
        if name == "bronze_lines":
            return self._lake.landing.lines()
        df = resolve_lake_table(self._lake, name).read()
        return df if name in self._silver_names() else df.select(TABLES[name].names)

    def __contains__(self, name: str) -> bool:
        if self._lake is None:
            return name in TABLES and self.folder.exists(f"{name}.parquet")
        return name in TABLES or name in self._silver_names()

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def control_tables(self) -> ControlTables:
        """Read the control tables."""
        return ControlTables.read(self.__getitem__)

    def lines_of(self, *source_tables: str | None) -> DataFrame:
        """Return the raw CSV lines for the given source tables."""
        return self["bronze_lines"].filter(
            col("source_table").isin(list(source_tables))
        )

    def silver(self) -> dict[str, DataFrame]:
        """Return the silver tables by name, including any tables and columns added in a lake."""
        return self.tables(*self._silver_names())

    def target(self, name: str) -> str | DataFrame:
        """Return a table's alias target: a path for an export, or a DataFrame for a lake."""
        return self.folder / f"{name}.parquet" if self._lake is None else self[name]

    def _silver_names(self) -> list[str]:
        return sorted(
            {*SILVER_TABLES, *(self._lake.table_names("silver") if self._lake else ())}
        )


def resolve_lake_table(lake: Lake, name: str) -> Table:
    """Resolve ``name`` to a table in ``lake``, inferring the layer from its prefix.

    Only the silver layer has tables that aren't declared in ``TABLES``.
    """
    if name not in TABLES:
        return lake.silver(name)
    if name == LOG_TABLE:
        return lake.operations(name)
    layers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.dimension}
    return layers.get(name.split("_")[0], lake.control)(name)
