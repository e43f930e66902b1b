"""Merge specs: the SQL expressions and column roles derived from a gold table's column mapping."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tenantlake.errors import MappingError
from tenantlake.functions.allow_list import (
    is_valid_identifier,
    is_unsafe_expression,
    may_hide_function_call,
)
from tenantlake.functions.columns import quoted_col, quote_identifier
from tenantlake.functions.text import Comparison, exact_value
from tenantlake.schemas import (
    FACT_DEFINITIONS,
    GOLD_DEFINITIONS,
    ORIGIN,
    PARTITION_KEY,
    VALIDITY,
    TableDefinition,
    columns,
)
from tenantlake.session import collect_control_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeSpec:
    """SCD merge configuration for one gold table. All column names refer to the target.

    ``sources`` gives each mapped column's SQL expression over the source row. A change in a
    ``type2_tracked`` column creates a new version. Otherwise a change in a ``type1_tracked``
    column overwrites all ``type1`` columns in place. ``stored`` is the table's current schema in
    the target warehouses, if the table exists.
    """

    table: str
    sources: Mapping[str, str]
    business_key: Sequence[str]
    type1: Sequence[str] = ()
    type1_tracked: Sequence[str] = ()
    type2_tracked: Sequence[str] = ()
    not_nullable: Sequence[str] = ()
    comparison: Comparison = field(default=exact_value, repr=False)
    stored: StructType = field(default_factory=StructType, repr=False)

    def __post_init__(self) -> None:
        if not self.business_key:
            raise MappingError(f"the mapping of {self.table} has no primary key")

    @property
    def key(self) -> list[str]:
        """The merge key: ``tenant_id`` plus the business key, so ids never match across tenants."""
        return list(dict.fromkeys(["tenant_id", *self.business_key]))

    @classmethod
    def read(
        cls,
        column_mapping_df: DataFrame,
        table: str,
        comparison: Comparison = exact_value,
    ) -> MergeSpec:
        """Build the spec for ``table``, rejecting mappings with unsafe SQL or an incomplete key."""
        all_rows = _mapping_rows(column_mapping_df, table)
        rows = [row for row in all_rows if row.target_column is not None]
        unsafe_ids = [row.column_map_id for row in rows if not row.safe]
        if unsafe_ids:
            raise MappingError(
                f"the mapping of {table} has unsafe text in {unsafe_ids}"
            )
        if unmapped_keys := _key_source_columns(all_rows) - _key_source_columns(rows):
            raise MappingError(
                f"the mapping of {table} has no target for the key columns {unmapped_keys}"
            )

        def get_flagged_columns(*flags: str) -> list[str]:
            return sorted(
                {row.target_column for row in rows if all(row[flag] for flag in flags)}
            )

        return cls(
            table,
            _source_expressions(rows),
            business_key=get_flagged_columns("is_primary_key"),
            type1=get_flagged_columns("is_scd_type1"),
            type1_tracked=get_flagged_columns("is_scd_type1", "track_changes"),
            type2_tracked=get_flagged_columns("is_scd_type2", "track_changes"),
            not_nullable=get_flagged_columns("not_nullable"),
            comparison=comparison,
        )

    def fitted(self, stored_schema: StructType, union_schema: StructType) -> MergeSpec:
        """Adapt this spec to warehouses where the table has ``stored_schema``.

        ``union_schema`` holds the columns that exist in any warehouse. Mapped columns whose
        rollout hasn't reached these warehouses are excluded.
        """
        pending_columns = set(union_schema.names) - set(stored_schema.names)
        roles = ("type1", "type1_tracked", "type2_tracked", "not_nullable")
        return replace(
            self,
            stored=stored_schema,
            sources={
                name: sql
                for name, sql in self.sources.items()
                if name not in pending_columns
            },
            **{
                role: [n for n in getattr(self, role) if n not in pending_columns]
                for role in roles
            },
        )

    def source_columns(self) -> list[str]:
        """Return the source columns mapped without transformation, lowercased, in mapping order."""
        return [
            sql[1:-1].lower()
            for sql in self.sources.values()
            if sql == quote_identifier(sql[1:-1])
        ]

    def definition(self, source_df: DataFrame) -> TableDefinition:
        """Return the table's built-in definition, or infer one from the mapping and ``source_df``.

        An existing table keeps its column types and gains columns only through a schema rollout.
        """
        names = [
            name
            for name in self.sources
            if name not in (*PARTITION_KEY, *VALIDITY.names)
        ]
        try:
            mapped_df = source_df.select(
                *(F.expr(self.sources[name]).alias(name) for name in names)
            )
            inferred_schema = columns(mapped_df.schema, ORIGIN)
        except AnalysisException as error:
            raise MappingError(
                f"the mapping of {self.table} doesn't fit its source"
            ) from error
        definition = TableDefinition(
            inferred_schema, frozenset([*self.key, *self.not_nullable])
        )
        definition = GOLD_DEFINITIONS.get(self.table, definition)
        if self.stored:
            populated_columns = {*definition.schema.names, *names}
            schema = StructType(
                [column for column in self.stored if column.name in populated_columns]
            )
            definition = replace(definition, schema=schema)
        unknown_columns = {*self.key, *self.type1, *self.type2_tracked} - set(
            definition.schema.names
        )
        if unknown_columns:
            raise MappingError(f"{self.table} has no columns {sorted(unknown_columns)}")
        if unmapped_keys := [
            name for name in self.key if self.expression(source_df, name) == "NULL"
        ]:
            raise MappingError(
                f"the mapping of {self.table} has no source for the key {unmapped_keys}"
            )
        return definition

    def expression(self, source_df: DataFrame, name: str) -> str:
        """Return a column's mapped SQL, falling back to the same-named source column, then null.

        A mapping can't override a row's tenant or ingestion date.
        """
        if name in self.sources and name not in PARTITION_KEY:
            return self.sources[name]
        return quote_identifier(name) if name in source_df.columns else "NULL"

    def values(self, source_df: DataFrame, schema: StructType) -> dict[str, Column]:
        """Return an expression over ``source_df`` for each column of ``schema``."""
        return {name: F.expr(self.expression(source_df, name)) for name in schema.names}

    def project(self, source_df: DataFrame, schema: StructType) -> DataFrame:
        """Project ``source_df`` to the column names, order and types of ``schema``."""
        return source_df.select(
            *_cast_to_schema(self.values(source_df, schema), schema)
        )


@dataclass(frozen=True)
class FactSpec:
    """Upsert configuration for a fact table with one row per ``key`` and non-key ``columns``.

    Each batch is deduplicated to the latest row per key by ``order_by``. If that row's ``version``
    is greater than the stored one, it overwrites the ``updated`` columns. ``sources`` gives the
    SQL for columns that must be derived from the batch.
    """

    table: str
    key: list[str]
    columns: Sequence[str]
    updated: Sequence[str]
    order_by: Sequence[str]
    sources: Mapping[str, str] = field(default_factory=dict)

    @property
    def version(self) -> str:
        """The stored column used to distinguish newer rows from stale ones."""
        return self.order_by[0]

    @classmethod
    def read(
        cls, column_mapping_df: DataFrame, table: str, order_by: Sequence[str]
    ) -> FactSpec:
        """Build the spec for ``table``, using its SCD Type 1 columns as the update columns.

        The key and columns come from its built-in definition, if any, otherwise from the mapping.
        """
        if definition := FACT_DEFINITIONS.get(table):
            rows = _mapping_rows(column_mapping_df, table)
            update_columns = sorted(
                {row.target_column for row in rows if row.is_scd_type1} - {None}
            )
            key = [
                name for name in definition.schema.names if name in definition.required
            ]
            value_columns = [
                name for name in definition.schema.names if name not in key
            ]
            return cls(table, key, value_columns, update_columns, order_by)
        spec = MergeSpec.read(column_mapping_df, table)
        sources = {
            name: sql for name, sql in spec.sources.items() if name not in PARTITION_KEY
        }
        value_columns = [
            n for n in dict.fromkeys([*sources, order_by[0]]) if n not in spec.key
        ]
        return cls(
            table,
            spec.key,
            value_columns,
            [*spec.type1, order_by[0]],
            order_by,
            sources,
        )

    def mapped(self, batch_df: DataFrame) -> DataFrame:
        """Add the derived columns defined in ``sources`` to ``batch_df``."""
        try:
            mapped_df = batch_df.withColumns(
                {name: F.expr(sql) for name, sql in self.sources.items()}
            )
        except AnalysisException as error:
            raise MappingError(
                f"the mapping of {self.table} doesn't fit its source"
            ) from error
        if missing_columns := {*self.key, *self.columns} - set(mapped_df.columns):
            raise MappingError(
                f"the source of {self.table} has no columns {sorted(missing_columns)}"
            )
        return mapped_df


def build_dimension(
    source_df: DataFrame, column_mapping_df: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Map ``source_df`` to ``schema``, with ``tenant_id`` first and ``ingestion_date`` last.

    A column is null if its mapping is missing, unsafe or can't be resolved against the source.
    """
    sources = _source_expressions(_mapping_rows(column_mapping_df, table))
    expressions = {}
    for column in schema:
        try:
            expr = F.expr(sources.get(column.name, "NULL"))
            source_df.filter(expr.try_cast(column.dataType).isNull()).schema
        except AnalysisException as error:
            logger.warning("%s.%s is left null: %s", table, column.name, error)
            expr = lit(None)
        expressions[column.name] = expr
    return source_df.select(
        quoted_col("tenant_id"),
        *_cast_to_schema(expressions, schema),
        quoted_col("ingestion_date"),
    )


def _mapping_rows(column_mapping_df: DataFrame, table: str) -> list[Row]:
    """Collect the table's active mappings, sorted by ``column_map_id``, with a ``safe`` flag."""
    transformation = col("transformation_logic")
    source_column = col("source_column")
    is_safe = (
        is_valid_identifier(col("target_column"))
        & (source_column.isNull() | is_valid_identifier(source_column))
        & ~is_unsafe_expression(transformation)
        & ~may_hide_function_call(transformation)
    )
    active_df = column_mapping_df.filter(
        col("is_active") & (col("target_table") == table)
    )
    flagged_df = active_df.withColumns(
        {"safe": is_safe, "not_nullable": ~col("is_nullable")}
    )
    return sorted(
        collect_control_rows(flagged_df),
        key=lambda row: (row.column_map_id is None, row.column_map_id, str(row)),
    )


def _key_source_columns(rows: Sequence[Row]) -> set[str | None]:
    return {row.source_column for row in rows if row.is_primary_key}


def _source_expressions(rows: Sequence[Row]) -> dict[str, str]:
    """Map each target column to its first row's SQL, omitting it if that row is unsafe or empty."""
    sql_by_column = {}
    for row in rows:
        transformation = (row.transformation_logic or "").strip()
        sql = transformation or (
            row.source_column and quote_identifier(row.source_column)
        )
        sql_by_column.setdefault(row.target_column, row.safe and sql)
    return {name: sql for name, sql in sql_by_column.items() if sql}


def _cast_to_schema(
    expressions: Mapping[str, Column], schema: StructType
) -> list[Column]:
    return [
        expressions[column.name]
        .try_cast(column.dataType.simpleString())
        .alias(column.name)
        for column in schema
    ]
