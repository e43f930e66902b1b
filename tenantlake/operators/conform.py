"""Conform rows to the schema and constraints of a warehouse table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, octet_length, when

from tenantlake.functions.columns import (
    any_of,
    quoted_col,
    first_matching_label,
    concat_matching_labels,
)
from tenantlake.schemas import STRING, TableDefinition


def build_constraint_checks(
    definition: TableDefinition, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Map each constraint's label to a condition that is true when ``values`` violate it.

    The labels are ``NULL:<column>``, ``TYPE:<column>`` and ``LENGTH:<column>``, in column order.
    """
    checks = {}
    for field in definition.schema:
        value = values[field.name]
        if field.name in definition.required:
            checks[f"NULL:{field.name}"] = value.isNull()
        converted = value.try_cast(field.dataType.simpleString())
        checks[f"TYPE:{field.name}"] = value.isNotNull() & converted.isNull()
        if field.name in definition.max_lengths:
            checks[f"LENGTH:{field.name}"] = (
                length(value) > definition.max_lengths[field.name]
            )
    return checks


def conform(
    df: DataFrame, definition: TableDefinition, truncate: bool = True
) -> DataFrame:
    """Cast ``df`` to the table's schema and add ``verdict`` and ``violations`` columns.

    A row is OK, TRUNCATED if truncating its text makes it valid, or else REJECTED and not truncated.
    The tenant id is never truncated, since that could assign the row to another tenant.
    """
    input_columns = set(df.columns)
    values = {
        name: quoted_col(name) if name in input_columns else lit(None)
        for name in definition.schema.names
    }
    checks = build_constraint_checks(definition, values)
    truncatable_columns = (
        set(definition.max_lengths) - {"tenant_id"} if truncate else set()
    )
    fixable_labels = {f"LENGTH:{name}" for name in truncatable_columns}
    is_rejected = any_of(
        violated for label, violated in checks.items() if label not in fixable_labels
    )
    verdict = first_matching_label(
        {"REJECTED": is_rejected, "TRUNCATED": any_of(checks.values())}, "OK"
    )

    output_columns = []
    for field in definition.schema:
        value = values[field.name].try_cast(field.dataType.simpleString())
        if field.name in truncatable_columns:
            truncated = value.substr(1, definition.max_lengths[field.name])
            value = when(col("verdict") == "TRUNCATED", truncated).otherwise(value)
        output_columns.append(value.alias(field.name))
    validated = df.withColumns(
        {"verdict": verdict, "violations": concat_matching_labels(checks, ";")}
    )
    return validated.select(*output_columns, "verdict", "violations")


def truncate_text_columns(df: DataFrame, max_length: int) -> DataFrame:
    """Truncate strings except the tenant id to ``max_length`` code points, and add a ``truncated`` flag."""
    text_columns = [
        field.name for field in df.drop("tenant_id").schema if field.dataType == STRING
    ]
    length_checks, truncated_columns = [], {}
    for name in text_columns:
        # Counting code points scans the string, so only do it when the byte length exceeds the limit.
        text = quoted_col(name)
        may_be_too_long = octet_length(text) > max_length
        length_checks.append(may_be_too_long & (length(text) > max_length))
        truncated_columns[name] = when(
            may_be_too_long, text.substr(1, max_length)
        ).otherwise(text)
    return df.withColumns(
        {**truncated_columns, "truncated": any_of(length_checks).eqNullSafe(True)}
    )
