"""Slowly changing dimensions (SCD) with both Type 1 and Type 2 columns.

A merge first aggregates each key's active rows to detect changes per key. The resulting *changes*
exclude unchanged keys and are then applied to the rows. This way a key's active rows, however
many, are never collected in a single task, and expired history is neither read nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    first,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tenantlake.functions.columns import (
    any_of,
    quoted_col,
    is_true,
    concat_matching_labels,
    quote_identifier,
)
from tenantlake.functions.text import (
    Comparison,
    case_insensitive_text,
    differs,
    exact_value,
)
from tenantlake.operators.conform import build_constraint_checks
from tenantlake.operators.keyed import (
    latest_per_key,
    join_per_key,
    order_keys_tenant_last,
    union_all,
)
from tenantlake.operators.merge_spec import MergeSpec
from tenantlake.schemas import OPEN_END_DATE, STORED_IN

REJECT_REASON = "reject_reason"

# Changes column listing the files of a key's active rows, if the dimension has ``STORED_IN``.
FILES = "_files"


def validate_latest(
    source: DataFrame,
    spec: MergeSpec,
    order_by: Sequence[str] = ("ingestion_date",),
    per_day: bool = False,
) -> DataFrame:
    """Return each key's latest source row, with a ``reject_reason`` if it fails gold constraints.

    There is no fallback to an older row when the latest is invalid. With ``per_day``, return one
    row per key and ingestion date. Rows with a null key column aren't versions of the same record,
    so each distinct one is kept, unless the table definition sets ``null_is_a_key``.
    """
    definition = spec.definition(source)
    checks = build_constraint_checks(definition, spec.values(source, definition.schema))
    source_names = {quote_identifier(name): name for name in source.columns}
    key = [*spec.key, "ingestion_date"] if per_day else spec.key
    key_exprs = dict.fromkeys(spec.expression(source, name) for name in key)
    key_cols = {
        source_names.get(expr, f"_computed_{i}"): expr
        for i, expr in enumerate(key_exprs)
    }
    computed = {
        name: F.expr(expr)
        for name, expr in key_cols.items()
        if expr not in source_names
    }
    if not definition.null_is_a_key:
        has_null_key = any_of(F.expr(expr).isNull() for expr in key_exprs)
        computed["_keyless"] = when(
            has_null_key, struct(*map(quoted_col, source.columns))
        )
    latest = latest_per_key(
        source.withColumns(computed), list(key_cols | computed), order_by
    )
    return latest.drop(*computed).withColumn(
        REJECT_REASON, concat_matching_labels(checks, ";")
    )


def select_valid_rows(checked_df: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the rows that passed validation, projected to the gold schema."""
    valid_df = checked_df.filter(col(REJECT_REASON).isNull())
    return spec.project(valid_df, spec.definition(valid_df).schema)


def compare_with_active(
    dimension: DataFrame,
    staged: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    comparison: Comparison = exact_value,
    how: str = "left",
) -> DataFrame:
    """Add each key's ``active_rows`` count and ``changed_columns`` to ``staged``.

    ``changed_columns`` lists the ``compare_cols`` in which any active row differs, sorted. Both
    columns are null rather than zero or empty.
    """
    active_summary, changed = _aggregate_active_rows(
        dimension, key, compare_cols, comparison
    )
    return staged.join(active_summary, list(key), how).select(
        *staged.columns,
        "active_rows",
        concat_matching_labels(changed, ",").alias("changed_columns"),
    )


def change_set(dimension: DataFrame, staged: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the ``New`` or ``Changed`` rows a merge would insert, with their changed columns."""
    change_type = when(col("active_rows").isNull(), "New").otherwise("Changed")
    inserts = _flag_changes(dimension, staged, spec).filter("_opens")
    return inserts.select(
        *staged.columns, change_type.alias("change_type"), "changed_columns"
    )


def type1_updates(
    dimension: DataFrame, staged: DataFrame, spec: MergeSpec, report_cols: Sequence[str]
) -> DataFrame:
    """Return the active rows a merge would overwrite, with old and new ``report_cols`` values."""
    candidates = _flag_changes(dimension, staged, spec).filter(~col("_opens"))
    incoming = candidates.select(*spec.key, _type1_values(spec).alias("_type1"))
    matched = join_per_key(dimension.filter("is_active"), incoming, spec.key, "inner")
    diff_cols = []
    for name in report_cols:
        new_value = col("_type1")[name] if name in spec.type1 else col(name)
        diff_cols += [col(name).alias(f"old_{name}"), new_value.alias(f"new_{name}")]
    return matched.filter(_type1_differs(spec)).select(
        *spec.key, "valid_from", *diff_cols
    )


def merge_active(
    dimension: DataFrame, staged: DataFrame, spec: MergeSpec, run_date: date
) -> DataFrame:
    """Merge ``staged``, which has one row per key, into the dimension's active rows.

    The result contains the unchanged, overwritten and newly expired rows, plus the new versions.
    Keys absent from ``staged`` stay active. The merge is idempotent.
    """
    return apply_changes(
        dimension, merge_changes(dimension, staged, spec, run_date), spec
    )


def replay_active(dimension: DataFrame, daily: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the result of running :func:`merge_active` per ingestion date, in a single pass."""
    return apply_changes(dimension, replay_changes(dimension, daily, spec), spec)


def apply_changes(
    dimension: DataFrame, changes: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Apply ``changes`` to the active rows: overwrite, then expire, and append new versions.

    ``dimension`` may be any subset of the table that includes all active rows of the changed keys.
    """
    updates = changes.filter("_revision IS NOT NULL").select(*spec.key, "_revision.*")
    incoming = col("_type1")
    expires_on = col("_expires_on")
    overwrite = incoming.isNotNull() & (col("_overwritten") | _type1_differs(spec))
    assignments = {
        **{
            name: when(overwrite, incoming[name]).otherwise(col(name))
            for name in spec.type1
        },
        "valid_to": coalesce(expires_on, "valid_to"),
        "is_active": expires_on.isNull(),
    }
    updated = join_per_key(
        dimension.filter("is_active"), updates, spec.key
    ).withColumns(assignments)
    inserts = changes.filter("_insert IS NOT NULL").select("_insert.*")
    return union_all([updated.select(*dimension.columns), inserts])


def merge_changes(
    dimension: DataFrame, staged: DataFrame, spec: MergeSpec, run_date: date
) -> DataFrame:
    """Return one change row per staged key that is new or has a Type 1 or Type 2 change."""
    is_new_version = col("_opens")
    update = _active_row_update(
        when(is_new_version, lit(run_date)), _type1_values(spec), lit(False)
    )
    new_row = struct(*staged.columns, *_validity_columns(lit(run_date), lit(None)))
    return (
        _flag_changes(dimension, staged, spec)
        .filter(is_new_version | col("_stale"))
        .select(
            *spec.key,
            when(col("active_rows") > 0, update).alias("_revision"),
            when(is_new_version, new_row).alias("_insert"),
            FILES,
        )
    )


def replay_changes(
    dimension: DataFrame, daily: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the net changes from merging each ingestion date in order, one row per version.

    ``daily`` has one row per key and date. After a merge, the active rows match that date's row
    in all tracked columns, so each row only needs to be compared with the key's previous row.
    Each window partition holds one row per date.
    """
    window = Window.partitionBy(*spec.key).orderBy("ingestion_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_first = col("_first")
    is_new_version = col("_opens")

    def has_changed(names: Sequence[str]) -> Column:
        return any_of(
            differs(col(c), lag(c).over(window), spec.comparison) for c in names
        )

    def forward_fill(condition: Column, value: Column) -> Column:
        return last(when(condition, value), ignorenulls=True).over(running_window)

    daily_state = (
        _flag_changes(dimension, daily, spec)
        .withColumn("_first", row_number().over(window) == 1)
        .withColumns(
            {
                "_opens": when(is_first, is_new_version).otherwise(
                    has_changed(spec.type2_tracked)
                ),
                "_overwrites": ~is_first & has_changed(spec.type1_tracked),
            }
        )
        .withColumns(
            {
                "_version": forward_fill(is_new_version, struct(*daily.columns)),
                "_type1": forward_fill(
                    is_first | is_new_version | col("_overwrites"), _type1_values(spec)
                ),
                "_overwritten": bool_or("_overwrites").over(running_window),
                "_stale": first("_stale").over(running_window),
                "_next_day": lead("ingestion_date").over(window),
                "_last_of_version": lead(is_new_version, 1, True).over(window),
            }
        )
    )
    # Dates before a key's first new version update the dimension's existing rows.
    version = col("_version")
    is_version_end = col("_last_of_version")
    expires_on = when(is_new_version, col("ingestion_date")).otherwise(col("_next_day"))
    is_update = (
        ((is_first & is_new_version) | (is_version_end & version.isNull()))
        & (expires_on.isNotNull() | col("_overwritten") | col("_stale"))
        & col("active_rows").isNotNull()
    )
    is_insert = is_version_end & version.isNotNull()
    update = _active_row_update(expires_on, col("_type1"), col("_overwritten"))
    new_row = struct(
        *(
            (col("_type1") if c in spec.type1 else version)[c].alias(c)
            for c in daily.columns
        ),
        *_validity_columns(version["ingestion_date"], col("_next_day")),
    )
    return daily_state.filter(is_update | is_insert).select(
        *spec.key,
        when(is_update, update).alias("_revision"),
        when(is_insert, new_row).alias("_insert"),
        FILES,
    )


def with_history(dimension: DataFrame, merged_active: DataFrame) -> DataFrame:
    """Return the full dimension after a merge, for callers not partitioning by ``is_active``."""
    return union_all([dimension.filter(~is_true("is_active")), merged_active])


def text_differences(
    dimension: DataFrame,
    latest: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the string values in ``latest`` that differ from an active row's.

    ``differs_as_text`` indicates whether they also differ under case-insensitive comparison.
    """
    existing = dimension.filter("is_active").select(
        *key, struct(*compare_cols).alias("_old")
    )
    incoming = latest.select(*key, struct(*compare_cols).alias("_new"))
    pairs = [
        struct(
            lit(name).alias("column_name"),
            col("_old")[name].alias("old_value"),
            col("_new")[name].alias("new_value"),
        )
        for name in compare_cols
    ]
    old, new = col("old_value"), col("new_value")
    return (
        join_per_key(existing, incoming, key, "inner")
        .select(*key, inline(array(*pairs)))
        .filter(differs(old, new))
        .distinct()
        .withColumn("differs_as_text", differs(old, new, case_insensitive_text))
    )


def reconcile(
    dimension: DataFrame,
    latest: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the keys per tenant that match ``latest``, differ, or exist on only one side."""
    source = latest.withColumn("_delivered", lit(True))
    compared = compare_with_active(dimension, source, key, compare_cols, how="full")
    in_silver = is_true("_delivered")
    in_gold = col("active_rows").isNotNull()
    is_changed = col("changed_columns").isNotNull()
    return compared.groupBy("tenant_id").agg(
        count_if(in_silver & in_gold & ~is_changed).alias("in_sync"),
        count_if(in_silver & is_changed).alias("differing"),
        count_if(~in_gold).alias("only_silver"),
        count_if(~in_silver).alias("only_gold"),
        count_if(col("active_rows") > 1).alias("multi_active"),
    )


def _aggregate_active_rows(
    dimension: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    comparison: Comparison,
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a per-key summary of the active rows and a change predicate per column.

    The predicates are evaluated on rows that have been joined to the summary.
    """
    files = collect_set(STORED_IN) if STORED_IN in dimension.columns else array()
    aggregates = [count("*").alias("active_rows"), files.alias(FILES)]
    changed = {}
    for name in sorted(set(compare_cols)):
        value = comparison(col(name))
        has_conflict = (F.min(value) != F.max(value)) | count(value).between(
            1, count("*") - 1
        )
        aggregates += [
            F.max(value).alias(f"_held_{name}"),
            has_conflict.alias(f"_mixed_{name}"),
        ]
        is_different = is_true(f"_mixed_{name}") | ~value.eqNullSafe(
            col(f"_held_{name}")
        )
        changed[name] = col("active_rows").isNotNull() & is_different
    return (
        dimension.filter("is_active")
        .groupBy(*order_keys_tenant_last(key))
        .agg(*aggregates),
        changed,
    )


def _flag_changes(
    dimension: DataFrame, staged: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Flag staged rows that need a new version (``_opens``) or a Type 1 update (``_stale``)."""
    tracked = [*spec.type2_tracked, *spec.type1_tracked]
    active_summary, changed = _aggregate_active_rows(
        dimension, spec.key, tracked, spec.comparison
    )
    type2_changed = {name: changed[name] for name in sorted(spec.type2_tracked)}
    return staged.join(active_summary, order_keys_tenant_last(spec.key), "left").select(
        *staged.columns,
        "active_rows",
        FILES,
        concat_matching_labels(type2_changed, ",").alias("changed_columns"),
        (col("active_rows").isNull() | any_of(type2_changed.values())).alias("_opens"),
        any_of(changed[name] for name in spec.type1_tracked).alias("_stale"),
    )


def _type1_values(spec: MergeSpec) -> Column:
    return struct(*spec.type1)


def _type1_differs(spec: MergeSpec) -> Column:
    incoming = col("_type1")
    return any_of(
        differs(col(c), incoming[c], spec.comparison) for c in spec.type1_tracked
    )


def _active_row_update(
    expires_on: Column, type1: Column, overwritten: Column
) -> Column:
    """Build the update struct for a key's active rows.

    Type 1 values are not overwritten when the incoming row starts a new version.
    """
    values = when(~col("_opens"), type1).alias("_type1")
    return struct(
        expires_on.alias("_expires_on"), values, overwritten.alias("_overwritten")
    )


def _validity_columns(start: Column, end: Column) -> list[Column]:
    return [
        start.alias("valid_from"),
        coalesce(end, lit(OPEN_END_DATE)).alias("valid_to"),
        end.isNull().alias("is_active"),
    ]
