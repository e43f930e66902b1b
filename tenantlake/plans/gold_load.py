"""Atomic merges into the gold tables of tenant warehouses.

A merge first identifies the changed keys, then rewrites only the files that contain them, so a
no-op merge writes nothing. Each warehouse is merged using its own schema.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, sha2, struct, to_json, when
from pyspark.sql.types import StructType

from tenantlake.functions.columns import any_of, quoted_col
from tenantlake.operators import history, scd
from tenantlake.operators.keyed import (
    is_newer,
    latest_per_key,
    split_by_bloom_filter,
    order_keys_tenant_last,
    upsert,
)
from tenantlake.operators.merge_spec import FactSpec, MergeSpec
from tenantlake.plans.run import Run
from tenantlake.plans.tenants import tenant_ids
from tenantlake.schemas import (
    METADATA_COLUMNS,
    STORED_IN,
    VALIDITY,
    columns,
    merge_schemas,
)
from tenantlake.session import cached, collect_control_rows, run_in_parallel
from tenantlake.sources.lake import Lake
from tenantlake.sources.table import ALL_PARTITIONS, Transaction, IdempotencyKey, Table
from tenantlake.sources.warehouse import WarehouseTable

FindChanges = Callable[[DataFrame, DataFrame, MergeSpec], DataFrame]

_DIGEST_COLUMN = "row_digest"
_MICROSECOND_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_merge(
    run: Run,
    change: Transaction,
    source_df: DataFrame,
    spec: MergeSpec,
    order_by: Sequence[str] = ("ingestion_date",),
) -> None:
    """Stage a merge of the latest source row per key in the dimension transaction ``change``.

    Invalid rows are quarantined immediately, skipping any that are already in quarantine.
    """
    validate = partial(scd.validate_latest, order_by=order_by)
    find_changes = partial(scd.merge_changes, run_date=run.run_date)
    _merge(run.lake, change, source_df, spec, validate, find_changes)


def merge_latest(run: Run, source_df: DataFrame, spec: MergeSpec) -> None:
    """Merge the latest source row per key, committing expiries, inserts and updates atomically."""
    transaction = Transaction(run.lake.dimension(spec.table))
    write_merge(run, transaction, source_df, spec)
    transaction.publish()


def merge_strictly(run: Run, source_df: DataFrame, spec: MergeSpec) -> list[str]:
    """Merge only tenants whose latest rows are all valid, and return the rejected tenants.

    Rejected tenants' dimensions are unchanged; ``merge_rollbacks`` records their violations.
    """
    rolled_back = []
    for group_df, group_spec in _adapt_spec_to_schemas(
        run.lake.dimension(spec.table), source_df, spec
    ):
        invalid_df = scd.validate_latest(group_df, group_spec).filter(
            col(scd.REJECT_REASON).isNotNull()
        )
        violations_df = invalid_df.groupBy("tenant_id", scd.REJECT_REASON).agg(
            count("*").alias("unfit_rows")
        )
        report_df = run.record(
            "merge_rollbacks", violations_df.withColumn("gold_table", lit(spec.table))
        )
        rolled_back += tenant_ids(report_df)
    merge_latest(run, source_df.filter(~col("tenant_id").isin(rolled_back)), spec)
    return sorted(rolled_back)


def replay_days(
    lake: Lake,
    source_df: DataFrame,
    spec: MergeSpec,
    idempotency_key: IdempotencyKey,
    order_by: Sequence[str] = (),
) -> None:
    """Backfill ``source_df`` in a single pass, merging each row as of its ingestion date.

    For each key and date, the greatest row by ``order_by`` is used, with all columns as tiebreakers.
    ``idempotency_key`` prevents replaying the same days twice, which would create spurious versions.
    """
    dimension = lake.dimension(spec.table)
    if not dimension.includes(idempotency_key):
        transaction = Transaction(dimension, idempotency_key)
        validate = partial(scd.validate_latest, order_by=order_by, per_day=True)
        _merge(lake, transaction, source_df, spec, validate, scd.replay_changes)
        transaction.publish()


def repair_history(
    lake: Lake,
    table_name: str,
    key_columns: Sequence[str],
    tracked_columns: Sequence[str],
) -> None:
    """Rewrite a dimension's version history without gaps, and quarantine the removed rows."""
    dimension = lake.dimension(table_name)
    transaction = Transaction(dimension)
    original_df = dimension.read()
    with cached(
        history.deduplicate_versions(original_df, key_columns, tracked_columns)
    ) as versions_df:
        removed_df = history.get_removed_rows(original_df, versions_df)
        lake.quarantine(f"{table_name}_repair").append(
            removed_df, IdempotencyKey(str(dimension.state()[0]))
        )
        for group_df, schema, _ in _split_by_schema(
            dimension, history.close_gaps(versions_df, key_columns)
        ):
            transaction.write(group_df.select(*map(quoted_col, schema.names)))
    transaction.drop(ALL_PARTITIONS)
    transaction.publish()


def write_upsert(
    run: Run, change: Transaction, batch_df: DataFrame, spec: FactSpec
) -> None:
    """Stage an upsert of a persisted batch (e.g. a staging table) in fact transaction ``change``.

    Rows that are no newer than the existing ones are ignored. Rows with a null key column are
    quarantined immediately, skipping any that are already in quarantine.
    """
    fact_table = change.table
    run_date = lit(run.run_date)
    for group_df, schema, _ in _split_by_schema(fact_table, spec.mapped(batch_df)):
        has_null_key = any_of(col(name).isNull() for name in spec.key)
        target_columns = [
            *spec.key,
            *(name for name in spec.columns if not schema or name in schema.names),
        ]
        latest_df = latest_per_key(
            group_df.filter(~has_null_key), spec.key, spec.order_by, target_columns
        )
        incoming_df = latest_df.withColumns(
            {"date_created": run_date, "last_update": run_date}
        )
        invalid_df = group_df.filter(has_null_key).distinct()
        tenants, tenants_with_errors = _collect_tenants_and_failures(
            group_df, when(has_null_key, True)
        )
        writes = [
            partial(
                _rewrite_facts,
                change,
                incoming_df,
                spec,
                schema or incoming_df.schema,
                tenants,
            ),
            partial(
                quarantine_rows,
                run.lake.quarantine(spec.table),
                invalid_df,
                tenants_with_errors,
            ),
        ]
        run_in_parallel(run.spark, writes)


def upsert_facts(run: Run, batch_df: DataFrame, spec: FactSpec) -> None:
    """Upsert a batch into a fact table using :func:`write_upsert`, and commit it."""
    transaction = Transaction(run.lake.facts(spec.table))
    write_upsert(run, transaction, batch_df, spec)
    transaction.publish()


def quarantine_rows(quarantine: Table, rows: DataFrame, tenants: Sequence[str]) -> None:
    """Append the distinct ``rows`` of ``tenants`` that are not already in quarantine.

    Rows are deduplicated by a hash of their values, ignoring load time and source table.
    """
    if not tenants and quarantine.exists():
        return
    values = struct(*map(quoted_col, sorted(set(rows.columns) - set(METADATA_COLUMNS))))
    new_df = rows.withColumn(
        _DIGEST_COLUMN, sha2(to_json(values, _MICROSECOND_JSON_OPTIONS), 256)
    )
    if quarantine.exists():
        new_df = new_df.join(
            quarantine.read(tenants).select(_DIGEST_COLUMN), _DIGEST_COLUMN, "left_anti"
        )
    quarantine.append(new_df.dropDuplicates([_DIGEST_COLUMN]))


def _collect_tenants_and_failures(
    df: DataFrame, error_column: str | Column
) -> tuple[list[str], list[str]]:
    """Return all tenants in ``df`` and the subset with a non-null ``error_column``."""
    error_counts = dict(
        collect_control_rows(df.groupBy("tenant_id").agg(count(error_column)))
    )
    return sorted(error_counts), sorted(filter(error_counts.get, error_counts))


def _split_by_schema(
    table: WarehouseTable, source_df: DataFrame
) -> Iterator[tuple[DataFrame, StructType, StructType]]:
    """Split ``source_df`` by each tenant's target schema; usually all tenants share one.

    Yields each group's rows, its schema, and the merged schema of all warehouses.
    """
    initial_schema = table.starting_schema()
    tenants_by_schema = defaultdict(list)
    for tenant_id, schema in table.schemas().items():
        if schema != initial_schema:
            tenants_by_schema[schema].append(tenant_id)
    merged_schema = merge_schemas(initial_schema, *tenants_by_schema)
    tenant_id = col("tenant_id")
    altered_tenants = [
        tenant for tenants in tenants_by_schema.values() for tenant in tenants
    ]
    yield source_df.filter(
        ~tenant_id.isin(altered_tenants)
    ), initial_schema, merged_schema
    for schema, tenants in tenants_by_schema.items():
        yield source_df.filter(tenant_id.isin(tenants)), schema, merged_schema


def _adapt_spec_to_schemas(
    table: WarehouseTable, source_df: DataFrame, spec: MergeSpec
) -> list[tuple[DataFrame, MergeSpec]]:
    return [
        (group_df, spec.fitted(*schemas))
        for group_df, *schemas in _split_by_schema(table, source_df)
    ]


def _merge(
    lake: Lake,
    change: Transaction,
    source_df: DataFrame,
    spec: MergeSpec,
    validate: Callable[[DataFrame, MergeSpec], DataFrame],
    find_changes: FindChanges,
) -> None:
    """Quarantine invalid rows and merge the rest. An invalid mapping fails before any write."""
    groups = [
        (validate(df, group_spec), group_spec)
        for df, group_spec in _adapt_spec_to_schemas(change.table, source_df, spec)
    ]
    for validated_df, group_spec in groups:
        with cached(validated_df):
            tenants, tenants_with_errors = _collect_tenants_and_failures(
                validated_df, scd.REJECT_REASON
            )
            staged_df = scd.select_valid_rows(validated_df, group_spec)
            invalid_df = validated_df.filter(col(scd.REJECT_REASON).isNotNull())
            writes = [
                partial(
                    _rewrite_versions,
                    change,
                    staged_df,
                    group_spec,
                    find_changes,
                    tenants,
                ),
                partial(
                    quarantine_rows,
                    lake.quarantine(spec.table),
                    invalid_df,
                    tenants_with_errors,
                ),
            ]
            run_in_parallel(lake.spark, writes)


def _rewrite_versions(
    change: Transaction,
    staged_df: DataFrame,
    spec: MergeSpec,
    find_changes: FindChanges,
    tenants: Sequence[str],
) -> None:
    schema = spec.stored or columns(staged_df.schema, VALIDITY)
    active_df = change.table.read(
        [(tenant_id, True) for tenant_id in tenants], schema, located=True
    )
    with cached(find_changes(active_df, staged_df, spec)) as changes_df:
        rewrite_df = change.take_files(
            changes_df.select(explode(scd.FILES).alias(STORED_IN)), schema
        )
        change.write(scd.apply_changes(rewrite_df, changes_df, spec))


def _rewrite_facts(
    change: Transaction,
    incoming_df: DataFrame,
    spec: FactSpec,
    schema: StructType,
    tenants: Sequence[str],
) -> None:
    existing_df = change.table.read(tenants, schema, located=True)
    if existing_df.isLocal():
        change.write(incoming_df)
        return
    join_keys = order_keys_tenant_last(spec.key)
    update_columns = [*spec.updated, "last_update"]
    is_new = col(STORED_IN).isNull()
    with cached(incoming_df):
        # Materialize the cache first, since both sides of the join below read the batch.
        incoming_df.count()
        # A batch matches few existing rows. Bloom filters keep the rest out of every shuffle.
        candidates_df, _ = split_by_bloom_filter(existing_df, incoming_df, join_keys)
        versions_df = candidates_df.select(
            *join_keys, col(spec.version).alias("_held"), STORED_IN
        )
        should_upsert = is_new | is_newer(col(spec.version), col("_held"))
        with cached(
            incoming_df.join(versions_df, join_keys, "left")
            .filter(should_upsert)
            .drop("_held")
        ) as changes_df:
            rewrite_df = change.take_files(changes_df, schema)
            affected_df, unchanged_df = split_by_bloom_filter(
                rewrite_df, changes_df.filter(~is_new), join_keys
            )
            change.write(
                upsert(
                    affected_df, changes_df.drop(STORED_IN), join_keys, update_columns
                ),
                carried=unchanged_df,
            )
