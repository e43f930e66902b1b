"""Key-based operations that stay parallel when the data is skewed towards a hot key."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    grouping_id,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tenantlake.functions.columns import all_of, quoted_col

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def order_keys_tenant_last(keys: Sequence[str]) -> list[str]:
    """Move ``tenant_id`` to the end of ``keys`` to speed up grouping and joins.

    A sort compares whole rows when its first column ties, which ``tenant_id`` nearly always does.
    """
    return sorted(keys, key=lambda name: name == "tenant_id")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    wanted: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by ``order_by``, then by all other columns, nulls lowest.

    Tie-breaking is deterministic, so input order never matters. Using an aggregate instead of a
    window reduces a hot key to one row per task before the shuffle. ``aggregates`` are computed
    over all rows of the key in the same pass. ``wanted`` limits the output columns; sort columns
    after the last wanted one can't affect the result and are pruned.
    """
    wanted = wanted or df.columns
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    while sort_columns and sort_columns[-1] not in wanted:
        sort_columns.pop()
    aggregated_df = df.groupBy(*map(quoted_col, order_keys_tenant_last(keys))).agg(
        F.max(struct(*map(quoted_col, sort_columns))).alias("_latest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    flattened_df = aggregated_df.select(
        *map(quoted_col, keys), "_latest.*", *aggregates
    )
    return flattened_df.select(*map(quoted_col, wanted), *aggregates)


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on null-safe ``keys`` and the optional condition ``also``.

    Each row is expected to match at most one lookup row. Use this instead of a window over a key
    that may be skewed. A null-safe join reshuffles both sides, which is the plan shape that
    adaptive query execution (AQE) needs to split a hot key across tasks.
    """
    aliases = {name: f"_key_{i}" for i, name in enumerate(order_keys_tenant_last(keys))}
    keys_match = all_of(
        quoted_col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    condition = keys_match if also is None else keys_match & also
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key definitely isn't.

    The Bloom filter has a bounded size and is broadcast, so ``df`` isn't shuffled. False positives
    increase with the number of lookup keys, so the first result still needs an exact join.
    """
    # Skip key columns with mismatched types, because their equal values hash differently.
    hash_keys = [
        name
        for name in keys
        if df.schema[name].dataType == lookup_df.schema[name].dataType
    ]
    bloom_columns = {
        "_word": pmod(shiftright("_hash", 12), lit(SIEVE_WORDS)),
        "_bits": F.expr(
            "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63))"
        ),
    }

    def add_bloom_columns(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumn(
            "_hash", xxhash64(lit(0), *map(quoted_col, hash_keys))
        )
        return hashed_df.withColumns(bloom_columns)

    bloom_df = (
        add_bloom_columns(lookup_df)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_sought"))
    )
    probed_df = add_bloom_columns(df).join(broadcast(bloom_df), "_word", "left")
    may_match = col("_sought").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    temp_columns = ["_hash", *bloom_columns, "_sought"]
    return probed_df.filter(may_match).drop(*temp_columns), probed_df.filter(
        ~may_match
    ).drop(*temp_columns)


def is_newer(version: Column, other_version: Column) -> Column:
    """Return whether ``version`` is greater than ``other_version``, treating null as lowest."""
    return struct(version.alias("version")) > struct(other_version.alias("version"))


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Collection[str],
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``. Both must have at most one row per non-null key.

    Unmatched source rows are inserted. Matched rows take ``update_columns`` from the source.
    """
    value_columns = [name for name in target_df.columns if name not in keys]
    incoming_df = target_df.limit(0).unionByName(source_df, allowMissingColumns=True)

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*map(quoted_col, value_columns)).alias(name))

    old, new = col("_old"), col("_new")
    in_source = new.isNotNull()

    def merge_column(name: str) -> Column:
        use_source = (
            old.isNull() | in_source if name in update_columns else old.isNull()
        )
        return when(use_source, new[name]).otherwise(old[name]).alias(name)

    joined_df = pack_values(target_df, "_old").join(
        pack_values(incoming_df, "_new"), order_keys_tenant_last(keys), "full"
    )
    return joined_df.select(
        *(name if name in keys else merge_column(name) for name in target_df.columns)
    )


def group_by_key_sets(
    df: DataFrame,
    common_keys: Sequence[str],
    key_sets: Sequence[Sequence[str]],
    **aggregates: Column,
) -> tuple[DataFrame, list[Column]]:
    """Aggregate by ``common_keys`` plus each of ``key_sets`` in one scan and one shuffle.

    Returns the aggregated DataFrame and, for each key set, a filter that selects its groups.
    """
    extra_key_sets = [tuple(sorted(set(keys) - set(common_keys))) for keys in key_sets]
    extra_columns = sorted(set().union(*extra_key_sets))
    grouping_sets = [
        [*map(quoted_col, [*common_keys, *keys])]
        for keys in dict.fromkeys(extra_key_sets)
    ]
    grouped_df = df.groupingSets(
        grouping_sets, *map(quoted_col, [*common_keys, *extra_columns])
    ).agg(
        grouping_id().alias("_key_set"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(extra_columns))
            if name not in keys
        )

    return grouped_df, [
        col("_key_set") == get_grouping_id(keys) for keys in extra_key_sets
    ]
