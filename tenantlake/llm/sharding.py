"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. The table is
filled round-robin, with each shard taking its most preferred free slot. Slot counts therefore
differ by at most one, and adding or removing a shard reassigns few of the other shards' slots.
A row's slot is a hash of its key.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import quoted_col, quote_identifier

# The lookup table is broadcast, so its size is capped regardless of data volume.
MAX_TABLE_SIZE = 2_000_003


def build_lookup_table(shards: Sequence[int], size: int) -> list[int]:
    """Build the slot-to-shard lookup table. Use at least 100 slots per shard for an even load."""
    if not 1 < size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, math.isqrt(size) + 1)
    ):
        raise ParameterError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ParameterError(
            "shards must be distinct, at least one, and no more than the slots"
        )
    shard_preferences = [
        (shard, _slot_permutation(shard, size)) for shard in sorted(shards)
    ]
    table = [None] * size
    for shard, preferences in islice(cycle(shard_preferences), size):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: Sequence[int],
    table_size: int = 65_537,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns to ``docs``, using a broadcast join to avoid a shuffle.

    Rows with the same key get the same shard. Null keys fall back to hashing ``text`` so that those
    rows are distributed too; otherwise the text has no effect. Existing ``slot`` and ``shard``
    columns are overwritten, other columns are preserved, and empty input returns no rows.
    """
    shard_ids = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    )
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_ids.cast("array<int>")).alias("slot", "shard")
    )
    key_columns = [key, "text"] if "text" in docs.columns else [key]
    shard_key = coalesce(*(quoted_col(name).cast("string") for name in key_columns))
    slot = pmod(xxhash64(shard_key), lit(table_size)).cast("int")
    slotted_df = docs.withColumn("slot", slot).drop("shard")
    sharded_df = slotted_df.join(broadcast(lookup_df), "slot")
    return sharded_df.select(*map(quote_identifier, slotted_df.columns), "shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory partitioned by ``shard``.

    Adaptive query execution splits large shards across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Generate slots in preference order. ``size`` is prime, so any stride visits each once."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
