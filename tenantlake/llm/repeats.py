"""Find rows with a duplicate 64-bit key in a single shuffle, salting hot keys to avoid skew.

Most fingerprints in a corpus are unique, so this filter removes most of the dedup operators' work.
Each task sends the first two occurrences of a key to that key's partition. Later occurrences are
already known to be duplicates, so they are salted and can go to any partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from tenantlake.llm.arrays import iter_document_slices, splitmix64

# Maximum number of duplicate keys a task caches between document slices.
MAX_CACHED_KEYS = 1 << 16

FingerprintFunction = Callable[[np.ndarray, pa.Array], dict[str, np.ndarray]]


def find_duplicate_fingerprints(
    texts: DataFrame, fingerprint_fn: FingerprintFunction, extra_schema: str
) -> DataFrame:
    """Return ``key``, ``doc_id`` and the extra columns for each fingerprint with a duplicate key.

    ``fingerprint_fn`` maps document IDs and texts to those columns, with an unsigned ``key``.
    ``extra_schema`` declares the extra columns as a DDL string.
    """

    def generate_salted_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_keys = np.empty(0, np.uint64)
        for doc_ids, text_slice in iter_document_slices(batches):
            columns = fingerprint_fn(doc_ids, text_slice)
            keys = columns.pop("key")
            redundant_idx, cached_keys = _find_redundant_keys(keys, cached_keys)
            salt = np.zeros(len(keys), np.int64)
            salt[redundant_idx] = (
                splitmix64(columns["doc_id"][redundant_idx] + redundant_idx)
                >> np.uint64(40)
            ) + 1
            yield pa.record_batch(
                {"route": keys.view(np.int64) ^ salt, "salt": salt, **columns}
            )

    # Salting depends on row order, so sort the input to keep task retries deterministic.
    sorted_df = texts.sortWithinPartitions("doc_id")
    salted_df = sorted_df.mapInArrow(
        generate_salted_keys, f"route long, salt long, doc_id long, {extra_schema}"
    )
    counted_df = salted_df.withColumn(
        "met", count("*").over(Window.partitionBy("route"))
    )
    key = col("route").bitwiseXOR(col("salt")).alias("key")
    return counted_df.filter("salt != 0 OR met > 1").select(key, *salted_df.columns[2:])


def _find_redundant_keys(
    keys: np.ndarray, cached_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys already emitted twice, and the keys to cache for the next call."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    seen_twice = np.zeros(len(keys), bool)
    seen_twice[2:] = sorted_keys[2:] == sorted_keys[:-2]
    # The default sort is fast but unstable and CPU-dependent, so break the relevant ties by index.
    tied_idx = np.flatnonzero(
        seen_twice | np.roll(seen_twice, -1) | np.roll(seen_twice, -2)
    )
    order[tied_idx] = order[tied_idx][
        np.lexsort((order[tied_idx], sorted_keys[tied_idx]))
    ]
    range_deltas = np.bincount(
        np.searchsorted(sorted_keys, cached_keys, "left"), minlength=len(keys) + 1
    )
    range_deltas -= np.bincount(
        np.searchsorted(sorted_keys, cached_keys, "right"), minlength=len(keys) + 1
    )
    is_redundant = seen_twice | (np.cumsum(range_deltas[:-1]) > 0)
    duplicate_keys, counts = np.unique(sorted_keys[is_redundant], return_counts=True)
    return (
        order[is_redundant],
        duplicate_keys[np.argsort(counts, kind="stable")[-MAX_CACHED_KEYS:]],
    )
