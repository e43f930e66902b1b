"""Tests for duplicate fingerprint detection and its handling of hot keys."""

from __future__ import annotations

import numpy as np

from tenantlake.llm import repeats
from tests.comparing import sorted_rows
from tests.llm.corpus import make_documents


def test_only_first_two_occurrences_per_task_are_partitioned_by_key():
    keys = np.arange(3000, dtype=np.uint64)
    keys[::3] = 0
    redundant_indices, known_keys = repeats._find_redundant_keys(
        keys, np.empty(0, np.uint64)
    )
    assert (sorted(redundant_indices), known_keys.tolist()) == (
        list(range(6, 3000, 3)),
        [0],
    )
    assert sorted(repeats._find_redundant_keys(keys, known_keys)[0]) == list(
        range(0, 3000, 3)
    )


def test_returns_all_rows_for_duplicate_keys_only(spark):
    def fingerprint_by_length(doc_ids, texts):
        sizes = np.array([len(text) for text in texts.to_pylist()], np.uint64)
        return {"key": sizes, "doc_id": doc_ids, "size": sizes.astype(np.int32)}

    sizes = [7] * 100 + [*range(10, 40), 39]
    docs_df = make_documents(spark, enumerate("x" * size for size in sizes))
    actual = sorted_rows(
        repeats.find_duplicate_fingerprints(docs_df, fingerprint_by_length, "size int")
    )
    assert actual == [
        (size, doc_id, size) for doc_id, size in enumerate(sizes) if size in (7, 39)
    ]
