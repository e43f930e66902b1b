"""Tests for hash-based suffix sorting and substring deduplication against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from tenantlake.llm import suffix_dedup, suffix_sort
from tenantlake.llm.frames import get_document_texts
from tenantlake.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_text,
    resolve_documents,
    with_clashing_columns,
)


def brute_force(texts, length):
    """Return each document's removed spans and remaining bytes by counting every byte window."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        d[i : i + length] for d in encoded.values() for i in range(len(d) - length + 1)
    )
    results = {}
    for doc_id, doc_bytes in encoded.items():
        keep_mask = bytearray([1] * len(doc_bytes))
        for i in range(len(doc_bytes) - length + 1):
            if window_counts[doc_bytes[i : i + length]] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results[doc_id] = spans, bytes(compress(doc_bytes, keep_mask))
    return results


def run_dedup(docs_df, *args):
    rows_by_id = collect_by_id(remove_repeated_strings(docs_df, *args))
    return {
        i: (list(map(tuple, row.spans)), bytes(row.kept))
        for i, row in rows_by_id.items()
    }


def assert_sorted(text, bucket_sizes, depth, **options):
    starts = np.random.default_rng(0).permutation(len(text) - depth + 1)[
        : sum(bucket_sizes)
    ]
    order, lcp = suffix_sort.sort_suffixes(
        text, starts, np.array(bucket_sizes), depth, **options
    )
    for low, high in pairwise(np.cumsum([0, *bucket_sizes])):
        prefixes = [text[i : i + depth] for i in order[low:high]]
        assert sorted(order[low:high]) == sorted(
            starts[low:high]
        ) and prefixes == sorted(prefixes)
        assert lcp[low:high].tolist() == [
            0,
            *(len(commonprefix(p)) for p in pairwise(prefixes)),
        ]


def test_sorts_buckets_and_returns_common_prefix_lengths():
    assert_sorted(
        bytes(random.Random(1).choices(b"aaaaab", k=2000)), [1, 2, 3, 700, 64, 65], 20
    )


def test_retries_sort_on_hash_collision(monkeypatch):
    results, verify = [], suffix_sort._verified
    monkeypatch.setattr(
        suffix_sort,
        "_verified",
        lambda *args: results.append(verify(*args)) or results[-1],
    )
    for seed in range(30):
        assert_sorted(
            random.Random(seed).randbytes(60 + seed), [20, 9], 16, modulus=521
        )
    assert not all(results)


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 150, "de")
    long_text = random_text(rng, 70_000)
    edge_text = random_text(rng, 100)
    rows = [(i, apply_random_edits(rng, base_text, i % 4)) for i in range(100, 160)]
    rows += [
        (1, None),
        (2, ""),
        (3, "a" * 201),
        (4, "b" * 200),
        (5, "のは" * 400),
        (None, edge_text),
    ]
    rows += [
        (-6, long_text),
        (7, long_text[524_100:524_600]),
        (8, edge_text[500:]),
        (8, edge_text[500:]),
        (8, ""),
    ]
    rows += [
        (10, f"1{edge_text[:200]}2"),
        (11, f"3{edge_text[:200]}4"),
        (12, edge_text[250:449] + "5"),
    ]
    rows += [
        (13, edge_text[250:449] + "6"),
        (14, long_text[:150]),
        (15, long_text[150:300]),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    assert run_dedup(docs_df) == brute_force(resolve_documents(rows), 200)


@pytest.mark.parametrize("length", [1, 14, 30])
def test_splitting_skewed_buckets_preserves_results(spark, length):
    rng = random.Random(length)
    texts = {
        i: "".join(rng.choices(["a", "b", "abaab" * 2], k=i % 40)) for i in range(150)
    }
    assert run_dedup(make_documents(spark, texts), length, 2) == brute_force(
        texts, length
    )


def test_bucket_size_is_bounded_when_all_documents_share_passage(spark):
    rng = random.Random(3)
    passage = random_text(rng, 14)
    texts = {
        i: f"{random_text(rng, 25)} {passage} {random_text(rng, 25)}"
        for i in range(300)
    }
    pieces_df = suffix_dedup._extract_candidate_pieces(
        get_document_texts(make_documents(spark, texts)), 200
    )

    def get_max_bucket_size(df):
        return max(
            row["count"] for row in df.distinct().groupBy("key").count().collect()
        )

    assert get_max_bucket_size(pieces_df.select("key", "bytes")) > 100
    assert (
        get_max_bucket_size(
            suffix_dedup._split_skewed_keys(pieces_df, 200, 8).select("key", "bytes")
        )
        <= 8
    )


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(make_documents(spark, {})) == {}
