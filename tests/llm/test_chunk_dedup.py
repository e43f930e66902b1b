"""Test content-defined chunk boundaries, and deduplication against a sequential reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np

from tenantlake.llm.chunk_dedup import (
    GEAR_TABLE,
    chunk_bounds,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    random_text,
    resolve_documents,
    with_clashing_columns,
)


def chunks(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(chunk_bounds(data, 16, 96))]


def reference_dedup(texts):
    """Return each document's repeated byte count, removed spans and deduplicated text."""
    counts = Counter(c for text in texts.values() for c in chunks(text))
    seen = set()
    results = {}
    for doc_id, text in sorted(texts.items()):
        seen_mask = repeated_mask = ""
        for chunk in chunks(text):
            seen_mask += ".x"[chunk in seen] * len(chunk)
            repeated_mask += ".x"[counts[chunk] > 1] * len(chunk)
            seen.add(chunk)
        spans = [match.span() for match in re.finditer("x{100,}", seen_mask)]
        deduped = bytearray(text.encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        results[doc_id] = (
            sum(map(len, re.findall("x{100,}", repeated_mask))),
            spans,
            deduped.decode(),
        )
    return results


def test_vectorised_gear_hash_matches_rolling_hash():
    data = random.Random(1).randbytes(300)
    rolling_hashes = accumulate(
        data, lambda h, byte: ((h << 2) + int(GEAR_TABLE[byte])) % 2**32, initial=0
    )
    assert (
        gear_hashes(np.frombuffer(data, np.uint8)).tolist() == list(rolling_hashes)[1:]
    )


def test_insertion_changes_only_adjacent_chunks():
    text = random_text(random.Random(2), 2000, "de")
    before = chunks(text)
    after = chunks(text[:5000] + "!" + text[5000:])
    assert b"".join(before) == text.encode() and len(set(map(len, before))) > 20
    assert len(set(before) - set(after)) <= 3


def test_chunks_respect_max_size_and_utf8_boundaries():
    for text in (
        "🔩" * 500,
        "a" + "の" * 500,
        "ab" * 500,
        random_text(random.Random(3), 300, "ja"),
    ):
        assert max(map(len, chunks(text))) <= 96
        assert "".join(chunk.decode() for chunk in chunks(text)) == text


def test_periodic_text_yields_identical_interior_chunks():
    interior_chunks = {
        chunk for n in range(7) for chunk in chunks("x" * n + "again, " * 100)[2:-1]
    }
    assert len(interior_chunks) == 1


def test_edge_cases_match_reference(spark):
    rng = random.Random(4)
    passage = random_text(rng, 60, "ja")
    long_text = random_text(rng, 40_000)
    rows = [
        (i, f"{random_text(rng, i % 9)} {passage} {random_text(rng, 20)}")
        for i in range(10, 90)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "a" * 3000),
        (-4, long_text + long_text[:999]),
        (None, passage),
    ]
    rows += [
        (5, "short"),
        (6, "short"),
        (7, long_text[500:2000]),
        (7, long_text[500:2000]),
        (7, ""),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_chunks(with_clashing_columns(make_documents(spark, rows)))
    )
    actual = {
        i: (r.n_repeated, list(map(tuple, r.spans)), r.text)
        for i, r in rows_by_id.items()
    }
    assert actual == reference_dedup(resolve_documents(rows))
    assert all(
        row.n_bytes - row.n_removed == len(row.text.encode())
        for row in rows_by_id.values()
    )


def test_removes_shifted_duplicate_passages_from_later_documents_only(spark):
    rng = random.Random(5)
    passages = [random_text(rng, 60)[:260] for _ in range(100)]
    padded = [
        f"{random_text(rng, rng.randrange(40))} {passage} {random_text(rng, 30)}"
        for passage in passages * 2
    ]
    texts = dict(enumerate([*padded, *(random_text(rng, 200) for _ in range(100))]))
    rows_by_id = collect_by_id(remove_repeated_chunks(make_documents(spark, texts)))
    assert {i for i, row in rows_by_id.items() if row.text != texts[i]} == set(
        range(100, 200)
    )
    assert {i for i, row in rows_by_id.items() if row.n_repeated} == set(range(200))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents(spark, {})).collect() == []
