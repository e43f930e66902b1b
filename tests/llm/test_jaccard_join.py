"""Test PartEnum signatures, connected components, and the Jaccard join against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tenantlake.llm import jaccard_join
from tenantlake.llm.components import connected_components
from tenantlake.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    similarity_classes,
)
from tenantlake.llm.partenum import SignatureScheme
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    random_text,
    resolve_documents,
    with_clashing_columns,
)


def find_similar_pairs(texts, n, threshold_pct):
    """Return each document's shingle set and the ID pairs that meet the Jaccard threshold."""
    words_by_id = {
        doc_id: text.encode().lower().split() for doc_id, text in sorted(texts.items())
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    return shingles, [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]


def brute_force(texts, n, threshold_pct):
    """Return (doc_id, shingle count, connected component ID) for each document."""
    shingles, pairs = find_similar_pairs(texts, n, threshold_pct)
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in pairs:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles]


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_shared_signature_groups_exceed_spare_groups_at_threshold(percent):
    rng = np.random.default_rng(percent)
    scheme = SignatureScheme(percent)
    for union_size in [*range(2, 150), *range(2, 40), 1000, 5000] * 3:
        elements = rng.integers(1, 2**64, union_size, np.uint64)
        diff_size = union_size * (100 - percent) // 100
        split = rng.integers(diff_size + 1)
        pair = [
            np.sort(elements[split:]),
            np.sort(np.delete(elements, range(split, diff_size))),
        ]
        keys, set_ids, slots = scheme.signatures(pair)
        for set_id in (0, 1) if diff_size else ():
            shared_slots = set(
                slots[
                    (set_ids == set_id) & np.isin(keys, keys[set_ids != set_id])
                ].tolist()
            )
            spare_counts = [
                scheme.spare_groups(np.array([len(pair[set_id])]), upper)[0]
                for upper in (0, 1)
            ]
            assert any(
                sum(s % 2 == upper for s in shared_slots) > spare_counts[upper]
                for upper in (0, 1)
            )


@pytest.mark.parametrize(
    "words, percent, block", [(4, 85, 150_000), (5, 80, 600), (1, 60, 900)]
)
def test_edge_cases_match_brute_force(spark, words, percent, block):
    rng = random.Random(words)
    texts = []
    for n_words, n_variants in [(8, 20), (14, 20), (40, 30), (120, 150), (30_000, 2)]:
        base, edit_limit = random_text(rng, n_words), 2 + min(n_words, 120) // 20
        texts += [
            apply_random_edits(rng, base, rng.randrange(edit_limit))
            for _ in range(n_variants)
        ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1][:900], 2))
    texts += [
        None,
        "",
        " \t",
        "One",
        "one",
        "ÄB",
        "äb",
        "a\xa0b",
        "A\x0bb ",
        "a b",
        "x " * 99,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (rows[1][0], ""), (None, texts[0]), (2**62, texts[100])]
    result_df = similarity_classes(
        with_clashing_columns(make_documents(spark, rows)), words, percent, block
    )
    assert sorted_rows(result_df) == brute_force(
        resolve_documents(rows), words, percent
    )


def test_similar_pairs_are_counted_once_across_tiles(spark):
    rng = random.Random(3)
    base = random_text(rng, 100)
    rows = [
        *enumerate(apply_random_edits(rng, base, n % 4) for n in range(120)),
        (-1, None),
        (-2, ""),
    ]
    shingles, pairs = find_similar_pairs(resolve_documents(rows), 5, 80)
    counts = Counter(doc_id for pair in pairs for doc_id in pair)
    result_df = link_counts(make_documents(spark, rows), block_shingles=2000)
    assert sorted_rows(result_df) == [(doc_id, counts[doc_id]) for doc_id in shingles]


def test_near_misses_of_large_cluster_are_compared_with_few_blocks(spark, monkeypatch):
    rng, tile_row_counts = random.Random(4), []
    base = random_text(rng, 200).split()

    def make_variant(positions):
        return " ".join(
            str(rng.random()) if i in positions else word for i, word in enumerate(base)
        )

    def spy_on_tiles(*args, original_tiles=jaccard_join._tiles):
        tiles = original_tiles(*args)
        tile_row_counts.append(sum(row["count"] for row in tiles.count().collect()))
        return tiles

    texts = [
        make_variant(rng.sample(range(5, 195, 5), n_edits))
        for n_edits in [0] + [1] * 150 + [5] * 250
    ]
    # The last text is similar only to the truncated text before it.
    texts += [" ".join(base[:180]), make_variant(range(180, 200))]
    rows = list(enumerate(texts))
    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    result_df = similarity_classes(
        make_documents(spark, rows), 4, 85, block_shingles=2000
    )
    assert sorted_rows(result_df) == brute_force(dict(rows), 4, 85)
    assert tile_row_counts[-1] < 3 * len(texts)


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = [f"w{i}" for i in range(40)]
    word_lists = [words[:20], words[:17], words[20:], words[20:36]]
    rows = [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(word_lists)
    ]
    docs = with_clashing_columns(make_documents(spark, rows * 2))
    deduped_df = drop_near_duplicates(docs, words=1, percent=85)
    assert (deduped_df.columns, sorted_rows(deduped_df, "doc_id")) == (
        docs.columns,
        [(0,), (2,), (3,)],
    )


def test_shared_boilerplate_and_short_texts_produce_few_candidates(spark):
    rng = random.Random(1)
    scheme = SignatureScheme(85)
    boilerplate = random_text(rng, 60)
    texts = [f"{random_text(rng, 100)} {boilerplate}" for _ in range(500)]
    texts += [random_text(rng, 9) for _ in range(500)]
    docs = make_documents(spark, enumerate(texts))
    profiles = jaccard_join._build_profiles(docs, 4, scheme)
    candidates = jaccard_join._candidate_postings(docs, profiles, 4, scheme)
    assert candidates.select("doc_id").distinct().count() < 20


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(60), 60)
    edges = [*pairwise(nodes), *((200, leaf) for leaf in range(100, 150)), (300, 300)]
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 150), 200]
    ]
    assert (
        sorted_rows(connected_components(make_df(spark, "a long, b long", edges)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents(spark, {})).collect() == []
