"""Test multi-index probing against a linear scan and nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tenantlake.llm.multi_index import MultiIndex, learn_rotation
from tenantlake.llm.neighbours import build_index, nearest_neighbours, recall
from tests.building import make_df
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force(vectors, query_ids, k):
    """Return each query's exact top-k neighbours by inner product, using row indices as IDs."""
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            int(i) for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ][:k]
        results += [
            (query_id, rank, i, float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return results


def search(spark, vectors, query_ids, **options):
    df = make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    return nearest_neighbours(
        build_index(df), df.filter(df.vec_id.isin(*query_ids)), **options
    )


def test_probing_groups_codes_by_hamming_distance():
    rng = np.random.default_rng(1)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1))
    codes = np.packbits(bit_flips, axis=1).view(np.int64).ravel() ^ -123456789
    for radius, matches in enumerate(MultiIndex(codes).rings(np.int64(-123456789))):
        assert (
            sorted(matches) == np.flatnonzero(bit_flips.sum(axis=1) == radius).tolist()
        )


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 64)) + 3 * rng.normal(size=(10, 64)).repeat(
        50, axis=0
    )
    baseline = learn_rotation(vectors, iterations=1)
    learned = learn_rotation(vectors)
    assert np.allclose(learned.T @ learned, np.eye(64))
    assert np.abs(vectors @ learned).sum() > 1.05 * np.abs(vectors @ baseline).sum()


@pytest.mark.parametrize("width, clustering", [(64, 0), (12, 1), (200, 2)])
def test_recall_is_at_least_90_percent(spark, width, clustering):
    rng = np.random.default_rng(width)
    query_ids = range(0, 2000, 40)
    centres = clustering * rng.normal(size=(8, width)).repeat(250, axis=0)
    vectors = (rng.normal(size=(2000, width)) + centres) * rng.uniform(
        0.9, 1.1, (2000, 1)
    )
    expected_df = make_df(spark, NEIGHBOURS_SCHEMA, brute_force(vectors, query_ids, 20))
    assert recall(search(spark, vectors, query_ids), expected_df) >= 0.9


def test_infinite_margin_is_exact_across_shards_with_skewed_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    query_ids = range(0, 300, 7)
    vectors[::3] = 2 * vectors[0]
    result_df = search(
        spark, vectors, query_ids, k=5, margin=math.inf, block_values=8 * 40
    )
    assert_same_rows(sorted_rows(result_df), brute_force(vectors, query_ids, 5))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        (1, [1.0, 2.0]),
        (1, [0.5]),
        (2, [-3.0]),
        (3, [-3.0]),
        (3, [-3.0]),
        (None, [1.0]),
    ]
    vectors = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid, start=10)])
    )
    result_df = nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id NOT IN (2, 3)")
    )
    assert sorted_rows(result_df) == [(1, 1, 2, -3.0), (1, 2, 3, -3.0)]


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(make_df(spark, VECTORS_SCHEMA, []))
    assert (
        nearest_neighbours(
            index, make_df(spark, VECTORS_SCHEMA, [(1, [1.0, 2.0])])
        ).collect()
        == []
    )
