"""Approximate maximum inner product search using multi-index hashing and exact reranking.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one query block. The top-k results from all shards are then
merged per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
)

from tenantlake.errors import ParameterError
from tenantlake.llm import multi_index
from tenantlake.llm.frames import bounded_sample, deduplicate_by_key, stage
from tenantlake.llm.multi_index import BITS, MultiIndex


@dataclass(frozen=True)
class VectorIndex:
    """The learned rotation, plus ``vec_id``, ``embedding`` and ``code`` for every valid vector."""

    rotation: np.ndarray
    rows: DataFrame


def build_index(vectors: DataFrame, sample_rows: int = 4096) -> VectorIndex:
    """Learn the rotation from up to ``sample_rows`` vectors and compute each vector's binary code.

    Vectors that are null, empty or all zero, or contain a null or non-finite component, are
    dropped, as are rows with a null ``vec_id``. Duplicate ids are deduplicated by keeping the
    maximum vector. Shorter vectors are treated as zero-padded. Other columns are ignored, and the
    index may be empty.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sample = [
        row.embedding for row in bounded_sample(valid_vectors, sample_rows, "vec_id")
    ] or [[1.0]]
    rotation = multi_index.learn_rotation(
        _to_matrix(pa.array(sample), max(map(len, sample)))
    )
    return VectorIndex(
        rotation, stage(_add_binary_codes(valid_vectors, rotation), "vector-index")
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    margin: float = 1.3,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact inner product
    in double precision, with ties broken by the smaller id. A query never matches the row with its
    own id. ``queries`` are filtered and deduplicated as in ``build_index``.

    The Hamming radius grows until it is ``margin`` standard deviations beyond the expected distance
    of a vector that would outscore the current k-th result. It therefore adapts to each query and
    to the data size, and an infinite margin makes the search exact. Each shard or query block holds
    about ``block_values`` vector components.
    """
    if k < 1:
        raise ParameterError("k must be positive")
    encoded_queries = stage(
        _add_binary_codes(_filter_valid_vectors(queries), index.rotation), "queries"
    )
    block_rows = max(1, block_values // len(index.rotation))
    n_shards = max(1, math.ceil(index.rows.count() / block_rows))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(encoded_queries.count() / block_rows),
        math.ceil(parallelism / n_shards),
    )

    def hash_partition(n: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n))

    def replicate(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, margin)

    index_rows = index.rows.select(
        "*", hash_partition(n_shards).alias("shard"), replicate(n_blocks).alias("block")
    )
    query_rows = encoded_queries.select(
        "*", replicate(n_shards).alias("shard"), hash_partition(n_blocks).alias("block")
    )
    candidates = (
        index_rows.withColumn("is_query", lit(False))
        .unionByName(query_rows.withColumn("is_query", lit(True)))
        .groupBy("shard", "block")
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours retrieved, or 1 if it is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    n_hits, n_expected = joined.agg(count("hit"), count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    df = df.filter(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(df, "vec_id", "embedding")


def _add_binary_codes(df: DataFrame, rotation: np.ndarray) -> DataFrame:
    @arrow_udf("long")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(
            multi_index.encode(_to_matrix(vectors, len(rotation)), rotation)
        )

    return df.withColumn("code", encode_vectors(F.slice("embedding", 1, len(rotation))))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_tile(tile: pa.Table, k: int, margin: float) -> pa.Table:
    """Return the top ``k`` matches in the tile's shard for each of its queries."""
    dim = pc.max(pc.list_value_length(tile["embedding"])).as_py()
    queries = tile.filter(tile["is_query"])
    shard = tile.filter(pc.invert(tile["is_query"]))
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dim)
    index = MultiIndex(shard["code"].to_numpy())
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    norm_bounds = np.array([norms.min(initial=math.inf), norms.max(initial=0)])

    query_ids = queries["vec_id"].to_numpy()
    results = []
    query_rows = zip(
        query_ids, queries["code"].to_numpy(), _to_matrix(queries["embedding"], dim)
    )
    for query_id, code, query in query_rows:
        top_ids, scores, max_radius = ids[:0], norms[:0], BITS
        for radius, candidates in enumerate(index.rings(code)):
            candidates = candidates[ids[candidates] != query_id]
            inner_products = np.einsum("ij,j->i", vectors[candidates], query)
            meets_cutoff = inner_products >= (
                scores[-1] if len(scores) == k else -math.inf
            )
            if meets_cutoff.any():
                top_ids = np.concatenate([top_ids, ids[candidates[meets_cutoff]]])
                scores = np.concatenate([scores, inner_products[meets_cutoff]])
                order = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[order], scores[order]
                if len(scores) == k:
                    cosine = (scores[-1] / np.linalg.norm(query) / norm_bounds).min()
                    max_radius = _hamming_radius(cosine, margin)
            if radius >= max_radius:
                break
        results.append((top_ids, scores))
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(top_ids) for top_ids, _ in results]),
            "vec_id": np.concatenate([ids[:0], *(top_ids for top_ids, _ in results)]),
            "score": np.concatenate([norms[:0], *(scores for _, scores in results)]),
        }
    )


def _hamming_radius(cosine: float, margin: float) -> float:
    """Return the Hamming radius covering nearly all vectors with at least this cosine similarity.

    The probability that a hyperplane separates two vectors is proportional to their angle.
    """
    flip_prob = np.clip(
        np.arccos(np.clip(cosine, -1, 1)) / math.pi, 1 / BITS, 1 - 1 / BITS
    )
    return BITS * flip_prob + margin * math.sqrt(BITS * flip_prob * (1 - flip_prob))
