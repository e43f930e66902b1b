"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends wherever the hash is the minimum
within ``radius`` bytes on both sides. Boundaries depend only on nearby bytes, so an insertion
shifts only adjacent boundaries, and a passage is chunked the same way at any position. Unlike a
bit mask with a minimum chunk size, local minima don't take several chunks to resynchronize.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from tenantlake.errors import ParameterError
from tenantlake.llm import spans
from tenantlake.llm.arrays import splitmix64, sliding_min
from tenantlake.llm.frames import get_document_texts, stage
from tenantlake.llm.repeats import find_duplicate_fingerprints
from tenantlake.operators.keyed import join_per_key

# The hash is (previous << 2) + GEAR_TABLE[byte] in 32 bits, so it covers only the last 16 bytes.
GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint32)


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 16, max_chunk: int = 96, min_span: int = 100
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by doc_id and position.

    Chunks average ``2 * radius + 1`` bytes. Only runs of duplicate chunks of at least ``min_span``
    bytes count, which preserves common phrases. The defaults detect passages of about 35 words
    or more.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_repeated`` (bytes in duplicate
    runs, including first occurrences), ``n_removed``, the removed byte ``spans`` and the remaining
    ``text``. Multi-byte characters are never split.

    Null text is treated as empty, and long texts are not truncated. Rows with a null doc_id are
    dropped, and duplicate doc_ids are resolved by keeping the greatest text. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < radius <= max_chunk // 4:
        raise ParameterError(
            "radius must be positive and at most a quarter of max_chunk"
        )
    texts = get_document_texts(docs)
    digest_fn = partial(_chunk_digests, radius=radius, max_chunk=max_chunk)
    chunks = stage(
        find_duplicate_fingerprints(texts, digest_fn, "start int, end int"),
        "repeated-chunks",
    )

    position = struct("doc_id", "start")
    first_occurrences = chunks.groupBy("key").agg(F.min(position).alias("first"))
    chunk_span = spans.span(col("start"), col("end"))

    def collect_long_runs(span_col: Column) -> Column:
        runs = spans.merge_spans(collect_list(span_col))
        return F.filter(runs, lambda run: run.end - run.start >= min_span)

    duplicates_by_doc = (
        join_per_key(chunks, first_occurrences, ["key"])
        .groupBy("doc_id")
        .agg(
            spans.total_span_length(collect_long_runs(chunk_span)).alias("n_repeated"),
            collect_long_runs(when(position != col("first"), chunk_span)).alias(
                "spans"
            ),
        )
    )
    removed_spans = coalesce("spans", array())
    return texts.join(duplicates_by_doc, "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("n_repeated", lit(0)).alias("n_repeated"),
        spans.total_span_length(removed_spans).alias("n_removed"),
        removed_spans.alias("spans"),
        spans.remove_spans(col("text"), removed_spans).cast("string").alias("text"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte, using recursive doubling to avoid a per-byte loop."""
    hashes = GEAR_TABLE.take(data)
    for lag in (1, 2, 4, 8):
        hashes[lag:] += hashes[:-lag] << np.uint32(2 * lag)
    return hashes


def chunk_bounds(text: bytes, radius: int, max_chunk: int) -> list[int]:
    """Return the chunk boundary offsets of ``text``, including 0 and its length."""
    data = np.frombuffer(text, np.uint8)
    hashes = gear_hashes(data)[:-1]
    # A boundary must not precede a UTF-8 continuation byte.
    hashes[data[1:] & 0xC0 == 0x80] = np.iinfo(np.uint32).max
    bounds = [0]
    for boundary in [*_local_minima(hashes, radius), len(text)]:
        # Text with a short period has no strict minima. Split at the rightmost minimum hash within
        # the size limit, which keeps the chunks aligned with the period.
        while boundary > (limit := bounds[-1] + max_chunk):
            bounds.append(
                limit - int(hashes[limit - max_chunk // 2 : limit][::-1].argmin())
            )
        bounds.append(boundary)
    return bounds if text else [0]


def _local_minima(hashes: np.ndarray, radius: int) -> list[int]:
    if len(hashes) <= 2 * radius:
        return []
    window_mins = sliding_min(hashes, radius)
    centers = hashes[radius:-radius]
    is_boundary = (centers < window_mins[: len(centers)]) & (
        centers <= window_mins[radius + 1 :]
    )
    return (np.flatnonzero(is_boundary) + radius + 1).tolist()


def _chunk_digests(
    doc_ids: np.ndarray, texts: pa.Array, radius: int, max_chunk: int
) -> dict[str, np.ndarray]:
    keys, starts, ends, counts = [], [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        bounds = chunk_bounds(text, radius, max_chunk)
        keys += [xxh3_64_intdigest(text[start:end]) for start, end in pairwise(bounds)]
        starts += bounds[:-1]
        ends += bounds[1:]
        counts.append(len(bounds) - 1)
    return {
        "key": np.array(keys, np.uint64),
        "doc_id": np.repeat(doc_ids, counts),
        "start": np.array(starts, np.int32),
        "end": np.array(ends, np.int32),
    }
