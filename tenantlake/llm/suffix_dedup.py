"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first ``length`` bytes of a suffix. Identical windows are adjacent in a suffix
array, but a single array would be many times the size of the corpus. Instead, suffixes are
partitioned into buckets that keep identical windows together, and each is sorted independently:

1. A window's *anchor* is its minimizer: the fixed-size substring (up to a third of the window) with
   the smallest hash. Identical windows have the same anchor at the same offset, so that pair is the
   bucket key. An anchor that occurs only once can't produce a duplicate and is filtered out.
2. Consecutive windows usually share an anchor and are shuffled as one *piece* of text. Identical
   pieces are aggregated before the shuffle, which collapses large groups of duplicates.
3. Skewed anchors that still have many distinct pieces are split by offset and additional bytes,
   down to single windows if necessary, so no task holds an unbounded bucket.
4. Tasks sort the buckets with ``sort_suffixes`` and emit the windows that match an adjacent one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tenantlake.errors import ParameterError
from tenantlake.llm import spans
from tenantlake.llm.arrays import (
    offsets,
    concat_ranges,
    run_starts,
    splitmix64,
    sliding_min,
)
from tenantlake.llm.frames import get_document_texts, let, stage
from tenantlake.llm.repeats import find_duplicate_fingerprints
from tenantlake.llm.suffix_sort import sort_suffixes

_BYTE_HASHES = splitmix64(np.arange(256))
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 20
_BLOCK_WINDOWS = 1 << (_POSITION_BITS - 1)
_PIECES_PER_SORT = 1024


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, max_pieces: int = 512
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, within or across documents, including overlapping ones. A match
    never crosses a document boundary. ``max_pieces`` caps bucket size without affecting the result.

    Returns one row per document with ``doc_id``, ``n_bytes``, the merged byte ``spans`` that were
    removed, and the remaining bytes in ``kept``, which is binary as a span may end mid-character.

    Null text is treated as empty, and long texts are scanned in full. Rows with a null ``doc_id``
    are dropped, and rows with the same ``doc_id`` are deduplicated by taking the maximum text.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < length <= _BLOCK_WINDOWS:
        raise ParameterError(f"length must be from 1 to {_BLOCK_WINDOWS}")
    texts = get_document_texts(docs)
    pieces_df = _split_skewed_keys(
        _extract_candidate_pieces(texts, length), length, max_pieces
    )
    pieces_df = pieces_df.withColumn("piece", unhex(sha2("bytes", 224)))

    duplicates_df = (
        pieces_df.groupBy("key", "lead", "bytes")
        .agg(count("*").alias("copies"))
        .repartition("key")
        .sortWithinPartitions("key")
        .withColumn("piece", unhex(sha2("bytes", 224)))
        .mapInArrow(
            partial(_find_repeated_windows, length=length),
            "piece binary, first int, last int",
        )
    )
    duplicate_span = spans.span(
        col("start") + col("first"), col("start") + col("last") + length
    )
    removals_df = (
        pieces_df.join(duplicates_df, "piece")
        .groupBy("doc_id")
        .agg(spans.merge_spans(collect_list(duplicate_span)).alias("spans"))
    )
    removed_spans = coalesce("spans", array())
    return texts.join(stage(removals_df, "removals"), "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("spans"),
        spans.remove_spans(col("text"), removed_spans).alias("kept"),
    )


def _extract_candidate_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Extract pieces with a duplicate anchor. ``lead`` is the anchor's offset within the piece."""
    anchor_fn = partial(_find_anchors, length=length)
    shared_anchors_df = find_duplicate_fingerprints(
        texts, anchor_fn, "start int, lead int, size int"
    )
    locations = sort_array(collect_list(struct("start", "key", "lead", "size")))
    locations_df = stage(
        shared_anchors_df.groupBy("doc_id").agg(locations.alias("places")),
        "shared-anchors",
    )

    def slice_pieces(text_bytes: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField(
                "bytes", text_bytes.substr(loc.start + 1, loc.size)
            ),
        )

    exploded_pieces = inline(let(col("text").cast("binary"), slice_pieces))
    return stage(
        texts.join(locations_df, "doc_id")
        .select("doc_id", exploded_pieces)
        .drop("size"),
        "pieces",
    )


def _split_skewed_keys(pieces_df: DataFrame, length: int, max_pieces: int) -> DataFrame:
    """Split keys with more than ``max_pieces`` distinct pieces, preserving all windows."""
    unskewed_dfs = []
    for width in (math.isqrt(length), 1):
        counts_df = pieces_df.groupBy("key").agg(
            count_distinct(xxhash64("bytes")).alias("n")
        )
        skewed_keys_df = stage(
            counts_df.filter(col("n") > max_pieces).select("key"), "crowded-anchors"
        )
        if skewed_keys_df.isEmpty():
            break
        unskewed_dfs.append(pieces_df.join(skewed_keys_df, "key", "left_anti"))
        pieces_df = stage(
            _split_into_bands(
                pieces_df.join(skewed_keys_df, "key", "left_semi"), width, length
            ),
            "pieces",
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces_df)


def _split_into_bands(pieces_df: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces into bands of ``width`` offsets, keyed by the bytes that a band's windows share.

    The window that starts ``i`` bytes into a piece has its anchor at offset ``lead - i``.
    """
    anchor_offset = col("lead")
    piece_bytes = col("bytes")
    min_offset = anchor_offset - (F.length(piece_bytes) - length)
    bands = sequence(
        (min_offset / width).cast("int"), (anchor_offset / width).cast("int")
    )
    band_min = col("band") * width
    band_max = least(anchor_offset, band_min + (width - 1))
    shared_bytes = piece_bytes.substr(
        anchor_offset - band_min + 1, lit(length - width + 1)
    )
    return pieces_df.withColumn("band", explode(bands)).select(
        "doc_id",
        (col("start") + anchor_offset - band_max).alias("start"),
        xxhash64("key", "band", shared_bytes).alias("key"),
        band_max.alias("lead"),
        piece_bytes.substr(
            anchor_offset - band_max + 1,
            band_max - greatest(band_min, min_offset) + length,
        ).alias("bytes"),
    )


def _find_anchors(
    doc_ids: np.ndarray, texts: pa.Array, length: int
) -> dict[str, np.ndarray]:
    """Return one row per run of windows sharing an anchor. Ties go to the leftmost substring."""
    anchor_size = 1 << max(0, (length // 3).bit_length() - 1)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    results = [np.empty((5, 0), np.int64)]
    for doc_id, text in zip(doc_ids, texts.cast(pa.binary()).to_pylist(), strict=True):
        for block_start in range(0, len(text) - length + 1, _BLOCK_WINDOWS):
            block = text[block_start : block_start + _BLOCK_WINDOWS + length - 1]
            hashes = _substring_hashes(block, anchor_size)
            packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
            anchor_pos = (
                sliding_min(packed, length - anchor_size + 1) & position_mask
            ).view(np.int64)
            piece_starts = run_starts(anchor_pos)
            sizes = np.diff(piece_starts, append=len(anchor_pos)) + (length - 1)
            keys = hashes[anchor_pos[piece_starts]].view(np.int64)
            block_doc_ids = np.full(len(piece_starts), doc_id)
            results.append(
                np.array(
                    [
                        keys,
                        block_doc_ids,
                        block_start + piece_starts,
                        anchor_pos[piece_starts] - piece_starts,
                        sizes,
                    ]
                )
            )
    keys, piece_doc_ids, *extra_columns = np.concatenate(results, axis=1)
    start, anchor_offset, size = (column.astype(np.int32) for column in extra_columns)
    return dict(
        key=keys.view(np.uint64),
        doc_id=piece_doc_ids,
        start=start,
        lead=anchor_offset,
        size=size,
    )


def _substring_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the polynomial hash of every ``size``-byte substring. ``size`` must be a power of 2."""
    hashes = _BYTE_HASHES.take(np.frombuffer(text, np.uint8))
    width = 1
    while width < size:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_BASE, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
    return hashes


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows in each piece. Input must be sorted by key."""
    for pieces in _rebatch_by_key(batches):
        piece_bytes = pieces["bytes"].to_pylist()
        piece_offsets = offsets([len(piece) for piece in piece_bytes])
        n_windows = np.diff(piece_offsets) - (length - 1)
        window_starts = concat_ranges(piece_offsets[:-1], n_windows)
        key_idx = np.unique(pieces["key"].to_numpy(), return_inverse=True)[1]
        anchor_pos = piece_offsets[:-1] + pieces["lead"].to_numpy()
        bucket_ids = np.repeat(key_idx * length + anchor_pos, n_windows) - window_starts

        bucket_order = np.argsort(bucket_ids, kind="stable")
        bucket_sizes = np.diff(
            run_starts(bucket_ids[bucket_order]), append=len(bucket_ids)
        )
        suffix_array, lcp = sort_suffixes(
            b"".join(piece_bytes), window_starts[bucket_order], bucket_sizes, length
        )

        is_duplicate = np.zeros(piece_offsets[-1], bool)
        is_duplicate[window_starts] = np.repeat(
            pieces["copies"].to_numpy() > 1, n_windows
        )
        match_idx = np.flatnonzero(lcp == length)
        is_duplicate[suffix_array[match_idx]] = is_duplicate[
            suffix_array[match_idx - 1]
        ] = True

        duplicate_pos = np.flatnonzero(is_duplicate)
        piece_idx = np.searchsorted(piece_offsets, duplicate_pos, "right") - 1
        run_offsets = run_starts(
            duplicate_pos + piece_idx - np.arange(len(duplicate_pos))
        )
        first_window = (
            duplicate_pos[run_offsets] - piece_offsets[piece_idx[run_offsets]]
        )
        last_window = first_window + np.diff(run_offsets, append=len(duplicate_pos)) - 1
        yield pa.record_batch(
            {
                "piece": pieces["piece"].take(piece_idx[run_offsets]),
                "first": first_window.astype(np.int32),
                "last": last_window.astype(np.int32),
            }
        )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted rows into small batches, keeping all rows for a key in the same batch."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _PIECES_PER_SORT):
            rows = pa.concat_batches([*pending, batch.slice(start, _PIECES_PER_SORT)])
            last_key_start = int(run_starts(rows["key"].to_numpy())[-1])
            pending = [rows.slice(last_key_start)]
            if last_key_start:
                yield rows.slice(0, last_key_start)
    yield from pending
