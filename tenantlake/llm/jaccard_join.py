"""Exact Jaccard self-join on word shingles, returning connected components of similar documents.

1. Deduplicate identical shingle sets to one representative, so duplicates add no further cost.
2. Generate candidates from representatives that share a PartEnum signature. Each uses its spare
   groups to drop its most frequent signatures, so shared boilerplate produces no candidates.
3. Compare every candidate with the pivot (minimum doc_id) of each of its signatures. This connects
   most of a near-duplicate cluster at linear cost.
4. Compare only minority documents, those outside a signature's largest component, with the rest of
   that signature's documents. Skipped pairs are already connected, so no required edge is lost.
5. When there are many minority documents, first count how many of each one's shingles occur in
   another component. This upper bound on overlap prunes near misses without any comparison.

Comparisons run in tiles, each pairing two bounded blocks of documents and emitting a spanning
forest of the edges found. No task holds all documents of a signature, and no step materialises all
pairs in a cluster. However, the cost of step 4 grows with the cluster size times the number of
minority documents remaining after step 5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tenantlake.errors import ParameterError
from tenantlake.llm.arrays import iter_document_slices, offsets
from tenantlake.llm.components import connected_components, relabel_with_roots
from tenantlake.llm.frames import get_document_texts, deduplicate_by_key, stage, uniform
from tenantlake.llm.partenum import SignatureScheme, shingle_sets
from tenantlake.llm.repeats import find_duplicate_fingerprints
from tenantlake.operators.keyed import join_per_key, union_all

# Per-document overhead added to the shingle count when sizing blocks, to limit the number of tiny
# documents in a tile.
_ROW_WEIGHT = 64

# The signature count grows with the tolerance (100 - percent). Splitting the size bands into one
# pass per this many percentage points keeps each shuffle at about 1.5 times the size of the texts.
_TOLERANCE_PER_PASS = 15


def similarity_classes(
    docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = 150_000
) -> DataFrame:
    """Cluster documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum
    doc_id in its connected component. Shingles come from ``shingle_sets`` and are compared by their
    64-bit hashes. ``block_shingles`` bounds task memory and doesn't affect the result.

    Texts that are null or have no words match nothing, and long texts are not truncated. Rows with
    a null doc_id are dropped, and duplicate doc_ids are deduplicated by keeping the maximum text.
    Other columns are ignored, and empty input returns no rows.
    """
    profiles, postings, sets = _generate_candidates(docs, words, percent)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _Tile(tile, percent).spanning_links()

    def find_edges(probes: DataFrame, members: DataFrame) -> DataFrame:
        tiles = _tiles(sets, probes, members, percent, block_shingles)
        return tiles.applyInArrow(compare_tile, "a long, b long")

    roots = connected_components(
        find_edges(_with_max_overlap(postings.filter("doc_id = pivot")), postings)
    )
    unresolved = _get_unresolved_postings(postings, roots, block_shingles)
    if not unresolved.isEmpty():
        roots = connected_components(
            find_edges(_get_minority_postings(unresolved, sets), unresolved), roots
        )
    return relabel_with_roots(profiles.drop("spare"), "component_id", roots)


def link_counts(
    docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = 150_000
) -> DataFrame:
    """Count each document's direct matches as ``n_links``, including exact duplicates.

    Matching and edge cases follow ``similarity_classes``. Pairs are never emitted, but every
    candidate pair of distinct sets must be compared, so the cost is quadratic in the number of
    distinct sets in a cluster.
    """
    profiles, postings, sets = _generate_candidates(docs, words, percent)
    representative = col("component_id").alias("doc_id")
    copy_counts = profiles.groupBy(representative).agg(count("*").alias("copies"))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _Tile(tile, percent).similar_copies()

    weighted_sets = sets.join(copy_counts, "doc_id")
    tiles = _tiles(
        weighted_sets, _with_max_overlap(postings), postings, percent, block_shingles
    )
    totals = (
        tiles.applyInArrow(compare_tile, "doc_id long, copies long")
        .unionByName(copy_counts)
        .groupBy(col("doc_id").alias("component_id"))
        .agg((F.sum("copies") - 1).alias("n_links"))
    )
    return join_per_key(profiles, totals, ["component_id"]).select("doc_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one full row, with the minimum doc_id, per ``similarity_classes`` component."""
    representatives = similarity_classes(docs, words, percent).filter(
        "doc_id = component_id"
    )
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    kept_ids = representatives.select(col("doc_id").alias("kept_id"))
    return unique_docs.join(
        kept_ids, unique_docs["doc_id"] == kept_ids["kept_id"], "left_semi"
    )


def _generate_candidates(
    docs: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return profiles for all documents, plus postings and shingle sets for the candidates."""
    if words < 1 or not 0 < percent <= 100:
        raise ParameterError("words must be positive, and percent from 1 to 100")
    texts = get_document_texts(docs)
    scheme = SignatureScheme(percent)
    profiles = _build_profiles(texts, words, scheme)
    postings = _candidate_postings(
        texts, profiles.filter("doc_id = component_id"), words, scheme
    )
    candidate_texts = texts.join(postings.select("doc_id").distinct(), "doc_id")
    sets = candidate_texts.mapInArrow(
        partial(_compute_shingle_batches, words=words),
        "doc_id long, shingles array<long>",
    )
    return profiles, postings, stage(sets, "shingle-sets")


def _build_profiles(texts: DataFrame, words: int, scheme: SignatureScheme) -> DataFrame:
    """Compute each document's set size, spare groups and the minimum doc_id with the same set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text_slice in iter_document_slices(batches):
            sets = shingle_sets(text_slice, words)
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            spare = np.column_stack(
                [scheme.spare_groups(sizes, upper) for upper in (0, 1)]
            )
            digests = [xxh3_128_digest(shingles) for shingles in sets]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_shingles": sizes,
                    "spare": spare.tolist(),
                    "digest": digests,
                }
            )

    schema = "doc_id long, n_shingles long, spare array<long>, digest binary"
    set_digests = stage(texts.mapInArrow(compute_digests, schema), "set-digests")
    min_ids = (
        set_digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    profiles = join_per_key(set_digests, min_ids, ["digest"]).select(
        "doc_id",
        "n_shingles",
        coalesce("first", "doc_id").alias("component_id"),
        "spare",
    )
    return stage(profiles, "set-profiles")


def _candidate_postings(
    texts: DataFrame, representatives: DataFrame, words: int, scheme: SignatureScheme
) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``n_shingles`` for the signatures that produce candidates.

    Each document keeps signatures up to a frequency cutoff, set by the groups it can't drop as
    spare. For two similar documents, the one with the lower cutoff shares a signature within that
    cutoff with the other, so both keep it. ``pivot`` is the minimum doc_id for a signature.
    """

    def compute_signatures(
        bands: slice, doc_ids: np.ndarray, text_slice: pa.Array
    ) -> dict[str, np.ndarray]:
        keys, doc_indices, slots = scheme.signatures(
            shingle_sets(text_slice, words), bands
        )
        return {"key": keys, "doc_id": doc_ids[doc_indices], "slot": slots}

    def find_shared_signatures(bands: slice) -> DataFrame:
        duplicates = find_duplicate_fingerprints(
            texts, partial(compute_signatures, bands), "slot int"
        )
        return stage(
            duplicates.join(representatives, "doc_id", "left_semi"), "shared-signatures"
        )

    n_passes = max(1, math.ceil((100 - scheme.percent) / _TOLERANCE_PER_PASS))
    shared = union_all(
        find_shared_signatures(slice(i, None, n_passes)) for i in range(n_passes)
    )
    counts = shared.groupBy("key").agg(count("*").alias("n")).filter("n > 1")
    signature = struct("n", "key", "slot")
    by_band = (
        join_per_key(shared, counts, ["key"], "inner")
        .groupBy("doc_id", (col("slot") % 2).alias("upper"))
        .agg(sort_array(collect_list(signature), asc=False).alias("signatures"))
        .join(representatives, "doc_id")
    )
    slots = col("signatures.slot")
    cutoff_slot = get(array_distinct(slots), col("spare")[col("upper")].cast("int"))
    required_keys = F.slice(
        "signatures.key", array_position(slots, cutoff_slot), size(slots)
    )
    postings = by_band.select(
        explode(required_keys).alias("key"), "doc_id", "n_shingles"
    )
    postings = stage(postings, "rare-signatures")
    pivots = postings.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("n")
    )
    return stage(
        join_per_key(postings, pivots.filter("n > 1").drop("n"), ["key"], "inner"),
        "candidates",
    )


def _get_unresolved_postings(
    postings: DataFrame, roots: DataFrame, block_shingles: int
) -> DataFrame:
    """Return postings, with their ``root``, for signatures that still span multiple components.

    ``is_stray`` flags minority postings, those outside the signature's largest component.
    ``is_crowded`` flags signatures whose minority postings exceed one block.
    """
    labelled = relabel_with_roots(
        postings.withColumn("root", col("doc_id")), "root", roots
    )
    weight = F.sum(col("n_shingles") + _ROW_WEIGHT).alias("weight")
    component_weights = labelled.groupBy("key", "root").agg(weight)
    signatures = component_weights.groupBy("key").agg(
        max_by("root", struct("weight", "root")).alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("astray"),
    )
    unresolved = join_per_key(
        labelled, signatures.filter("astray > 0"), ["key"], "inner"
    ).select(
        *labelled.columns,
        (col("root") != col("largest")).alias("is_stray"),
        (col("astray") > block_shingles).alias("is_crowded"),
    )
    return stage(unresolved, "undecided")


def _get_minority_postings(unresolved: DataFrame, sets: DataFrame) -> DataFrame:
    """Return minority postings with ``shareable``, an upper bound on cross-component overlap.

    Shingles are only counted for documents under hot signature keys (``is_crowded``), since tiles
    handle the rest at linear cost. A count is a valid bound only for signatures whose documents
    were all included in the counting.
    """
    minority = unresolved.filter("is_stray")
    if unresolved.filter("is_crowded").isEmpty():
        return _with_max_overlap(minority)
    flags = (bool_or(name).alias(name) for name in ("is_stray", "is_crowded"))
    hot_key_docs = stage(
        unresolved.groupBy("doc_id", "root").agg(*flags).filter("is_crowded"), "crowd"
    )
    exploded = hot_key_docs.join(sets, "doc_id").select(
        *hot_key_docs.columns, explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("in_several")
    )
    shared = join_per_key(
        exploded.filter("is_stray"),
        shingle_flags.filter("in_several"),
        ["shingle"],
        "inner",
    )
    overlap_counts = minority.join(
        shared.groupBy("doc_id").count(), "doc_id", "left"
    ).fillna(0, "count")

    uncounted_postings = unresolved.join(hot_key_docs, "doc_id", "left_anti")
    incomplete_keys = uncounted_postings.select(
        "key", lit(True).alias("is_open")
    ).distinct()
    max_overlap = when(col("is_open"), col("n_shingles")).otherwise(col("count"))
    return join_per_key(overlap_counts, incomplete_keys, ["key"]).withColumn(
        "shareable", max_overlap
    )


def _with_max_overlap(postings: DataFrame) -> DataFrame:
    """Turn ``postings`` into probes whose overlap bound is their full shingle count."""
    return postings.withColumn("shareable", col("n_shingles"))


def _tiles(
    sets: DataFrame,
    probes: DataFrame,
    members: DataFrame,
    percent: int,
    block_shingles: int,
) -> GroupedData:
    """Group sets into tiles that pair each probe once with each candidate passing the size filter.

    A probe's ``size`` is the largest set size it can match, given its ``shareable`` overlap bound.
    """
    n_shingles = col("n_shingles")
    max_overlap = col("shareable")
    max_match_size = floor((100 + percent) * max_overlap / percent) - n_shingles
    viable_probes = probes.filter(100 * max_overlap >= percent * n_shingles)
    sides = {
        "probe": _assign_blocks(
            viable_probes.withColumn("size", max_match_size), block_shingles
        ),
        "member": _assign_blocks(
            members.withColumn("size", n_shingles), block_shingles
        ),
    }

    def assign_tiles(
        side: str, other: str, bound: Column, size_filter: str
    ) -> DataFrame:
        blocks = (
            sides[other]
            .groupBy("key", col("block").alias(other))
            .agg(bound.alias("bound"))
        )
        is_probe = lit(side == "probe").alias("is_probe")
        joined = (
            sides[side]
            .withColumnRenamed("block", side)
            .join(blocks, "key")
            .filter(size_filter)
        )
        return joined.select("probe", "member", is_probe, "doc_id")

    probe_rows = assign_tiles("probe", "member", F.min("size"), "size >= bound")
    member_rows = assign_tiles("member", "probe", F.max("size"), "size <= bound")
    return (
        probe_rows.unionByName(member_rows)
        .distinct()
        .join(sets, "doc_id")
        .groupBy("probe", "member")
    )


def _assign_blocks(postings: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``key``, ``size``, ``doc_id`` and a ``block`` assigned by pivot and similar size."""
    doc_postings = postings.groupBy("doc_id").agg(
        F.min("pivot").alias("home"),
        F.min("size").alias("size"),
        (F.max("n_shingles") + _ROW_WEIGHT).alias("weight"),
        collect_list(struct("key", "size")).alias("postings"),
    )
    # Pre-aggregate so the window has one row per distinct size, however many documents a pivot has.
    size_weights = doc_postings.groupBy("home", "size").agg(
        F.sum("weight").alias("extent")
    )
    running_totals = size_weights.withColumn(
        "end", F.sum("extent").over(Window.partitionBy("home").orderBy("size"))
    )
    position = col("end") - col("extent") * uniform(col("doc_id"))
    block = xxhash64("home", ceil(position / block_shingles)).alias("block")
    joined = join_per_key(doc_postings, running_totals, ["home", "size"])
    return stage(joined.select(inline("postings"), "doc_id", block), "blocks")


def _compute_shingle_batches(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, text_slice in iter_document_slices(batches):
        sets = shingle_sets(text_slice, words)
        list_offsets = offsets([len(shingle_set) for shingle_set in sets]).astype(
            np.int32
        )
        shingles = pa.ListArray.from_arrays(
            list_offsets, np.concatenate(sets).view(np.int64)
        )
        yield pa.record_batch({"doc_id": doc_ids, "shingles": shingles})


class _Tile:
    """The shingle sets for one block of probes and one block of members.

    Members are delta-encoded against the *core*, the shingles present in a majority of them. The
    cost of comparing with a near-duplicate therefore scales with its edits rather than its length.
    """

    def __init__(self, rows: pa.Table, percent: int) -> None:
        self._rows, self._percent = rows, percent
        self._doc_ids, self._nodes = np.unique(
            rows["doc_id"].to_numpy(), return_inverse=True
        )
        is_probe = rows["is_probe"].to_numpy()
        shingle_lists = rows["shingles"].combine_chunks()
        self._probes = np.flatnonzero(is_probe)
        self._members = np.flatnonzero(~is_probe)
        self._sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        self._bounds = offsets(self._sizes)
        self._shingles = (
            shingle_lists.flatten()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        self._marks = np.zeros(len(self._shingles), bool)

        member_shingles = self._shingles[np.repeat(~is_probe, self._sizes)]
        member_indices = np.repeat(
            np.arange(len(self._members)), self._sizes[self._members]
        )
        self._in_core = 2 * np.bincount(
            member_shingles, minlength=len(self._marks)
        ) > len(self._members)
        core = np.flatnonzero(self._in_core)
        is_extra = ~self._in_core[member_shingles]
        is_missing = np.ones((len(self._members), len(core)), bool)
        is_missing[
            member_indices[~is_extra],
            np.cumsum(self._in_core)[member_shingles[~is_extra]] - 1,
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        self._extra = (member_indices[is_extra], member_shingles[is_extra])
        self._missing = (missing_rows, core[missing_cols])

    def spanning_links(self) -> pa.Table:
        """Return edges from each document to the minimum doc_id reachable within the tile."""
        nodes = self._nodes
        labels = np.arange(len(self._doc_ids))
        for probe in self._probes:
            if (labels[nodes[self._members]] != labels[nodes[probe]]).any():
                labels_to_merge = labels[nodes[np.append(self._similar(probe), probe)]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table(
            {"a": self._doc_ids[non_roots], "b": self._doc_ids[labels[non_roots]]}
        )

    def similar_copies(self) -> pa.Table:
        """Sum ``copies`` over the members that match each probe, excluding the probe itself."""
        copies = self._rows["copies"].to_numpy()
        sums = [copies[self._similar(probe)].sum() for probe in self._probes]
        return pa.table(
            {"doc_id": self._doc_ids[self._nodes[self._probes]], "copies": sums}
        )

    def _similar(self, probe: int) -> np.ndarray:
        probe_shingles = self._shingles[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self._sizes[self._members]
        self._marks[probe_shingles] = True
        n_extra, n_missing = (
            np.bincount(members[self._marks[shingles]], minlength=len(sizes))
            for members, shingles in (self._extra, self._missing)
        )
        self._marks[probe_shingles] = False
        overlap = np.count_nonzero(self._in_core[probe_shingles]) + n_extra - n_missing
        is_match = 100 * overlap >= self._percent * (
            self._sizes[probe] + sizes - overlap
        )
        return self._members[
            is_match & (self._nodes[self._members] != self._nodes[probe])
        ]
