"""Word shingles and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands. Within
a band, similar sets differ in at most k elements. The shingle domain is hash-partitioned into more
than k / 2 *groups* of three *parts*, so some group has at most one difference, and two of its
three parts are equal. Each subset of two parts is a signature, so similar sets share at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tenantlake.llm.arrays import (
    offsets,
    concat_ranges,
    run_starts,
    splitmix64,
    split_words,
)

PARTS = 3
DIFFERENCES = 1
SUBSETS = list(combinations(range(PARTS), PARTS - DIFFERENCES))

# Even the largest set in a band gets one spare group per this many required groups.
GROUPS_PER_SPARE = 6
BAND_GROWTH_PERCENT = 150
SMALL_SET = 64


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``words`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``words`` words
    yields one shingle, and a text with no words yields none.
    """
    vocab, token_ids, text_offsets = split_words(pc.ascii_lower(texts))
    vocab_words = vocab.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_words), np.uint64, len(vocab_words)
    )
    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.insert(
        word_hashes[token_ids], np.repeat(text_offsets[1:], words - 1), 0
    )
    shingles = np.zeros(len(padded) - (words - 1), np.uint64)
    for shift in range(words):
        shingles *= np.uint64(0xBF58476D1CE4E5B9)
        shingles += padded[shift : shift + len(shingles)]
    shingles = splitmix64(shingles)
    n_words = np.diff(text_offsets)
    starts = text_offsets[:-1] + np.arange(len(texts)) * (words - 1)
    ends = starts + np.maximum(n_words - (words - 1), n_words > 0)
    sorted_hashes = (
        np.sort(shingles[start:end]) for start, end in zip(starts, ends, strict=True)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


@dataclass(frozen=True)
class SignatureScheme:
    """PartEnum scheme: distinct sets with Jaccard similarity >= ``percent`` share a signature."""

    percent: int

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band."""
        max_sizes = [1]
        while max_sizes[-1] < 1 << 40:
            max_match_size = max_sizes[-1] * 100 // self.percent
            max_sizes.append(
                max(
                    max_sizes[-1] + 1,
                    max_match_size,
                    max_sizes[-1] * BAND_GROWTH_PERCENT // 100,
                )
            )
        return np.array(max_sizes)

    def spare_groups(self, sizes: np.ndarray, band_offset: int) -> np.ndarray:
        """Return how many groups each set can skip in its own band (offset 0) or the next (1).

        Whichever groups are skipped, every similar set still shares a signature in a remaining one.
        """
        max_sizes = self.band_tops[np.searchsorted(self.band_tops, sizes) + band_offset]
        max_match_sizes = np.minimum(max_sizes, sizes * 100 // self.percent)
        return self._groups(max_sizes) - self._needed_groups(sizes + max_match_sizes)

    def signatures(
        self, sets: list[np.ndarray], bands: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, set index and slot of every signature in ``bands``.

        The slot is twice the signature's group index, plus 1 in the set's upper band. Sets so small
        that only an identical set can meet the threshold have no signatures.
        """
        sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
        band = np.searchsorted(self.band_tops, sizes)
        max_match_sizes = sizes * 100 // self.percent
        target_bands = np.arange(len(self.band_tops))[bands]
        results = []
        for band_offset, cutoff in enumerate((sizes, self.band_tops[band])):
            selected = np.flatnonzero(
                (max_match_sizes > cutoff) & np.isin(band + band_offset, target_bands)
            )
            shingles = np.concatenate(
                [np.empty(0, np.uint64), *(sets[i] for i in selected)]
            )
            keys, set_idx, groups = self._in_band(
                shingles, sizes[selected], band[selected] + band_offset
            )
            results.append(
                (keys, selected[set_idx], (2 * groups + band_offset).astype(np.int32))
            )
        return tuple(np.concatenate(chunks) for chunks in zip(*results, strict=True))

    def _needed_groups(self, combined_sizes: np.ndarray) -> np.ndarray:
        max_differences = combined_sizes * (100 - self.percent) // (100 + self.percent)
        return max_differences // (DIFFERENCES + 1) + 1

    def _groups(self, max_sizes: np.ndarray) -> np.ndarray:
        n_required = self._needed_groups(2 * max_sizes)
        return n_required + n_required // GROUPS_PER_SPARE

    def _in_band(
        self, shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_groups = self._groups(self.band_tops[bands])
        set_idx = np.repeat(np.arange(len(sizes)), n_groups)
        group_idx = concat_ranges(0, n_groups)
        high_bits = (shingles >> np.uint64(33)).view(np.int64)
        part_idx = high_bits * np.repeat(n_groups * PARTS, sizes) >> 31
        part_idx += np.repeat(offsets(n_groups)[:-1] * PARTS, sizes)

        # A part's hash is the sum of its shingles, which are contiguous because they are sorted.
        part_hashes = np.zeros(len(set_idx) * PARTS, np.uint64)
        part_starts = run_starts(part_idx)
        part_hashes[part_idx[part_starts]] = np.add.reduceat(shingles, part_starts)
        part_hashes = part_hashes.reshape(-1, PARTS)
        subset_hashes = np.column_stack(
            [sum(part_hashes[:, i] for i in subset) for subset in SUBSETS]
        ).ravel()
        subset_ids = ((bands[set_idx] << 40) + group_idx)[:, None] * len(
            SUBSETS
        ) + np.arange(len(SUBSETS))
        keys = subset_hashes + splitmix64(subset_ids.ravel())
        set_idx = np.repeat(set_idx, len(SUBSETS))
        group_idx = np.repeat(group_idx, len(SUBSETS))

        # Unrelated small sets would collide on empty subsets, so apply prefix filtering: similar
        # sets also share a prefix shingle, and each empty subset gets a signature per such shingle.
        is_empty = (subset_hashes == 0) & (self.band_tops[bands] <= SMALL_SET)[set_idx]
        empty_idx = np.flatnonzero(is_empty)
        nonempty_idx = np.flatnonzero(~is_empty)
        prefix_lengths = sizes[set_idx[empty_idx]] * (100 - self.percent) // 100 + 1
        rows = np.concatenate([nonempty_idx, np.repeat(empty_idx, prefix_lengths)])
        keys = keys[rows]
        keys[len(nonempty_idx) :] += shingles[
            concat_ranges(offsets(sizes)[set_idx[empty_idx]], prefix_lengths)
        ]
        return keys, set_idx[rows], group_idx[rows]
