"""Suffix merge sort that compares polynomial prefix hashes instead of bytes.

The longest common prefix (LCP) of two suffixes is found by binary search over their prefix hashes,
and the next byte determines their order. All merges at a level are vectorised. The result is then
verified against the raw bytes, and a hash collision triggers a retry with a new base.
"""

from __future__ import annotations

import random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tenantlake.llm.arrays import concat_ranges

MODULUS = (1 << 31) - 1

_VERIFIED_BYTES = 2 << 20


def sort_suffixes(
    text: bytes,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of suffixes of ``text`` by their first ``depth`` bytes.

    ``starts`` holds the suffix offsets grouped by bucket, and ``bucket_sizes`` the number of
    suffixes in each bucket. Every suffix must be at least ``depth`` bytes long.
    Returns the suffix array and the LCP array: the length of the prefix, capped at ``depth``, that
    each entry shares with the previous entry in its bucket.
    """
    data = np.frombuffer(text + b"\0", np.uint8)
    ranks = concat_ranges(0, bucket_sizes)
    entry_bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    non_first_idx = np.flatnonzero(ranks)
    rng = random.Random(len(text))
    while True:
        hashes = _PrefixHashes(data, depth, rng.randrange(256, modulus), modulus)
        suffix_array, width = starts.copy(), 1
        while (unsorted := np.flatnonzero(entry_bucket_sizes > width)).size:
            suffix_array[unsorted] = _merge_runs(
                suffix_array[unsorted], ranks[unsorted], width, hashes
            )
            width *= 2
        lcp = np.zeros(len(suffix_array), np.int64)
        lcp[non_first_idx] = hashes.extension(
            suffix_array[non_first_idx - 1], suffix_array[non_first_idx]
        )
        if _verified(
            data,
            suffix_array[non_first_idx - 1],
            suffix_array[non_first_idx],
            lcp[non_first_idx],
            depth,
        ):
            return suffix_array, lcp


class _PrefixHashes:
    """Prefix sums of ``byte * base ** position``, used to compute the hash of any substring."""

    def __init__(self, data: np.ndarray, depth: int, base: int, modulus: int) -> None:
        self._data = data
        self._depth = depth
        self._modulus = modulus
        powers = np.ones(1, np.int64)
        while len(powers) < len(data):
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), modulus) % modulus]
            )
        self._powers = powers[: len(data)]
        self._sums = np.concatenate(
            [[0], np.cumsum(self._powers * data % modulus) % modulus]
        )

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, as determined by comparing prefix hashes."""
        sums, modulus = self._sums, self._modulus
        prefix_a = sums[a]
        prefix_b = sums[b]
        power_a = self._powers[a]
        power_b = self._powers[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            probe = np.minimum(lcp + (1 << bit), self._depth)
            diff = (sums[a + probe] - prefix_a) * power_b - (
                sums[b + probe] - prefix_b
            ) * power_a
            lcp = np.where(diff // modulus * modulus == diff, probe, lcp)
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``a`` sorts at or before the corresponding one in ``b``."""
        lcp = self.extension(a, b)
        return (lcp == self._depth) | (self._data[a + lcp] <= self._data[b + lcp])


def _merge_runs(
    suffix_array: np.ndarray, ranks: np.ndarray, width: int, hashes: _PrefixHashes
) -> np.ndarray:
    """Merge pairs of sorted runs of length ``width`` by binary insertion into the left run."""
    is_right = ranks & width != 0
    right_idx = np.flatnonzero(is_right)
    low = right_idx - ranks[right_idx] % (2 * width)
    right_start = low + width
    high = right_start.copy()
    while (active := np.flatnonzero(low < high)).size:
        mid = (low[active] + high[active]) // 2
        is_after = hashes.in_order(suffix_array[mid], suffix_array[right_idx[active]])
        low[active[is_after]] = mid[is_after] + 1
        high[active[~is_after]] = mid[~is_after]
    # The running maximum keeps the result a permutation even if a hash collision corrupts a search.
    target_idx = np.maximum.accumulate(low) + right_idx - right_start
    merged = np.full(len(suffix_array), -1)
    merged[target_idx] = suffix_array[right_idx]
    merged[merged < 0] = suffix_array[~is_right]
    return merged


def _verified(
    data: np.ndarray, a: np.ndarray, b: np.ndarray, lcp: np.ndarray, depth: int
) -> bool:
    """Check the order and LCP lengths of adjacent suffixes against the raw bytes."""
    batch_size = max(1, _VERIFIED_BYTES // depth)
    for start in range(0, len(a), batch_size):
        rows = slice(start, start + batch_size)
        prefixes = sliding_window_view(data, depth)
        mismatch = prefixes[a[rows]] != prefixes[b[rows]]
        if (
            np.where(mismatch.any(axis=1), mismatch.argmax(axis=1), depth) != lcp[rows]
        ).any():
            return False
    return bool(((lcp == depth) | (data[a + lcp] < data[b + lcp])).all())
