"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tenantlake.llm.arrays import offsets, concat_ranges

BITS = 64
SUBSTRINGS = 4
_KEYS_PER_TABLE = 1 << (BITS // SUBSTRINGS)


def learn_rotation(vectors: np.ndarray, iterations: int = 30) -> np.ndarray:
    """Learn the rotation that best aligns the normalised vectors with binary hypercube vertices.

    Uses iterative quantisation (Gong and Lazebnik, 2011), which alternates between taking signs
    and solving an orthogonal Procrustes problem. Vectors aren't centred, so angles remain
    meaningful for inner products.
    """
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    target = np.random.default_rng(0).normal(size=(vectors.shape[1], BITS))
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = unit_vectors.T @ np.sign(unit_vectors @ rotation)
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Pack the signs of each rotated vector into a 64-bit integer."""
    return np.packbits(vectors @ rotation > 0, axis=1).view("<i8").ravel()


class MultiIndex:
    """An index with one table per 16-bit code substring, mapping its values to row indices."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes.view(np.uint64)
        self._tables = [
            (
                np.argsort(keys, kind="stable"),
                offsets(np.bincount(keys, minlength=_KEYS_PER_TABLE)),
            )
            for keys in codes.view(np.uint16).reshape(-1, SUBSTRINGS).T
        ]
        bit_counts = np.bitwise_count(np.arange(_KEYS_PER_TABLE))
        self._flips = [
            np.flatnonzero(bit_counts == n) for n in range(BITS // SUBSTRINGS + 1)
        ]

    def rings(self, code: np.int64) -> Iterator[np.ndarray]:
        """Lazily yield the row indices at Hamming distance 0, 1, 2, ... from ``code``.

        Step ``r`` probes table ``r % 4`` for keys that differ in ``r // 4`` bits. By the pigeonhole
        principle, any code not found in steps 0 to ``r`` differs in more than ``r`` bits, so the
        result for each distance is complete when it is yielded.
        """
        query_code = np.array([code]).view(np.uint64)
        unseen = np.ones(len(self._codes), bool)
        rows = np.empty(0, np.intp)
        distances = np.empty(0, np.uint8)
        for radius in range(BITS + 1):
            n_flips, table_index = divmod(radius, SUBSTRINGS)
            postings, bucket_offsets = self._tables[table_index]
            keys = self._flips[n_flips] ^ query_code.view(np.uint16)[table_index]
            starts = bucket_offsets[keys]
            candidates = postings[
                concat_ranges(starts, bucket_offsets[keys + 1] - starts)
            ]
            candidates = candidates[unseen[candidates]]
            unseen[candidates] = False
            rows = np.concatenate([rows, candidates])
            distances = np.concatenate(
                [distances, np.bitwise_count(self._codes[candidates] ^ query_code)]
            )
            yield rows[distances == radius]
