"""Batch encoding with a ``tokenizers`` file, caching the token ids of previously seen words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tenantlake.llm.arrays import (
    offsets,
    concat_ranges,
    release_memory,
    run_starts,
    slice_by_bytes,
    split_words,
)

REMEMBERED_WORDS = 1_500_000
MAX_CACHE_BYTES = 48 << 20

_SEPARATOR = "\n"
_PROBE_TEXT = " It's  4 o'clock,\tthe café\r\nis open .\x0b日本 語\x0c"


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A tokenizer that drops whitespace encodes words independently of context, so each distinct word
    is encoded once and cached. Punctuation is cached separately where the tokenizer would split it
    off anyway. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._by_word = self._drops_white_space()
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._marks = [
            ord(mark) for mark in string.punctuation if self._splits_before(mark)
        ]
        self._id_type = np.min_scalar_type(self.largest_id)
        self._words = pa.chunked_array([], pa.binary())
        self._ids = np.empty(0, self._id_type)
        self._bounds = np.zeros(1, np.int32)
        release_memory()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each non-null text. Invalid UTF-8 is replaced with U+FFFD."""
        if not self._by_word:
            return (
                np.array(self._plain(text), self._id_type)
                for text in _decode_texts(texts)
            )
        distinct_words, word_indices, text_offsets = split_words(texts)
        release_memory()
        segments = self._halves(distinct_words)
        cache_indices = self._remember(segments.dictionary)[segments.indices.to_numpy()]
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        ids = self._ids[concat_ranges(starts, lengths)]
        token_offsets = offsets(lengths)[::2].copy()
        token_counts = np.diff(token_offsets)
        indices_by_text = (
            np.split(word_indices, text_offsets[1:-1]) if len(texts) else []
        )
        return (
            ids[concat_ranges(token_offsets[idx], token_counts[idx])]
            for idx in indices_by_text
        )

    def _halves(self, words: pa.Array) -> pa.DictionaryArray:
        """Split each word in two at the first punctuation mark after a letter, or else at its end."""
        _, offsets_buffer, data_buffer = words.buffers()
        word_offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
        data = np.frombuffer(data_buffer, np.uint8, word_offsets[-1])
        split_offsets = np.repeat(word_offsets, 2)[1:]
        mark_offsets = (
            np.flatnonzero(np.isin(np.arange(256), self._marks)[data[1:]]) + 1
        )
        mark_offsets = mark_offsets[
            np.isin(data[mark_offsets - 1], list(string.ascii_letters.encode()))
        ]
        word_indices = np.searchsorted(word_offsets, mark_offsets, "right") - 1
        first_marks = run_starts(word_indices)
        split_offsets[2 * word_indices[first_marks] + 1] = mark_offsets[first_marks]
        buffers = [None, pa.py_buffer(split_offsets), data_buffer]
        return pa.Array.from_buffers(
            pa.binary(), 2 * len(words), buffers
        ).dictionary_encode()

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_white_space(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        return self._plain(_PROBE_TEXT) == [
            i for word in _PROBE_TEXT.split() for i in self._plain(word)
        ]

    def _splits_before(self, mark: str) -> bool:
        """Return whether the tokenizer always splits between a letter and a following ``mark``."""
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            pre_tokenizer is not None
            and not any(
                mark in token.content or token.single_word
                for token in added_tokens.values()
            )
            and all(
                pre_tokenizer.pre_tokenize_str(f"ab{mark}{x}")[0][1] == (0, 2)
                for x in ("", "s", "1")
            )
            and self._plain(f"ab{mark}s") == self._plain("ab") + self._plain(f"{mark}s")
        )

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every word."""
        while (
            len(self._words) > REMEMBERED_WORDS or self._words.nbytes > MAX_CACHE_BYTES
        ):
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._ids = self._ids[: self._bounds[-1]]
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        chunks = (
            _SEPARATOR.join([*_decode_texts(new_words[rows]), ""])
            for rows in slice_by_bytes(new_words, 4096)
        )
        ids = np.fromiter(chain.from_iterable(map(self._plain, chunks)), np.uint32)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        end_offsets = (
            len(self._ids) + np.flatnonzero(is_separator) - np.arange(len(new_words))
        )
        self._words = pa.chunked_array([*self._words.chunks, new_words])
        self._bounds = np.concatenate([self._bounds, end_offsets.astype(np.int32)])
        self._ids = np.concatenate(
            [self._ids, ids[~is_separator].astype(self._id_type)]
        )
        return cache_indices


def _decode_texts(texts: pa.Array) -> list[str]:
    raw = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]
