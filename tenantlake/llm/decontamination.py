"""Find benchmark passages in documents with an Aho-Corasick automaton, without a shuffle.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and words are
runs of ASCII letters, digits and non-ASCII characters. The automaton holds every word n-gram of
every question and answer, so one scan finds all matches, regardless of case and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, lit
from pyspark.sql.pandas.types import from_arrow_type

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import quoted_col
from tenantlake.llm.frames import stage

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    text_columns: Sequence[str] = ("text",),
    output: str = "contamination",
    automaton_bytes: int = 4_000_000,
) -> DataFrame:
    """Add a struct column ``output`` with the fields ``n_words``, ``spans`` and ``item_ids``.

    An n-gram is a window of ``ngram_size`` words from one of an item's ``text_columns``, or the
    whole text if it is shorter. A span is a maximal run of document words covered by matching
    n-grams: the word range ``[first_word, end_word)``, or the character range ``[start, end)`` of
    the original text. ``item_ids`` lists the matched items, sorted as strings.

    The broadcast automaton holds at most ``automaton_bytes`` of n-grams, and a worker needs about
    50 times that in memory. A larger benchmark is matched in several passes, with the same result.

    Null text has no words, and long texts are not truncated. Duplicate documents each get a result,
    regardless of doc_id, and duplicate items count once. An item with a null id still matches but
    isn't listed. An existing ``output`` column is overwritten. Either table may be empty.
    """
    if ngram_size < 1:
        raise ParameterError("window must be positive")
    texts = explode(array(*(quoted_col(name).cast("binary") for name in text_columns)))
    items = benchmark.select(col("item_id").cast("string"), texts).toLocalIterator()
    prior_matches = lit(None).cast(from_arrow_type(_MATCHES_TYPE))
    for pass_index, automaton in enumerate(
        _build_automata(items, ngram_size, automaton_bytes)
    ):
        if pass_index:
            docs = stage(docs, "contamination")
            prior_matches = quoted_col(output)
        docs = docs.withColumn(
            output, _scan(docs.sparkSession, automaton, prior_matches)
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    existing = {name.lower() for name in docs.columns}
    output = next(
        name for name in map("contamination_{}".format, count()) if name not in existing
    )
    annotated = find_contamination(docs, benchmark, ngram_size, output=output)
    return annotated.where(F.size(col(output).spans) == 0).drop(output)


def _words(text: bytes | None) -> list[bytes]:
    return bytes(text or b"").translate(_NORMALIZATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match, using one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _build_automata(
    items: Iterable[tuple[str | None, bytes | None]], ngram_size: int, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata mapping each n-gram to its word count and item ids, split at ``max_bytes``."""
    automaton, size = ahocorasick.Automaton(), 0
    for item_id, text in items:
        words = _words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            pattern = _to_search_string(words[start : start + ngram_size])
            if pattern not in automaton:
                if size and size + len(pattern) > max_bytes:
                    yield automaton
                    automaton, size = ahocorasick.Automaton(), 0
                automaton.add_word(pattern, (min(ngram_size, len(words)), set()))
                size += len(pattern)
            if item_id is not None:
                automaton.get(pattern)[1].add(item_id)
                size += 1
    yield automaton


def _scan(
    spark: SparkSession, automaton: ahocorasick.Automaton, prior_matches: Column
) -> Column:
    automaton.make_automaton()
    broadcast = spark.sparkContext.broadcast(automaton if len(automaton) else None)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        rows = zip(texts, prior_results.to_pylist(), strict=True)
        results = [
            _find_matches(text.as_py(), broadcast.value, prev or {})
            for text, prev in rows
        ]
        return pa.array(results, _MATCHES_TYPE)

    return scan(col("text").cast("binary"), prior_matches)


def _find_matches(
    text: bytes | None, automaton: ahocorasick.Automaton | None, prior: dict
) -> dict:
    """Match ``text`` against ``automaton`` and merge in the matches from earlier passes."""
    words = _words(text)
    search_string = _to_search_string(words)
    matches = [
        (span["first_word"], span["end_word"]) for span in prior.get("spans", ())
    ]
    item_ids = set(prior.get("item_ids", ()))
    position = word_offset = 0
    for end_index, (n_words, matched_ids) in (
        automaton.iter(search_string) if automaton else ()
    ):
        word_offset += search_string.count(" ", position, end_index)
        position = end_index
        matches.append((word_offset - n_words, word_offset))
        item_ids |= matched_ids

    spans = []
    char_spans = (
        [word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))]
        if matches
        else []
    )
    for start, end in sorted(matches):
        if not spans or start > spans[-1]["end_word"]:
            spans.append(
                {"first_word": start, "end_word": start, "start": char_spans[start][0]}
            )
        if end > spans[-1]["end_word"]:
            spans[-1].update(end_word=end, end=char_spans[end - 1][1])
    return {"n_words": len(words), "spans": spans, "item_ids": sorted(item_ids)}
