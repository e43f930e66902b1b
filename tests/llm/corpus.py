"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

SYLLABLES = {
    "en": "the and ing ion th er wh ea ould".split(),
    "de": "sch ein ung keit ü ß ge ver lich".split(),
    "ja": "の に は を た が で て と".split(),
}

# Column names the operators use internally, for testing collisions with input columns.
CLASHING_COLUMNS = (
    "key salt route start end spans row count rank draw score shard slot piece bytes lead first "
    "root node a b n n_tokens n_shingles component_id kept_id words rate copies posteriors domain "
    "contamination contamination_0 code block is_query query_id pii_kinds lang_pred ticket a.b"
).split()


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` random pseudo-words from the syllables of ``lang``."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [random_text(rng, 1)] * rng.randrange(
            2
        )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, "doc_id long, text string", rows).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def resolve_documents(rows: Iterable[tuple]) -> dict[int, str]:
    """Deduplicate by ID, keeping the max text. Drop null IDs and treat null text as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def collect_by_id(df: DataFrame) -> dict:
    """Collect ``df`` into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
