"""Language identification with a byte-level convolutional network trained on labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exists,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tenantlake.llm.arrays import slice_by_bytes
from tenantlake.llm.byte_network import WINDOW, ByteNetwork, to_byte_windows
from tenantlake.llm.frames import bounded_sample

UNDETERMINED = "und"
EXCERPT_BYTES = 8 * WINDOW


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network, about 150 kB regardless of corpus size."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Return a text's most likely language and its probability as ``struct<lang, score>``.

        Every window contributes to the prediction, regardless of text length. Ties resolve to the
        first language in sort order. Texts that are null or have no letters get ``und`` with
        score 0, as do all texts if the model is untrained.
        """
        network = self.network
        labels = np.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            for rows in slice_by_bytes(texts) if network else ():
                probabilities = network.classify(texts[rows].fill_null(b"").to_pylist())
                is_valid = texts[rows].is_valid().to_numpy(zero_copy_only=False)
                label_ids[rows] = np.where(is_valid, probabilities.argmax(axis=1), -1)
                scores[rows] = np.where(is_valid, probabilities.max(axis=1).round(9), 0)
            return pa.StructArray.from_arrays(
                [labels[label_ids], scores], ["lang", "score"]
            )

        return classify(when(_has_letter(text), text.cast("binary")))


def train_language_model(
    labelled_docs: DataFrame, sample_documents: int = 4000, steps: int = 600
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from up to ``sample_documents`` rows of ``labelled_docs``.

    The sample is stratified equally by language. Each sampled document contributes one excerpt of
    ``EXCERPT_BYTES`` at an offset derived from its text hash. Rows with a null ``lang`` or no
    letters are ignored. ``doc_id`` is only used for sampling and may be null or duplicated.
    """
    text = col("text")
    max_offset = greatest(octet_length(text) - EXCERPT_BYTES, lit(0))
    start = pmod(F.hash(text), max_offset + 1) + 1
    excerpts = labelled_docs.filter(col("lang").isNotNull() & _has_letter(text)).select(
        coalesce(col("doc_id").cast("long"), xxhash64(text)).alias("ticket"),
        "lang",
        text.cast("binary").substr(start, lit(EXCERPT_BYTES)).alias("excerpt"),
    )
    sample = bounded_sample(excerpts, sample_documents, "ticket", strata="lang")
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows, window_counts = to_byte_windows([bytes(row.excerpt) for row in sample])
    network = ByteNetwork.train(windows, np.repeat(labels, window_counts), steps)
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``predict`` to every row, including duplicates.

    Existing columns with those names are overwritten. Empty input returns no rows.
    """
    prediction = model.predict(col("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages``, by default any language the model supports.

    Rows are returned unchanged. An untrained model can't classify, so it only drops texts with no
    letters.
    """
    if not model.languages:
        return docs.filter(_has_letter(col("text")))
    allowed = list(model.languages if languages is None else languages)
    predictions = array(model.predict(col("text")))
    return docs.filter(
        exists(predictions, lambda x: x.lang.isin(allowed) & (x.score >= min_score))
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
