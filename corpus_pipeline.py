"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is an export directory as described in
``tenantlake.llm.jobs``. All stages but the last only filter ``docs``, preserving its values and
columns regardless of column names. Every stage processes untruncated text and accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlake.llm import decontamination, jaccard_join, jobs, language_id, mixing
from tenantlake.llm.frames import stage


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels in ``docs`` and drop texts in unknown languages.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` or ``doc_id`` is
    allowed, and duplicate rows get the same result. With no labels, any text with a letter is kept.
    """
    return language_id.keep_languages(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (80% Jaccard on 5-word shingles).

    Texts with no words are kept. Null doc_ids are dropped, and rows are deduplicated by doc_id.
    """
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept, IDs are ignored, and duplicate rows get the same result.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains that exceed their target share of words, without upsampling the rest.

    Null doc_ids are dropped, and duplicate IDs count once. With no labels, all documents are kept.
    """
    return mixing.sample_mixture(docs, jobs.fit_quality_mixture(docs, sf_dir))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store and return each document's position, length and checksum.

    Null text is treated as empty. Rows without a doc_id are skipped; duplicate rows are all stored.
    """
    return jobs.write_and_read_tokens(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
