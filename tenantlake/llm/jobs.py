"""Predefined jobs that run the corpus operators on an export folder.

The folder contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``. Jobs
read their input tables in full and write under ``spark.checkpoint.dir``. See each operator's
docstring for how null, duplicate and empty rows are handled.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from tenantlake.functions.columns import first_matching_label
from tenantlake.llm import (
    chunk_dedup,
    decontamination,
    domains,
    jaccard_join,
    language_id,
    mixing,
    neighbours,
    pseudonyms,
    sharding,
    spans,
    suffix_dedup,
    token_store,
)
from tenantlake.session import new_work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
DOMAIN_WEIGHTS = {"prose": 0.94, "junk": 0.05, "toxic": 0.01}

SECRET_SETTING = "spark.tenantlake.pseudonym.secret"
_DEMO_SECRET = "public, for trials only"


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back per-document metadata."""
    return write_and_read_tokens(read_table(spark, folder, "documents"))


def chunk_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks that already occur earlier in the corpus."""
    return chunk_dedup.remove_repeated_chunks(read_table(spark, folder, "documents"))


def suffix_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and return per-document statistics."""
    cleaned = suffix_dedup.remove_repeated_strings(
        read_table(spark, folder, "documents"), 200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        spans.total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at an 85 percent Jaccard similarity threshold on 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return jaccard_join.similarity_classes(docs, words=4, percent=85)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = language_id.train_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(
        index, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark 10-gram overlap: words covered and items matched."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    annotated = decontamination.find_contamination(
        docs, read_table(spark, folder, "benchmark"), 10
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return annotated.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with pseudonyms keyed by the secret in ``SECRET_SETTING``."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if secret is None:
        warnings.warn(
            f"{SECRET_SETTING} is unset, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
        secret = _DEMO_SECRET
    docs = pseudonyms.pseudonymise(read_table(spark, folder, "documents"), secret)
    return docs.select(
        "doc_id",
        size("pii_kinds").cast("long").alias("n_replaced"),
        array_join(array_sort(array_distinct("pii_kinds")), ",").alias("kinds"),
        "text",
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document domain posteriors, sampling rate and copies for ``DOMAIN_WEIGHTS``."""
    mixture = fit_quality_mixture(read_table(spark, folder, "documents"), folder)
    by_domain = {
        domain: col("posteriors")[i] for i, domain in enumerate(mixture.available)
    }
    posteriors = (
        by_domain.get(name, lit(0.0)).alias(f"p_{name}") for name in DOMAIN_WEIGHTS
    )
    return mixture.rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def shard_placement(spark: SparkSession, folder: str, n_shards: int = 64) -> DataFrame:
    """Write all documents to ``n_shards`` shards and read back their slot and shard assignments."""
    sharded = sharding.assign_shards(
        read_table(spark, folder, "documents"), range(n_shards)
    )
    path = new_work_folder(spark, "shards")
    sharding.write_shards(sharded, path)
    return (
        spark.read.schema(sharded.schema)
        .parquet(path)
        .select("doc_id", "slot", "shard")
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the export folder with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_and_read_tokens(docs: DataFrame) -> DataFrame:
    """Store ``docs`` as token ids using the ``$TOKENIZER_DIR`` tokenizer and read back metadata."""
    path = new_work_folder(docs.sparkSession, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store.write_tokens(docs, path, tokenizer_file, END_ID)
    return token_store.read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def fit_quality_mixture(docs: DataFrame, folder: str) -> mixing.Mixture:
    """Train a domain model on the ``labels`` table and fit sampling rates to ``DOMAIN_WEIGHTS``."""
    quality, toxic = col("quality"), col("toxic")
    domain = first_matching_label(
        {
            "toxic": toxic == 1,
            "junk": quality == 0,
            "prose": (quality == 1) & (toxic == 0),
        }
    )
    labels = read_table(docs.sparkSession, folder, "labels").withColumn(
        "domain", domain
    )
    return mixing.fit_mixture(
        docs, domains.train_domain_model(docs, labels), DOMAIN_WEIGHTS
    )
