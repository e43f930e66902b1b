"""Cluster failure messages by text similarity, without patterns or a fixed number of clusters.

Each message is reduced to its set of words, and MinHash LSH puts similar sets in the same buckets.
Each set is compared only with the most frequent set in each of its buckets, and takes the closest
one that meets the Jaccard similarity threshold as its leader. A set with no match starts a cluster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    md5,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tenantlake.functions.columns import timestamp_ntz_lit
from tenantlake.operators.events import deduplicate_events, has_failed
from tenantlake.operators.keyed import join_per_key
from tenantlake.session import materialize

# With 16 buckets of 2 hashes, sets with a Jaccard similarity of 0.5 share a bucket 99% of the time.
BUCKETS = 16
HASHES_PER_BUCKET = 2


def tokenize_message(message: Column) -> Column:
    """Return the message's distinct lowercase words in order, skipping tokens that contain digits."""
    words = regexp_extract_all(lower(message), lit(r"(?U)\b\p{L}+\b"), 0)
    return coalesce(array_distinct(words), array())


def cluster_messages(word_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Assign a cluster ``leader`` to each set of ``words``, given its frequency in ``count``."""
    words = col("words")
    rank = struct("count", "words")

    def min_hash(seed: int) -> Column:
        return array_min(transform(words, lambda word: xxhash64(lit(seed), word)))

    def hash_band(band: int) -> Column:
        seeds = range(band * HASHES_PER_BUCKET, (band + 1) * HASHES_PER_BUCKET)
        return xxhash64(lit(band), *map(min_hash, seeds))

    bucketed = word_sets.withColumn(
        "bucket", explode(array(*map(hash_band, range(BUCKETS))))
    )
    top_per_bucket = bucketed.groupBy("bucket").agg(F.max(rank).alias("top"))
    top_words = col("top.words")
    n_shared = size(array_intersect(words, top_words))
    n_union = size(array_union(words, top_words))
    similarity = try_divide(n_shared, n_union)
    candidate = when(
        (top_words != words) & (similarity >= min_similarity), struct(similarity, "top")
    )
    links = (
        join_per_key(bucketed, top_per_bucket, ["bucket"])
        .groupBy(words)
        .agg(coalesce(F.max(candidate).top.words, words).alias("leader"))
    )
    return _resolve_root_leaders(materialize(links, "clusters"))


def cluster_failures(events: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Return each failed event with the ``cluster_id`` and ``cluster_label`` of its message."""
    output_columns = ["tenant_id", "event_type", "event_time", "message"]
    failures = deduplicate_events(events.filter(has_failed()), *output_columns)
    tokenized = materialize(
        failures.withColumn("words", tokenize_message(col("message"))), "failures"
    )
    leaders = cluster_messages(tokenized.groupBy("words").count(), min_similarity)
    label = array_join("leader", " ")
    return join_per_key(tokenized, leaders, ["words"]).select(
        *failures.columns, md5(label).alias("cluster_id"), label.alias("cluster_label")
    )


def summarize_clusters(clustered: DataFrame, new_since: datetime) -> DataFrame:
    """Return each cluster's failure and tenant counts, time range, latest message and ``is_new`` flag."""
    return clustered.groupBy("cluster_id", "cluster_label").agg(
        count("*").alias("failures"),
        count_distinct("tenant_id").alias("tenants"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max(struct("event_time", "message")).message.alias("latest_message"),
        (F.min("event_time") >= timestamp_ntz_lit(new_since)).alias("is_new"),
    )


def _resolve_root_leaders(links: DataFrame) -> DataFrame:
    """Resolve each leader to its root by pointer jumping, halving every chain per iteration."""
    while True:
        changes = Observation()
        next_links = links.toDF("leader", "next_leader")
        updated_links = (
            join_per_key(links, next_links, ["leader"])
            .observe(
                changes, count_if(col("leader") != col("next_leader")).alias("rows")
            )
            .select("words", col("next_leader").alias("leader"))
        )
        links = materialize(updated_links, "clusters")
        if not changes.get["rows"]:
            return links
