"""Incremental rule failure counts over a stream of silver rows, without rescanning old rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from tenantlake.functions.columns import quoted_col
from tenantlake.operators.keyed import union_all
from tenantlake.operators.quality import numbered, status_of
from tenantlake.operators.rules import (
    ALLOWED_VALUES,
    NOT_NULL,
    UNIQUE,
    active_rules,
    distinct_rules,
    rule_frame,
)
from tenantlake.schemas import BIGINT, COUNTERS_PREFIX, INT, STRING, columns
from tenantlake.sources.lake import Lake
from tenantlake.sources.table import ALL_PARTITIONS, IdempotencyKey
from tenantlake.streaming.job import StreamJob

_RULE_COLUMNS = ("rule_type", "column_name", "rule_value")
_COUNTS = columns(tenant_id=STRING, rule_no=INT, row_count=BIGINT, failed_count=BIGINT)
_ALL_ROWS = -1

# Uniqueness checks need a count for every key ever seen, so keep the state on disk, off the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class QualityCounters:
    """Cumulative failure counts over ``stream_df``, per tenant and quality rule on ``entity``.

    A single streaming aggregation counts each tenant's rows, row-level violations and keys. The
    counter name includes a hash of the rules, so changing the rules resets the counts. Deleting
    the stream's checkpoint, as a purge requires, also resets them.
    """

    def __init__(
        self, lake: Lake, stream_df: DataFrame, entity: str, rules: DataFrame
    ) -> None:
        self.lake = lake
        self.rows = stream_df
        self.rules = distinct_rules(
            active_rules(rules, {entity: stream_df}), *_RULE_COLUMNS
        )
        self.row_rules = numbered(self.rules, entity, NOT_NULL, ALLOWED_VALUES)
        self.key_rules = numbered(self.rules, entity, UNIQUE)
        rule_specs = [
            [getattr(rule, name) for name in _RULE_COLUMNS] for rule in self.rules
        ]
        digest = hashlib.sha256(repr(rule_specs).encode()).hexdigest()[:12]
        self.name = f"{COUNTERS_PREFIX}{entity}_{digest}"
        self.counts = lake.control(self.name)

    def job(self) -> StreamJob:
        """Build the streaming job that updates the counts."""
        self.counts.extend(_COUNTS)
        counter_keys = [
            self._tally(lit(_ALL_ROWS)),
            *(
                self._tally(when(rule.broken(), rule_no))
                for rule_no, rule in self.row_rules.items()
            ),
            *(
                self._tally(lit(rule_no), *rule.columns)
                for rule_no, rule in self.key_rules.items()
            ),
        ]
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        batch_time = unix_millis(current_timestamp()).cast("decimal(20)")
        count = col("count")
        # Count a duplicate key only once: when all its rows except the first are in this batch.
        is_first_duplicate = (count > 1) & (
            col("arrivals") - col("earliest") == (count - 1) * batch_time
        )
        totals = (
            self.rows.select(
                "tenant_id", batch_time.alias("arrival"), inline(array(*counter_keys))
            )
            .filter(col("rule_no").isNotNull())
            .groupBy("tenant_id", "rule_no", "key")
            .agg(F.count("*"), F.sum("arrival"), F.min("arrival"))
            .toDF("tenant_id", "rule_no", "key", "count", "arrivals", "earliest")
            .filter(~self._is_key() | is_first_duplicate)
            .select("tenant_id", "rule_no", count)
        )
        return StreamJob(
            self.lake, self.name, totals, self._on_batch, "update", _ROCKSDB_SETTINGS
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last completed batch."""
        counts_with_rules = self.counts.read().join(
            rule_frame(self.lake.spark, self.rules), "rule_no"
        )
        return counts_with_rules.select(
            "tenant_id",
            *_RULE_COLUMNS,
            "row_count",
            "failed_count",
            status_of().alias("status"),
        )

    def _is_key(self) -> Column:
        return col("rule_no").isin(list(self.key_rules))

    def _tally(self, rule_no: Column, *key_columns: str) -> Column:
        """Build the ``(rule_no, key)`` grouping struct for one counter.

        All counters share one key type containing every uniqueness column, null where unused.
        """
        fields = {
            f.name: f.dataType for rule in self.key_rules.values() for f in rule.fields
        }
        key_exprs = [
            (
                quoted_col(name) if name in key_columns else lit(None).cast(data_type)
            ).alias(name)
            for name, data_type in (fields or {"unused": INT}).items()
        ]
        return struct(rule_no.alias("rule_no"), struct(*key_exprs).alias("key"))

    def _on_batch(self, batch_df: DataFrame, once: IdempotencyKey) -> None:
        """Merge the batch's updated totals and newly duplicated keys into the stored counts."""
        # Evaluating the batch commits its state, so do it exactly once, even when skipping a write.
        if self.counts.includes(once):
            batch_df.write.format("noop").mode("overwrite").save()
            return
        is_total = col("rule_no") == _ALL_ROWS
        count = col("count")
        all_rules = lit(list(range(len(self.rules)))).cast("array<int>")
        updates = batch_df.select(
            "tenant_id",
            when(is_total, count).alias("row_count"),
            when(col("rule_no").isin(list(self.row_rules)), count).alias(
                "failed_count"
            ),
            self._is_key().alias("is_new_key"),
            when(is_total, all_rules).otherwise(array("rule_no")).alias("rules"),
        )
        failed_count = coalesce(F.max("failed_count"), lit(0)) + count_if("is_new_key")
        # A new checkpoint replays the stream from the start, so batch 0 discards previous counts.
        previous_counts = self.counts.read(ALL_PARTITIONS if once.number else ())
        counts = (
            union_all(
                [updates.withColumn("rule_no", explode("rules")), previous_counts]
            )
            .groupBy("tenant_id", "rule_no")
            .agg(
                F.max("row_count").alias("row_count"),
                failed_count.alias("failed_count"),
            )
        )
        self.counts.replace(counts, once=once)
