"""Scalability tests for query plans, data skew and the shared work directory."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, timestamp_seconds, when

from tenantlake import session
from tenantlake.errors import ParameterError, SettingError
from tenantlake.operators import keyed
from tenantlake.operators.keyed import latest_per_key, join_per_key
from tenantlake.operators.merge_spec import FactSpec
from tenantlake.operators.ordered import sessionize_buckets
from tenantlake.operators.profiling import profile_columns
from tenantlake.operators.records import (
    CsvRecords,
    validate_records,
    infer_types,
    parse_records,
)
from tenantlake.plans.gold_load import upsert_facts
from tenantlake.schemas import ORDERS, SOURCE_COLUMNS
from tenantlake.sources.inputs import Inputs
from tests.building import data_files, override_settings
from tests.comparing import explain_plan, sorted_rows

# These settings make Spark treat a few thousand rows as a large, skewed table.
SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
}

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def inputs(spark, test_data):
    return Inputs(spark, str(test_data / "sf0.001"))


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one tenant has a third of the rows."""
    tenant_id = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(30_000, numPartitions=8).withColumn("tenant_id", tenant_id)
    return df.withColumn("note", md5(col("id").cast("string")))


def test_lookup_join_splits_skewed_key_across_tasks(spark, skewed):
    with override_settings(spark, SMALL_PARTITIONS_CONF):
        joined_df = join_per_key(
            skewed, skewed.groupBy("tenant_id").count(), ["tenant_id"]
        )
        assert joined_df.toArrow().num_rows == 30_000
        assert "skew=true" in explain_plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake, skewed):
    items_table = lake.warehouse("items")
    with override_settings(spark, SMALL_PARTITIONS_CONF):
        items_table.replace(skewed.filter("tenant_id IN ('hot', '1')"))
    row_counts = [pq.read_metadata(file).num_rows for file in data_files(lake)]
    assert sum(row_counts) == 10_001 and max(row_counts) < 5000


def test_partial_aggregation_runs_before_first_shuffle(skewed):
    timestamped_df = skewed.withColumn("at", timestamp_seconds("id"))
    sessions_df = sessionize_buckets(
        timestamped_df, ["tenant_id"], "at", timedelta(hours=1)
    )
    for df in (latest_per_key(skewed, ["tenant_id"]), sessions_df):
        assert "partial_max" in explain_plan(df).rpartition("Exchange")[2]


def test_latest_per_key_does_not_sort_by_tenant_first(skewed):
    plan = explain_plan(latest_per_key(skewed, ["tenant_id", "note"]))
    assert set(re.findall(r"Sort \[(\w+)#", plan)) == {"note"}


def test_upsert_does_not_shuffle_unchanged_facts(spark, run, monkeypatch):
    spec = FactSpec("facts", ["tenant_id", "id"], ["version"], ["version"], ["version"])
    shuffle_row_counts = []

    def make_batch(version, *range_args):
        return spark.range(*range_args).withColumns(
            {"tenant_id": lit("a"), "version": lit(version)}
        )

    def spy_writer(df):
        df.toArrow()
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", explain_plan(df, "formatted")
        )
        shuffle_row_counts.extend(map(float, counts))
        return session.writer(df)

    upsert_facts(run, make_batch(1, 20_000), spec)
    monkeypatch.setattr("tenantlake.sources.table.writer", spy_writer)
    with override_settings(spark, SMALL_PARTITIONS_CONF):
        upsert_facts(run, make_batch(2, 19_990, 20_010), spec)
    stored_rows = sorted_rows(run.lake.facts("facts").read(), "id", "version")
    assert sorted(stored_rows) == [(n, 1 if n < 19_990 else 2) for n in range(20_010)]
    assert 0 < max(shuffle_row_counts) < 100


@pytest.mark.parametrize("words", [1, 64, 2**19])
@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_bloom_filter_split_loses_no_rows_at_any_saturation(
    skewed, monkeypatch, words, id_type
):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", words)
    lookup_df = skewed.filter("id < 500").withColumn("id", col("id").cast(id_type))
    splits = keyed.split_by_bloom_filter(skewed, lookup_df, ["tenant_id", "id"])
    candidate_ids, unmatched_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert set(range(500)) <= set(candidate_ids)
    assert sorted(candidate_ids + unmatched_ids) == list(range(30_000))


def test_tenant_read_lists_only_that_tenants_files(lake, inputs):
    orders_table = lake.warehouse("orders")
    orders_table.replace(
        inputs["silver_orders"].filter("tenant_id IN ('tenant1', 'tenant10')")
    )
    (file,) = orders_table.read(["tenant1"]).inputFiles()
    assert "/tenant_id=tenant1/" in file


def test_record_parsing_codegen_stays_under_jit_limit(spark, inputs):
    lines = CsvRecords.of_table(inputs["bronze_lines"])
    validated_df = validate_records(lines, SOURCE_COLUMNS)
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (parse_records(lines, ORDERS), validated_df, infer_types(lines)):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_profiles_table_with_100_columns(spark):
    value_cols = [(col("id") % (i + 1)).alias(f"c{i:02}") for i in range(100)]
    wide_df = spark.range(100, numPartitions=1).select(
        lit("a").alias("tenant_id"), *value_cols
    )
    profile = sorted_rows(profile_columns(wide_df), "column_name", "distinct_count")
    assert profile == [(f"c{i:02}", i + 1) for i in range(100)]


def test_collect_control_rows_raises_instead_of_truncating(spark):
    with pytest.raises(ParameterError):
        session.collect_control_rows(spark.range(4), limit=3)


def test_work_folder_uses_checkpoint_dir_and_requires_it_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert session.new_work_folder(spark, "step").startswith(f"{tmp_path}/step-")

    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SettingError):
        session.new_work_folder(spark, "step")
