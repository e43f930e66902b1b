"""Check that expected files arrived, and reconcile them with the silver layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, sequence
from pyspark.sql.types import StructType

from tenantlake.functions.columns import first_matching_label
from tenantlake.functions.csv import is_record
from tenantlake.functions.readable import folder_date
from tenantlake.operators.keyed import union_all
from tenantlake.operators.mapping import join_tenant_mappings
from tenantlake.operators.records import CsvRecords, parse_records
from tenantlake.schemas import PARTITION_KEY


def delivery_status(
    lines: DataFrame,
    tenant_info: DataFrame,
    table_mapping: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Label each file expected from an active tenant as ON_TIME, LATE, EMPTY or MISSING."""
    file_key = ["tenant_id", "source_table", "ingestion_date"]
    expected = (
        join_tenant_mappings(
            tenant_info.filter("is_active").select("tenant_id"), table_mapping
        )
        .filter(col("source_table").isNotNull())
        .select("tenant_id", "source_table")
        .distinct()
        .withColumn("ingestion_date", explode(sequence(lit(start_date), lit(end_date))))
    )
    landed = (
        lines.filter(
            col("ingestion_date").between(f"{start_date:%Y%m%d}", f"{end_date:%Y%m%d}")
        )
        .groupBy(*file_key)
        .agg(
            F.max("landed_at").alias("landed_at"),
            count_if(is_record(col("csv_line"))).alias("record_count"),
        )
        .withColumn("ingestion_date", folder_date(col("ingestion_date")))
    )
    status = first_matching_label(
        {
            "MISSING": col("landed_at").isNull(),
            "EMPTY": col("record_count") == 0,
            "LATE": col("landed_at").cast("date") > col("ingestion_date"),
        },
        "ON_TIME",
    )
    files = expected.join(landed, file_key, "left").fillna(0, "record_count")
    return files.withColumn("status", status)


def reconcile_slices(
    records: CsvRecords, silver: DataFrame, schema: StructType
) -> DataFrame:
    """Count the distinct ``schema`` rows a load would keep, add or remove per delivered partition.

    The verdict is IN_SYNC, NEW_SLICE if silver has no rows for the partition yet, or RELOAD.
    """
    partitions = (
        records.headers.select(*PARTITION_KEY)
        .distinct()
        .withColumn("ingestion_date", folder_date(col("ingestion_date")))
        .filter(col("ingestion_date").isNotNull())
    )
    existing = silver.join(partitions, list(PARTITION_KEY), "left_semi").select(
        *schema.names, *PARTITION_KEY
    )
    combined = union_all(
        [
            parse_records(records, schema).withColumn("landed", lit(True)),
            existing.withColumn("landed", lit(False)),
        ]
    )
    presence_flags = combined.groupBy(*PARTITION_KEY, *schema.names).agg(
        bool_or("landed").alias("in_file"), bool_or(~col("landed")).alias("in_silver")
    )
    counts = presence_flags.groupBy(*PARTITION_KEY).agg(
        count_if(col("in_file") & col("in_silver")).alias("rows_same"),
        count_if(~col("in_silver")).alias("rows_added"),
        count_if(~col("in_file")).alias("rows_removed"),
    )
    verdict = first_matching_label(
        {
            "IN_SYNC": col("rows_added") + col("rows_removed") == 0,
            "NEW_SLICE": col("rows_same") + col("rows_removed") == 0,
        },
        "RELOAD",
    )
    return (
        partitions.join(counts, list(PARTITION_KEY), "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )
