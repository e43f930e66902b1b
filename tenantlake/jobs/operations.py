"""Operational log jobs: capture, ingestion, reporting and predictive models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantlake.functions.text import format_date_path, format_iso_timestamp
from tenantlake.jobs.workspace import RECENT_FROM, working_lake
from tenantlake.operators import clusters, models, monitoring
from tenantlake.operators.events import collapse_retries
from tenantlake.operators.registry import audit_provisioning
from tenantlake.plans import log_load
from tenantlake.schemas import DIM_PRODUCTS
from tenantlake.sources.inputs import Inputs


def log_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log requests into events, write them as date-partitioned JSON, and return them."""
    requests = Inputs(spark, data_dir)["log_requests"]
    with working_lake(spark) as lake:
        events = log_load.capture_requests(lake, requests, lake.log_files())
    event_time = col("event_time")
    return events.withColumns(
        {
            "event_time": format_iso_timestamp(event_time),
            "log_folder": format_date_path(event_time),
        }
    )


def log_poison_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter log requests that can't be stored or attributed, with the reason and raw body."""
    with working_lake(spark) as lake:
        return log_load.store_dead_letters(
            lake, Inputs(spark, data_dir)["log_requests"]
        )


def log_ingest(
    spark: SparkSession,
    data_dir: str,
    first_run_until: date = date(2026, 4, 20),
    second_run_from: date = date(2026, 4, 15),
) -> DataFrame:
    """Ingest JSON event files in two overlapping runs and return the log table."""
    with working_lake(spark) as lake:
        files = lake.log_files()
        files.store(_read_log_events(spark, data_dir))
        log_load.ingest_records(lake, files.read(last_day=first_run_until))
        log_load.ingest_records(lake, files.read(first_day=second_run_from))
        return log_load.read_log(lake)


def log_retry_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events stored under multiple IDs because of producer retries."""
    return collapse_retries(_read_log_events(spark, data_dir))


def tenant_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs, failures and step durations per tenant and day."""
    return monitoring.daily_service_levels(_read_log_events(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's timing, progress and first failure from its events."""
    return monitoring.summarize_runs(_read_log_events(spark, data_dir))


def table_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table load durations and failures per tenant."""
    return monitoring.table_load_statistics(_read_log_events(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure causes for each step type."""
    return monitoring.rank_failure_causes(_read_log_events(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bursts of failures on a shared capacity into incidents, with their recovery times."""
    inputs = Inputs(spark, data_dir)
    return monitoring.find_incidents(inputs["log_events"], inputs["tenant_info"])


def tenant_provisioning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants that are partially provisioned, or provisioned but never registered."""
    inputs = Inputs(spark, data_dir)
    return audit_provisioning(inputs["log_events"], inputs["tenant_info"])


def tenant_health_overview(
    spark: SparkSession, data_dir: str, recent_from: datetime = RECENT_FROM
) -> DataFrame:
    """Report freshness, recent failures and the latest data quality check per active tenant."""
    inputs = Inputs(spark, data_dir)
    return monitoring.tenant_health(
        inputs["tenant_info"],
        inputs["silver_orders"],
        inputs["silver_products"],
        inputs[DIM_PRODUCTS],
        inputs["log_events"],
        inputs["data_quality_results"],
        recent_from,
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate step duration percentiles per tenant and overall, for setting SLAs."""
    return monitoring.duration_percentiles(_read_log_events(spark, data_dir))


def step_duration_model(
    spark: SparkSession, data_dir: str, score_from: datetime = RECENT_FROM
) -> DataFrame:
    """Fit a step duration model and flag recent steps that ran much longer than predicted."""
    return models.predict_durations(_read_log_events(spark, data_dir), score_from)


def run_failure_risk(
    spark: SparkSession, data_dir: str, score_from: datetime = RECENT_FROM
) -> DataFrame:
    """Predict run failure probability from tenant and start time, to guide scheduling."""
    return models.predict_failure_risks(_read_log_events(spark, data_dir), score_from)


def failure_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failed events by message similarity."""
    return clusters.cluster_failures(_read_log_events(spark, data_dir))


def failure_cluster_digest(
    spark: SparkSession, data_dir: str, new_from: datetime = RECENT_FROM
) -> DataFrame:
    """Summarize each failure cluster, flagging those first seen at or after ``new_from``."""
    return clusters.summarize_clusters(
        failure_message_clusters(spark, data_dir), new_from
    )


def _read_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["log_events"]
