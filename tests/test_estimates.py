"""Tests for sketches and ML models against exact results and held-out events."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tenantlake.jobs import operations, quality, silver
from tenantlake.jobs.workspace import RECENT_FROM
from tenantlake.operators import clusters, models
from tenantlake.schemas import LOG_TABLE
from tests.building import timestamp_at_minute, table
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def export(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def successes(export):
    events = pd.read_parquet(f"{export}/{LOG_TABLE}.parquet").drop_duplicates(
        "event_id"
    )
    return events[(events.status == "SUCCESS") & (events.duration_seconds >= 0)]


def test_distinct_estimates_are_within_five_percent(spark, export):
    orders = pd.read_parquet(
        f"{export}/silver_orders.parquet", dtype_backend="numpy_nullable"
    )
    orders_by_tenant = dict(iter(orders.groupby("tenant_id")))
    estimates = silver.approx_key_cardinality(spark, export).collect()
    slice_count = orders.groupby(["tenant_id", "ingestion_date"]).ngroups
    assert len(estimates) == 3 * (slice_count + len(orders_by_tenant))
    for row in estimates:
        tenant_orders = orders_by_tenant[row.tenant_id]
        group = (
            tenant_orders[tenant_orders.ingestion_date == row.ingestion_date]
            if row.ingestion_date
            else tenant_orders
        )
        exact_count = group[row.column_name].nunique()
        assert row.value_count == group[row.column_name].count()
        assert abs(row.distinct_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_sampled_failure_rates_approximate_exact_rates(spark, export):
    def violates_rule(values, rule):
        if rule.rule_type == "NOT_NULL":
            return values.isna()
        allowed = [item.strip() for item in rule.rule_value.split(",")]
        typed_allowed = (
            allowed
            if values.dtype == object
            else pd.to_numeric(allowed, errors="coerce")
        )
        return values.notna() & ~values.isin(typed_allowed)

    orders_by_tenant = dict(
        iter(pd.read_parquet(f"{export}/silver_orders.parquet").groupby("tenant_id"))
    )
    estimates = quality.dq_sampled_estimate(spark, export).collect()
    assert {row.tenant_id for row in estimates} == set(orders_by_tenant)
    assert {row.rule_type for row in estimates} == {"NOT_NULL", "ALLOWED_VALUES"}
    for row in estimates:
        values = orders_by_tenant[row.tenant_id][row.column_name]
        exact_rate = violates_rule(values, row).mean()
        sample_size = row.sample_rows
        assert abs(sample_size - row.row_count / 10) <= 5 + 1.5 * row.row_count**0.5
        standard_error = (exact_rate * (1 - exact_rate) / sample_size) ** 0.5
        assert (
            abs(row.failure_rate - exact_rate) <= 5 / sample_size + 5 * standard_error
        )


def test_percentiles_are_observed_durations_within_rank_tolerance(
    spark, export, successes
):
    events = successes.dropna(subset=["tenant_id", "event_type"])
    groups = dict(iter(events.groupby(["tenant_id", "event_type"]).duration_seconds))
    groups |= {
        (None, event_type): durations
        for event_type, durations in events.groupby("event_type").duration_seconds
    }
    estimates = operations.approx_duration_percentiles(spark, export).collect()
    assert len(estimates) == len(groups)
    for tenant_id, event_type, count, *percentiles in estimates:
        seconds = groups[tenant_id, event_type].to_numpy()
        assert count == len(seconds)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert value in seconds
            assert (
                (seconds < value).mean() - 0.005
                <= quantile
                <= (seconds <= value).mean() + 0.005
            )


def test_duration_model_halves_median_baseline_error(spark, export, successes):
    training_events = successes[
        (successes.event_time < RECENT_FROM) & (successes.duration_seconds > 0)
    ]
    scored = operations.step_duration_model(spark, export).toPandas()
    model_error = np.log(scored.duration_seconds / scored.expected_seconds).abs().mean()
    baseline_error = (
        np.log(scored.duration_seconds / training_events.duration_seconds.median())
        .abs()
        .mean()
    )
    assert model_error <= baseline_error / 2
    assert scored.is_slow.equals(scored.duration_seconds > 3 * scored.expected_seconds)


def test_risk_model_ranks_failed_runs_higher(spark, export):
    scored = operations.run_failure_risk(spark, export).toPandas()
    failed_count = scored.failed.sum()
    passed_count = (~scored.failed).sum()
    roc_auc = (
        scored.risk.rank()[scored.failed].mean() - (failed_count + 1) / 2
    ) / passed_count
    assert roc_auc >= 0.65
    assert scored.risk.between(0, 1).all()


def test_scored_events_do_not_leak_into_training(spark):
    run_fields = {"run_id": "r", "tenant_id": "a"}
    step_fields = {
        **run_fields,
        "event_type": "BRONZE_TO_SILVER",
        "event_time": timestamp_at_minute(1),
    }
    rows = [
        {**step_fields, "event_id": "1", "status": "SUCCESS", "duration_seconds": 50.0},
        {**step_fields, "event_id": "2", "status": "FAILED"},
    ]
    events_df = table(spark, LOG_TABLE, rows)
    assert sorted_rows(
        models.predict_durations(events_df, timestamp_at_minute(0)), "expected_seconds"
    ) == [(1.0,)]
    assert sorted_rows(
        models.predict_failure_risks(events_df, timestamp_at_minute(0)),
        "failed",
        "risk",
    ) == [(True, 0.5)]


def test_clusters_similar_messages_and_flags_new_clusters(spark):
    templates = {
        "timeout": "Timed out after {n} s while waiting for the lock on table {name}",
        "missing": "Path 'day={n}/{name}.csv' does not exist in the landing folder",
        "new": "Quota of capacity {name} exceeded\nretry in {n} minutes or upgrade",
    }
    rows = [
        {
            "event_type": event_type,
            "message": template.format(n=n, name=name),
            "event_time": timestamp_at_minute(minute),
        }
        for minute, (event_type, template) in enumerate(templates.items())
        for n, name in enumerate(["orders", "orders", "stores", "products", "returns"])
    ]
    rows.append({"event_type": "silent", "event_time": timestamp_at_minute(0)})
    failures = [
        {**row, "event_id": str(n), "status": "FAILED"} for n, row in enumerate(rows)
    ]
    clustered_df = clusters.cluster_failures(table(spark, LOG_TABLE, failures * 2))
    assignments = set(sorted_rows(clustered_df, "event_type", "cluster_id"))
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 4
    digest = sorted_rows(
        clusters.summarize_clusters(clustered_df, timestamp_at_minute(2)),
        "failures",
        "is_new",
    )
    assert digest == [(1, False), (5, False), (5, False), (5, True)]


def test_exported_failures_form_few_clusters_matching_digest_counts(spark, export):
    events = pd.read_parquet(f"{export}/{LOG_TABLE}.parquet").drop_duplicates(
        "event_id"
    )
    failures = events[events.status == "FAILED"].set_index("event_id")
    assignments = (
        operations.failure_message_clusters(spark, export)
        .toPandas()
        .set_index("event_id")
    )
    assert sorted(assignments.index) == sorted(failures.index)
    assert (
        assignments.cluster_id.groupby(failures.message.fillna("")).nunique().max() == 1
    )
    assert 1 < assignments.cluster_id.nunique() < failures.message.nunique() / 10
    digest = sorted_rows(
        operations.failure_cluster_digest(spark, export), "cluster_id", "failures"
    )
    assert dict(digest) == assignments.cluster_id.value_counts().to_dict()
