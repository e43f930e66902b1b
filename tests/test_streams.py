"""Tests for exactly-once streaming, including crashes between a write and its checkpoint."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tenantlake.plans.provisioning import purge_flagged_tenants
from tenantlake.schemas import LOG_TABLE
from tenantlake.session import run_in_parallel
from tenantlake.sources.table import IdempotencyKey
from tenantlake.sources.timed import collect_minute_ranges, with_time_columns
from tenantlake.streaming.monitors import FailureAlerts, RunProgress, StatusWindows
from tests.building import (
    data_files,
    timestamp_at_minute,
    table,
)
from tests.comparing import explain_plan
from tests.shop import make_control_tables


def crash_and_recover(job):
    """Fail the next micro-batch after its writes, then restart so that Spark replays it."""

    def write_then_crash(batch_df, idempotency_key):
        job.on_batch(batch_df, idempotency_key)
        raise OSError("the machine is lost")

    with pytest.raises(StreamingQueryException):
        replace(job, on_batch=write_then_crash).catch_up()
    job.catch_up()


def make_log_events(spark, *rows):
    event_cols = ("event_id", "run_id", "event_type", "status", "event_time")
    return table(
        spark,
        LOG_TABLE,
        [{"tenant_id": "a", **dict(zip(event_cols, row))} for row in rows],
    )


def test_rows_read_and_written_per_batch_stay_constant_over_a_day(spark, lake):
    alerts = FailureAlerts(lake, make_control_tables(spark, "a").tenant_info)
    monitors = [StatusWindows(lake), RunProgress(lake), alerts]
    jobs = [monitor.job(make_log_events(spark)) for monitor in monitors]
    read_counts, write_counts = [], []
    for batch_id in range(20):
        minutes = range(60 * batch_id, 60 * batch_id + 5)
        rows = [
            (str(minute), str(batch_id), None, "FAILED", timestamp_at_minute(minute))
            for minute in minutes
        ]
        batch_df, files_before = with_time_columns(
            make_log_events(spark, *rows), "event_time"
        ).coalesce(1), data_files(lake)
        idempotency_key = IdempotencyKey("day", batch_id)
        steps = [
            partial(job.on_batch, batch_df.select(job.stream.columns), idempotency_key)
            for job in jobs
        ]
        run_in_parallel(spark, steps)
        new_files = (
            file
            for file in data_files(lake) - files_before
            if file.name.startswith("part-")
        )
        write_counts.append(sum(pq.read_metadata(file).num_rows for file in new_files))
        stored_df = alerts.seen.read_spans(collect_minute_ranges(batch_df))
        read_counts.append(stored_df.count())
    assert set(read_counts) == {5} and len(set(write_counts[2:])) == 1
    assert "GreaterThanOrEqual(log_minute" in explain_plan(stored_df, "formatted")
    assert (
        alerts.read().count()
        == alerts.read().select("window_start").distinct().count()
        == 80
    )
