"""Tests for the daily run: steps, failure policies and restarts."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tenantlake.errors import SettingError
from tenantlake.jobs.operations import run_summary
from tenantlake.jobs.quality import dq_slice_checks
from tenantlake.operators.mapping import LAYERS
from tenantlake.plans.log_load import ingest_records
from tenantlake.plans.tenants import OUTAGE_FAILURE_THRESHOLD, isolate_failures
from tenantlake.schemas import DIM_PRODUCTS
from tests.building import logged_events, mapped, table
from tests.comparing import sorted_rows
from tests.shop import PRODUCT_ROUTE, make_control_tables


def read_gold_rows(lake):
    return sorted_rows(
        lake.dimension(DIM_PRODUCTS).read(), "tenant_id", "list_price", "is_active"
    )


def make_route(*table_names):
    return PRODUCT_ROUTE | dict(zip(LAYERS, table_names))


def test_outage_fails_fast_but_tenant_failures_are_isolated(run):
    tenants = [f"t{i:03}" for i in range(200)]
    attempts = []

    def simulate_outage(_, batch):
        attempts.append(batch)
        raise OSError("the storage is down")

    with pytest.raises(OSError):
        isolate_failures(run, simulate_outage, tenants)
    assert len(attempts) == 1 + OUTAGE_FAILURE_THRESHOLD

    def fail_on_bad_tenants(_, batch):
        if set(batch) & set(tenants[:9]):
            raise OSError("a file is unreadable")
        return batch

    results, failed_tenants = isolate_failures(run, fail_on_bad_tenants, tenants)
    assert (sorted(sum(results, [])), failed_tenants) == (tenants[9:], tenants[:9])


def test_missing_setting_fails_run(spark, run, lake):
    with pytest.raises(SettingError):
        run.in_environment(make_control_tables(spark).env_config, "PROD")
    assert logged_events(lake, "event_type", "status") == [("SETTINGS", "FAILED")]
