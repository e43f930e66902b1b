"""Jobs that evaluate data quality rules, diagnose failures and report on historical results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tenantlake.jobs.workspace import RUN_DATE, create_run, working_lake
from tenantlake.operators import quality, quality_history
from tenantlake.operators.merge_spec import MergeSpec
from tenantlake.operators.rules import Rule, active_rules
from tenantlake.operators.sales import orphan_products
from tenantlake.plans import quality_run
from tenantlake.plans.run import Run
from tenantlake.plans.tenants import SKIPPED
from tenantlake.schemas import DIM_PRODUCTS
from tenantlake.sources.inputs import Inputs


def silver_dq_run(
    spark: SparkSession, data_dir: str, run_id: str = "test"
) -> DataFrame:
    """Validate each registered tenant's silver rows, append to the history, and return results."""
    inputs = Inputs(spark, data_dir)
    with working_lake(spark, **inputs.tables("data_quality_results")) as lake:
        return quality_run.check_and_record(
            Run(lake, run_id),
            inputs.silver(),
            inputs["data_quality_rules"],
            inputs["tenant_info"],
        )


def dq_slice_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules per partition to identify the batch that introduced bad data."""
    return quality.check_slices(*_load_silver_and_rules(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys that violate uniqueness rules."""
    return quality.duplicate_keys(*_load_silver_and_rules(spark, data_dir))


def dq_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that violate allowed-value rules, so the source or the rule can be fixed."""
    return quality.unexpected_values(*_load_silver_and_rules(spark, data_dir))


def dq_sampled_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate each tenant's rule failure rates from a sample of its orders."""
    tables, rules = _load_silver_and_rules(spark, data_dir)
    return quality.sampled_failure_rates(
        tables["silver_orders"], "silver_orders", rules, fraction
    )


def dq_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the orders that violate any blocking rule."""
    inputs = Inputs(spark, data_dir)
    with working_lake(spark) as lake:
        return quality_run.quarantine_rows(
            lake, inputs["silver_orders"], "silver_orders", inputs["data_quality_rules"]
        )


def dq_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered products that are missing for their tenant or arrived after the orders."""
    inputs = Inputs(spark, data_dir)
    return orphan_products(
        inputs["silver_orders"], inputs["silver_products"], inputs[DIM_PRODUCTS]
    )


def dq_gated_gold_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    max_failed_percent: float = 1.0,
) -> DataFrame:
    """Merge products for tenants that pass the quality gate; tag each row with its gate status."""
    inputs = Inputs(spark, data_dir)
    spec = MergeSpec.read(inputs["column_mapping"], DIM_PRODUCTS)
    with working_lake(spark, **inputs.tables(DIM_PRODUCTS)) as lake:
        gate_results = quality_run.gated_merge(
            create_run(lake, run_date),
            inputs["silver_products"],
            "silver_products",
            inputs["data_quality_rules"],
            inputs["tenant_info"],
            spec,
            max_failed_percent,
        )
        dimension = lake.dimension(DIM_PRODUCTS).read()
    gate_status = coalesce("gate", lit(SKIPPED)).alias("gate")
    return dimension.join(gate_results, "tenant_id", "left").select(
        *dimension.columns, gate_status
    )


def dq_gate(
    spark: SparkSession, data_dir: str, severity: str = "ERROR", max_failed: int = 0
) -> DataFrame:
    """Decide from stored results whether each run may promote each entity to gold."""
    results = Inputs(spark, data_dir)["data_quality_results"]
    return quality_history.promotion_gate(results, severity, max_failed)


def dq_pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and trailing weekly pass rates by tenant and severity."""
    return quality_history.pass_rate_trend(
        Inputs(spark, data_dir)["data_quality_results"]
    )


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, duration and recovery of each failure streak by tenant and rule."""
    return quality_history.failure_streaks(
        Inputs(spark, data_dir)["data_quality_results"]
    )


def dq_ignored_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs that loaded gold after a blocking rule had failed."""
    inputs = Inputs(spark, data_dir)
    return quality_history.ignored_failures(
        inputs["data_quality_results"], inputs["log_events"]
    )


def _load_silver_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[quality.Tables, list[Rule]]:
    inputs = Inputs(spark, data_dir)
    tables = inputs.silver()
    return tables, active_rules(inputs["data_quality_rules"], tables)
