"""Working lake setup and default dates for jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenantlake.plans.run import Run
from tenantlake.session import (
    LOAD_SETTINGS,
    run_in_parallel,
    session_defaults,
    new_work_folder,
)
from tenantlake.sources.inputs import resolve_lake_table
from tenantlake.sources.lake import Lake

INGESTION_DATE = "20260506"
RUN_DATE = date(2026, 5, 6)
LOAD_TIME = datetime(2026, 5, 9)
RECENT_FROM = datetime(2026, 4, 24)


@contextmanager
def working_lake(
    spark: SparkSession, landing_lines: DataFrame | None = None, **tables: DataFrame
) -> Iterator[Lake]:
    """Yield a new lake seeded with copies of ``tables`` and files built from ``landing_lines``."""
    lake = Lake(spark, new_work_folder(spark, "lake"))
    with session_defaults(spark, LOAD_SETTINGS):
        tasks = [
            partial(resolve_lake_table(lake, name).replace, df)
            for name, df in tables.items()
        ]
        if landing_lines is not None:
            tasks.append(partial(lake.landing.land, landing_lines))
        run_in_parallel(spark, tasks)
        yield lake


def create_run(lake: Lake, run_date: date) -> Run:
    """Create a run timestamped at the start of ``run_date``."""
    return Run(lake, run_time=datetime.combine(run_date, time()))
