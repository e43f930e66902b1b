"""SparkSession setup, the shared working directory, and helpers for running Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantlake.errors import ParameterError, SettingError

CONTROL_ROW_LIMIT = 200_000
CONCURRENT_ACTIONS = 6

# Spark settings the load jobs rely on. All can be changed at runtime.
LOAD_SETTINGS = {
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small write touches many partition directories, so spread it across the cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Tenant sizes are heavily skewed. Keep tasks small and assign files by size rather than
    # count, so that no stage waits on a straggler task holding all the large tenants.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    # A task writes to this many partitions concurrently before falling back to sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A task keeps sketches for this many groups in memory before using sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM doesn't JIT-compile longer methods, which wide tables would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Runs and restarted streams repeat the same plans, so let them reuse the generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Writes are committed by a rename or a receipt file, so they need no _SUCCESS marker.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with adaptive query execution and ``LOAD_SETTINGS``."""
    builder = SparkSession.builder.appName("tenantlake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **LOAD_SETTINGS,
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with the given number of cores."""
    local_settings = {"spark.sql.shuffle.partitions": str(cores)}
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that aren't already set on the session."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise SettingError(
                "spark.checkpoint.dir must name a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenantlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` that doesn't create a ``_SUCCESS`` marker."""
    return df.write.options(**_WRITE_OPTIONS)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared working directory and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so the result is broadcast only when it is below the session's threshold.
    """
    path = new_work_folder(df.sparkSession, prefix)
    writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist ``df`` for multiple writes. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all before returning or raising."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it reads from fewer files than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < len(df.inputFiles()) < cores else df


def collect_control_rows(df: DataFrame, limit: int = CONTROL_ROW_LIMIT) -> list[Row]:
    """Collect rows needed to build a query plan, raising if there are more than ``limit``.

    Intended for manually maintained data, such as rules, mappings and tenants, and for calendar
    dates. Don't use it for results that grow with data volume.
    """
    rows = df.coalesce(1).take(limit + 1)
    if len(rows) > limit:
        raise ParameterError(
            f"more than {limit} control rows with columns {df.columns}"
        )
    return rows


def snapshot_control_table(df: DataFrame) -> DataFrame:
    """Snapshot a control table so that a stream can keep running after it is overwritten."""
    return create_local_dataframe(df.sparkSession, collect_control_rows(df), df.schema)


def distinct_values(df: DataFrame, column_name: str) -> list[Any]:
    """Return the sorted, distinct, non-null values of a partition column, e.g. tenant or date."""
    return sorted(
        value
        for (value,) in collect_control_rows(df.select(column_name).dropna().distinct())
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)
