"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    lit,
    max_by,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import quoted_col
from tenantlake.session import materialize, session_defaults

# Settings for steps that materialize their result: clean up shuffle files on completion, and cap
# the Arrow batch size so that a Python worker and its JVM can each hold several batches in memory.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared work directory and clean up its shuffle files."""
    with session_defaults(df.sparkSession, STEP_SETTINGS):
        return materialize(df, label)


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row with the greatest ``order_col``.

    Only the key column is shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    row = struct(*map(quoted_col, df.columns))
    max_row = max_by(row, struct(order_col, to_json(row)))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and apply ``deduplicate_by_key``. Null text becomes empty."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), text), "doc_id", "text"
    )


def bounded_sample(
    df: DataFrame, limit: int, key: str, strata: str | None = None
) -> list[Row]:
    """Collect a training sample of at most ``limit`` rows, stratified equally by ``strata``.

    Rows are sampled by a hash of ``key``, so the sample doesn't depend on the partitioning. They
    are prefiltered during the scan, so the shuffle size doesn't grow with the table.
    """
    stratum = col(strata) if strata else lit("")
    sizes = df.groupBy(stratum).count().take(limit + 1)
    if len(sizes) > limit:
        raise ParameterError(
            f"a sample of {limit} rows can't cover all values of {strata}"
        )
    if not sizes:
        return []
    quota = limit // len(sizes)
    fractions = create_map(
        *(lit(x) for name, n in sizes for x in (name, (2 * quota + 20) / n))
    )
    rand = uniform(col(key), lit("sample"))
    candidates = df.filter(rand < fractions[stratum]).select(
        struct("*").alias("row"), stratum.alias("stratum"), rand.alias("draw")
    )
    rank = row_number().over(Window.partitionBy("stratum").orderBy("draw", "row"))
    sampled_rows = (
        candidates.withColumn("rank", rank).filter(col("rank") <= quota).collect()
    )
    return [r.row for r in sorted(sampled_rows, key=lambda r: (r.stratum, r.rank))]


def uniform(*cols: Column) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]
