"""Time-partitioned event and metric tables optimized for reading short time ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, unix_date
from pyspark.sql.types import StructType

from tenantlake.functions.columns import any_of
from tenantlake.schemas import BIGINT, DATE, columns
from tenantlake.session import collect_control_rows
from tenantlake.sources.storage import Folder
from tenantlake.sources.table import Table

# Parquet statistics can't be used to filter on TIMESTAMP_NTZ, so rows also store an epoch minute.
MINUTE_COLUMN = "log_minute"
MINUTES_PER_DAY = 24 * 60

# Above this limit, the ranges separated by the smallest gaps are merged.
_MAX_RANGE_PREDICATES = 32

# An inclusive (start, end) range in minutes since the Unix epoch.
MinuteRange = tuple[int, int]


def with_time_columns(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the ``log_date`` and epoch minute columns, derived from ``timestamp_col``."""
    log_date = col(timestamp_col).cast("date")
    minute_of_day = expr(
        f"timestampdiff(MINUTE, CAST(log_date AS TIMESTAMP_NTZ), {timestamp_col})"
    )
    epoch_minute = unix_date(log_date).cast("long") * MINUTES_PER_DAY + minute_of_day
    return df.withColumn("log_date", log_date).withColumn(MINUTE_COLUMN, epoch_minute)


def collect_minute_ranges(df: DataFrame, margin: int = 0) -> list[MinuteRange]:
    """Return the minute range ``df`` covers in each hour, padded by ``margin`` on both sides."""
    hourly_df = (
        df.groupBy(floor(col(MINUTE_COLUMN) / 60))
        .agg(F.min(MINUTE_COLUMN), F.max(MINUTE_COLUMN))
        .dropna()
    )
    return sorted(
        (start - margin, end + margin)
        for _, start, end in collect_control_rows(hourly_df)
    )


class TimePartitionedTable(Table):
    """A table partitioned by day and sorted by minute; see :func:`with_time_columns`."""

    def __init__(
        self, root: Folder, home: str, schema: StructType | None = None
    ) -> None:
        declared_schema = schema and columns(schema, log_date=DATE, log_minute=BIGINT)
        super().__init__(
            root, home, ["log_date"], declared_schema, sort_by=[MINUTE_COLUMN]
        )

    def read_spans(
        self, ranges: Sequence[MinuteRange], located: bool = False
    ) -> DataFrame:
        """Read a superset of the rows in the sorted ``ranges``, pruning unrelated row groups."""
        epoch_days = {
            n
            for start, end in ranges
            for n in range(start // MINUTES_PER_DAY, end // MINUTES_PER_DAY + 1)
        }
        dates = [date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in epoch_days]
        return self.read(dates, located=located).filter(_range_predicate(ranges))


def _range_predicate(ranges: Sequence[MinuteRange]) -> Column:
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted({0, *indices_by_gap[: _MAX_RANGE_PREDICATES - 1], len(ranges)})
    return any_of(
        col(MINUTE_COLUMN).between(ranges[i][0], ranges[j - 1][1])
        for i, j in pairwise(splits)
    )
