"""Streaming metrics over operational events.

Every event must be counted exactly once in its event-time window, however late it arrives. A
watermark would drop late events, and without one executor state grows unbounded. Each monitor
therefore stores its seen event IDs and its metrics in time-sorted tables. A micro-batch reads back
only its own time ranges and usually just appends partial aggregates, so its cost doesn't grow
over the day.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tenantlake.errors import ParameterError
from tenantlake.functions.columns import first_matching_label
from tenantlake.operators.events import (
    BRONZE_TO_SILVER,
    SCD_APPLY,
    has_failed,
    has_succeeded,
)
from tenantlake.plans.log_load import filter_new_events
from tenantlake.schemas import LOG_EVENTS
from tenantlake.session import (
    cached,
    run_in_parallel,
    create_local_dataframe,
    snapshot_control_table,
)
from tenantlake.sources.lake import Lake
from tenantlake.sources.table import Transaction, IdempotencyKey
from tenantlake.sources.timed import (
    MINUTE_COLUMN,
    collect_minute_ranges,
    with_time_columns,
)
from tenantlake.streaming.job import StreamJob


class Monitor(ABC):
    """Maintains the metrics table ``figures`` from the deduplicated events of a stream."""

    # Columns stored in the ``seen`` table for each processed event.
    remembered = ("event_id",)

    def __init__(self, lake: Lake, name: str) -> None:
        self.lake = lake
        self.name = name
        self.seen = lake.operations(f"{name}_seen")
        self.figures = lake.operations(name)

    def job(self, events: DataFrame) -> StreamJob:
        """Build the streaming job that consumes ``events``."""
        empty_df = self.relevant(
            create_local_dataframe(self.lake.spark, [], LOG_EVENTS)
        )
        self.figures.extend(self.measure(empty_df).schema)
        stream = with_time_columns(self.relevant(events), "event_time")
        return StreamJob(self.lake, self.name, stream, self._on_batch)

    @abstractmethod
    def relevant(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns to aggregate, including ``event_id`` and ``event_time``."""

    @abstractmethod
    def measure(self, events: DataFrame) -> DataFrame:
        """Aggregate deduplicated events into metrics with date and minute columns."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the monitor's report as of the last completed batch."""

    def update(self, metrics_txn: Transaction, new_events: DataFrame) -> None:
        """Stage the metrics for ``new_events`` in ``metrics_txn``."""
        metrics_txn.write(self.measure(new_events))

    def _on_batch(self, batch_df: DataFrame, once: IdempotencyKey) -> None:
        """Deduplicate a micro-batch and update the metrics.

        Event IDs are committed last, so a retried batch finds the same new events.
        """
        if self.seen.includes(once):
            return
        metrics_txn = Transaction(self.figures, once)
        seen_txn = Transaction(self.seen, once)
        with cached(filter_new_events(self.seen, batch_df)) as new_events:
            writes = [
                partial(
                    seen_txn.write,
                    new_events.select(*self.remembered, "log_date", MINUTE_COLUMN),
                )
            ]
            if not self.figures.includes(once):
                writes.append(partial(self.update, metrics_txn, new_events))
            run_in_parallel(self.lake.spark, writes)
        metrics_txn.publish()
        seen_txn.publish()


class StatusWindows(Monitor):
    """Event counts and failure rates per tenant and event type in tumbling windows."""

    _KEY = ("window_start", "window_end", "tenant_id", "event_type")
    _COUNTS = ("event_count", "successes", "failures")

    def __init__(self, lake: Lake, minutes: int = 5) -> None:
        if 24 * 60 % minutes:
            raise ParameterError("the windows must divide a day")
        super().__init__(lake, f"status_windows_{minutes}m")
        self.minutes = minutes

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.select(
            "event_id", "tenant_id", "event_type", "status", "event_time"
        )

    def measure(self, events: DataFrame) -> DataFrame:
        counts = (
            _explode_windows(events, self.minutes, self.minutes)
            .groupBy(*self._KEY)
            .agg(count("*"), count_if(has_succeeded()), count_if(has_failed()))
        )
        return with_time_columns(counts.toDF(*self._KEY, *self._COUNTS), "window_start")

    def read(self) -> DataFrame:
        """Sum each window's partial counts (one row per batch) and add the failure rate."""
        totals = [F.sum(name).alias(name) for name in self._COUNTS]
        windows = self.figures.read().groupBy(*self._KEY).agg(*totals)
        return windows.withColumn("failure_rate", col("failures") / col("event_count"))


class FailureAlerts(Monitor):
    """One alert per active tenant and sliding window with at least ``threshold`` failures."""

    remembered = ("event_id", "tenant_id", "run_id", "event_time")
    _KEY = ["tenant_id", "window_start"]

    def __init__(
        self,
        lake: Lake,
        tenant_info: DataFrame,
        minutes: int = 60,
        slide_minutes: int = 15,
        threshold: int = 2,
    ) -> None:
        if minutes > 24 * 60:
            raise ParameterError("a window must not be longer than a day")
        super().__init__(
            lake, f"failure_alerts_{minutes}m_{slide_minutes}m_{threshold}"
        )
        self.tenants = snapshot_control_table(
            tenant_info.filter("is_active").select("tenant_id", "tenant_name")
        )
        self.minutes = minutes
        self.slide_minutes = slide_minutes
        self.threshold = threshold

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.filter(has_failed()).select(*self.remembered)

    def measure(self, events: DataFrame) -> DataFrame:
        alerts = (
            _explode_windows(
                events.join(self.tenants, "tenant_id"), self.minutes, self.slide_minutes
            )
            .groupBy(*self._KEY, "window_end", "tenant_name")
            .agg(
                count("*").alias("failures"),
                count_distinct("run_id").alias("runs"),
                F.max("event_time").alias("last_failure_at"),
            )
            .filter(col("failures") >= self.threshold)
        )
        return with_time_columns(alerts, "window_start")

    def update(self, metrics_txn: Transaction, new_events: DataFrame) -> None:
        """Recompute and upsert the affected windows, since distinct run counts aren't additive."""
        ranges = collect_minute_ranges(new_events, margin=self.minutes)
        failures = new_events
        if self.seen.exists():
            failures = new_events.unionByName(self.seen.read_spans(ranges))
        affected_windows = _explode_windows(
            new_events, self.minutes, self.slide_minutes
        ).select(*self._KEY)
        existing_alerts = self.figures.read_spans(ranges, located=True)
        stale_alerts = existing_alerts.join(affected_windows, self._KEY, "left_semi")
        affected_file_rows = metrics_txn.take_files(stale_alerts, self.figures.schema())
        # Write unchanged alerts to separate files so later batches don't rewrite them again.
        if not affected_file_rows.isLocal():
            metrics_txn.write(
                affected_file_rows.join(affected_windows, self._KEY, "left_anti")
            )
        metrics_txn.write(
            self.measure(failures).join(affected_windows, self._KEY, "left_semi")
        )

    def read(self) -> DataFrame:
        return self.figures.read().drop("log_date", MINUTE_COLUMN)


class RunProgress(Monitor):
    """Flags load runs that missed their deadline: ended late (OVERDUE) or not at all (SILENT)."""

    _RUN = ("run_id", "tenant_id")

    def __init__(
        self, lake: Lake, max_duration: timedelta = timedelta(minutes=10)
    ) -> None:
        super().__init__(lake, "run_progress")
        self.allowed = max_duration

    def relevant(self, events: DataFrame) -> DataFrame:
        return events.select(
            "event_id", *self._RUN, "event_type", "status", "event_time"
        )

    def measure(self, events: DataFrame) -> DataFrame:
        event_type = col("event_type")
        event_time = col("event_time")
        is_terminal = has_failed() | (has_succeeded() & (event_type == SCD_APPLY))
        progress = events.select(
            *self._RUN,
            when(event_type == BRONZE_TO_SILVER, event_time).alias("started_at"),
            when(is_terminal, event_time).alias("ended_at"),
            event_time.alias("last_event_at"),
            lit(1).cast("bigint").alias("event_count"),
        )
        return with_time_columns(self._combined(progress), "last_event_at")

    def read(self) -> DataFrame:
        """Return the flagged runs.

        Verdicts are computed at read time, so a late-arriving terminal event can clear a flag.
        """
        progress = self.figures.read()
        max_event_time = progress.select(F.max("last_event_at")).scalar()
        deadline = col("started_at") + lit(self.allowed)
        ended_at = col("ended_at")
        verdict = first_matching_label(
            {
                "OVERDUE": ended_at > deadline,
                "SILENT": ended_at.isNull() & (deadline < max_event_time),
            }
        )
        return (
            self._combined(progress.dropna(subset=self._RUN))
            .select(
                *self._RUN,
                "started_at",
                ended_at,
                verdict.alias("verdict"),
                "event_count",
            )
            .filter(col("verdict").isNotNull())
        )

    def _combined(self, progress: DataFrame) -> DataFrame:
        return progress.groupBy(*self._RUN).agg(
            F.min("started_at").alias("started_at"),
            F.min("ended_at").alias("ended_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.sum("event_count").alias("event_count"),
        )


def _explode_windows(events: DataFrame, minutes: int, slide_minutes: int) -> DataFrame:
    """Explode each event into one row per time window that contains it."""
    window = F.window("event_time", f"{minutes} minutes", f"{slide_minutes} minutes")
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return events.withColumn("window", window).withColumns(bounds)
