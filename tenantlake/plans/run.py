"""Pipeline run context: the id and timestamp shared by all steps, and event logging."""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenantlake.errors import SettingError
from tenantlake.functions.columns import timestamp_ntz_lit
from tenantlake.operators.events import FAILED, SUCCESS
from tenantlake.operators.settings import LOG_DESTINATION, setting
from tenantlake.schemas import WAREHOUSE_PREFIX
from tenantlake.sources.lake import Lake
from tenantlake.sources.table import IdempotencyKey

logger = logging.getLogger(__name__)

SETTINGS = "SETTINGS"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


class EventContext(NamedTuple):
    """The tenant and details attached to a log event."""

    tenant_id: str | None
    details: str | None = None


@dataclass(frozen=True)
class Run:
    """A pipeline run. Rows are stamped with ``run_time``, so reusing it makes reruns reproducible.

    If ``held_events`` is a list, events are buffered there until the caller decides to write them.
    """

    lake: Lake
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    run_time: datetime = field(default_factory=utc_now)
    log_destination: str | None = None
    warehouse_ids: Mapping[str, str | None] = field(default_factory=dict)
    held_events: list[dict] | None = None

    @property
    def spark(self) -> SparkSession:
        """The lake's Spark session."""
        return self.lake.spark

    @property
    def run_date(self) -> date:
        """The effective date for versions that this run inserts or expires."""
        return self.run_time.date()

    def in_environment(
        self, env_config: DataFrame, environment: str, strict: bool = True
    ) -> Run:
        """Return a copy of this run that logs to the environment's log destination.

        A missing or ambiguous setting is logged to the default destination and raised if ``strict``
        is set; otherwise the run keeps logging there. Destinations are identified by a hash because
        the address may contain an access key.
        """
        try:
            address = setting(env_config, environment, LOG_DESTINATION)
        except SettingError as error:
            self.log(
                SETTINGS, [EventContext(None, f"environment: {environment}")], error
            )
            if strict:
                raise
            return self
        return replace(
            self, log_destination=hashlib.sha256(address.encode()).hexdigest()[:16]
        )

    def table_load(self, tenant_id: str, source: str, target: str) -> EventContext:
        """Build the event context for a load from ``source`` into ``target``."""
        warehouse_id = self.warehouse_ids.get(tenant_id) or WAREHOUSE_PREFIX + tenant_id
        return EventContext(
            tenant_id,
            f"warehouse_id: {warehouse_id}, source: {source}, target: {target}",
        )

    def log(
        self,
        event_type: str,
        contexts: Iterable[EventContext],
        error: object = None,
        duration_seconds: float | None = None,
        component: str = "ELT",
    ) -> None:
        """Log one event per context, with status FAILED if ``error`` is given. Never raises.

        A duration shared by several tenants can't be attributed to any one of them, so it is logged
        in an additional event with no tenant.
        """
        now, contexts = utc_now(), list(contexts)
        durations = [duration_seconds and round(duration_seconds, 2)] * len(contexts)
        tenants = {context.tenant_id for context in contexts}
        if duration_seconds is not None and len(tenants) > 1:
            durations = [None] * len(contexts) + durations[:1]
            contexts.append(EventContext(None, f"tenants: {len(tenants)}"))
        records = [
            {
                "event_id": str(uuid.uuid4()),
                "run_id": self.run_id,
                "tenant_id": context.tenant_id,
                "event_type": event_type,
                "component": component,
                "details": context.details,
                "status": SUCCESS if error is None else FAILED,
                "message": (
                    "Step finished" if error is None else f"Step stopped: {error}"
                ),
                "duration_seconds": duration,
                "event_time": now.isoformat(),
            }
            for context, duration in zip(contexts, durations)
        ]
        self.store(records)

    def store(self, records: Sequence[dict]) -> None:
        """Write events to the log destination, or buffer them in ``held_events``. Never raises."""
        if self.held_events is not None:
            self.held_events.extend(records)
            return
        try:
            for day in sorted({record["event_time"][:10] for record in records}):
                day_records = [
                    record for record in records if record["event_time"].startswith(day)
                ]
                log_files = self.lake.log_files(self.log_destination)
                log_files.store_records(date.fromisoformat(day), day_records)
        except Exception:
            logger.warning("%d events were not logged", len(records), exc_info=True)

    @contextmanager
    def step(
        self,
        event_type: str,
        contexts: Iterable[EventContext],
        component: str = "ELT",
        failure_type: str | None = None,
    ) -> Iterator[None]:
        """Time a block and log its outcome for each entry still in ``contexts`` on exit.

        Exceptions are re-raised.
        """
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            duration_seconds = time.monotonic() - start_time
            self.log(
                failure_type or event_type, contexts, error, duration_seconds, component
            )
            raise
        self.log(event_type, contexts, None, time.monotonic() - start_time, component)

    def record(
        self, table_name: str, df: DataFrame, idempotent: bool = False
    ) -> DataFrame:
        """Append ``df`` to a history table under this run's id, and return the stored rows.

        If ``idempotent`` is set, a restarted run keeps the rows from its first write.
        """
        table = self.lake.control(table_name)
        audit_columns = {
            "run_id": lit(self.run_id),
            "recorded_at": timestamp_ntz_lit(self.run_time),
        }
        transaction = table.append(
            df.withColumns(audit_columns),
            IdempotencyKey(self.run_id) if idempotent else None,
        )
        stored_df = table.read() if idempotent else transaction.added()
        return stored_df.filter(col("run_id") == self.run_id).select(*df.columns)
