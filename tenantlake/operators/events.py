"""Operational event types and statuses, and parsing of raw requests and stored records into events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, struct, to_json, when

from tenantlake.functions import json
from tenantlake.functions.columns import any_of, first_matching_label
from tenantlake.functions.readable import is_full_match
from tenantlake.functions.text import name_based_uuid
from tenantlake.operators.ordered import sessionize_buckets
from tenantlake.schemas import EVENT_PAYLOAD, LOG_EVENTS, TIMESTAMP

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# The event types of a load run, in the order of its steps.
BRONZE_TO_SILVER = "BRONZE_TO_SILVER"
DQ_CHECK = "DQ_CHECK"
SILVER_TO_GOLD = "SILVER_TO_GOLD"
SCD_APPLY = "SCD_APPLY"

# The event types of a provisioning run.
WORKSPACE_CREATED = "WORKSPACE_CREATED"
WAREHOUSE_CREATED = "WAREHOUSE_CREATED"
PROVISIONING_SUCCESS = "TENANT_PROVISIONING_SUCCESS"
PROVISIONING_FAILED = "TENANT_PROVISIONING_FAILED"

# A request with one of these validation errors can't be stored as an event.
UNSTORABLE_REASONS = ("EMPTY", "INVALID_JSON", "NOT_OBJECT")
DEAD_LETTER_COLUMNS = ("request_id", "received_at", "body", "reason", "deliveries")

_REQUIRED_FIELDS = ("tenant_id", "event_type", "status")
_ISO_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)


def has_succeeded() -> Column:
    """Check whether the event's status is exactly SUCCESS."""
    return col("status") == SUCCESS


def has_failed() -> Column:
    """Check whether the event's status is exactly FAILED."""
    return col("status") == FAILED


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and ``columns`` once per event. Rows sharing an id are assumed identical."""
    return events.select("event_id", *columns).distinct()


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each distinct logging request into its ``deliveries`` count, payload and error, if any.

    The ``reason`` is one of ``UNSTORABLE_REASONS``, or INCOMPLETE or BAD_DURATION for a request that
    can be stored but lacks a required field or has an invalid duration.
    """
    body, raw_payload = col("body"), col("_sent")
    grouped_requests = requests.groupBy("request_id", "received_at", body)
    parsed = grouped_requests.agg(count("*").alias("deliveries")).withColumns(
        {
            "_text": json.strip_whitespace(body),
            "_sent": json.extract_json_fields(body, EVENT_PAYLOAD.names),
            "_seconds": json.extract_json_number(body, "duration_seconds"),
        }
    )
    reason = first_matching_label(
        {
            "EMPTY": body.isNull() | (col("_text") == ""),
            "INVALID_JSON": ~json.is_strict_json(body),
            "NOT_OBJECT": ~col("_text").startswith("{"),
            "INCOMPLETE": any_of(
                raw_payload[name].isNull() for name in _REQUIRED_FIELDS
            ),
            "BAD_DURATION": raw_payload.duration_seconds.isNotNull()
            & col("_seconds").isNull(),
        }
    )
    payload = raw_payload.withField("duration_seconds", col("_seconds"))
    return parsed.withColumns({"reason": reason, "_sent": payload}).select(
        *DEAD_LETTER_COLUMNS, "_sent.*"
    )


def is_storable() -> Column:
    """Check whether a parsed request's body is a JSON object."""
    return ~col("reason").isin(*UNSTORABLE_REASONS).eqNullSafe(True)


def requests_to_events(parsed: DataFrame) -> DataFrame:
    """Convert storable requests to events. The service assigns id and time, ignoring client values."""
    return parsed.filter(is_storable()).select(
        "request_id",
        name_based_uuid(concat_ws("@", "request_id", "received_at")).alias("event_id"),
        *EVENT_PAYLOAD.names,
        col("received_at").alias("event_time"),
    )


def get_dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the parsed requests that failed validation, with their raw body."""
    return parsed.filter(col("reason").isNotNull()).select(*DEAD_LETTER_COLUMNS)


def records_to_events(records: DataFrame) -> DataFrame:
    """Convert stored JSON records to events with a ``log_date``.

    A record that isn't JSON, or lacks a valid id or timestamp, has a null ``log_date`` and its text
    in ``raw_line``.
    """
    raw_time = col("event_time")
    is_valid = (
        col("raw_line").isNull()
        & col("event_id").isNotNull()
        & is_full_match(raw_time, _ISO_TIMESTAMP_PATTERN)
    )
    parsed = records.withColumn("_time", when(is_valid, raw_time.try_cast(TIMESTAMP)))
    raw_line = coalesce("raw_line", to_json(struct(*LOG_EVENTS.names)))
    return parsed.select(
        "event_id",
        *EVENT_PAYLOAD.names,
        col("_time").alias("event_time"),
        col("_time").cast("date").alias("log_date"),
        when(col("_time").isNull(), raw_line).alias("raw_line"),
    )


def collapse_retries(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Collapse identical payloads at most ``max_gap`` apart into the first event, counting attempts."""
    payload_columns = EVENT_PAYLOAD.names
    buckets = sessionize_buckets(
        deduplicate_events(events, *payload_columns, "event_time"),
        payload_columns,
        "event_time",
        max_gap,
        attempts=count("*"),
        first=F.min(struct("event_time", "event_id")),
    )
    sessions = buckets.groupBy(
        *payload_columns, col("burst_start").alias("event_time")
    ).agg(
        F.min("first").event_id.alias("event_id"),
        F.sum("attempts").alias("attempts"),
        F.max("last_at").alias("last_event_time"),
    )
    return sessions.select(*LOG_EVENTS.names, "attempts", "last_event_time")
