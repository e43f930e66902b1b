"""Capture log requests as JSON files and load them into the log table, once per event."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantlake.operators import events
from tenantlake.schemas import LOG_TABLE
from tenantlake.session import cached, run_in_parallel, materialize
from tenantlake.sources.lake import Lake
from tenantlake.sources.log_files import LogFiles
from tenantlake.sources.table import Table
from tenantlake.sources.timed import (
    MINUTE_COLUMN,
    TimePartitionedTable,
    collect_minute_ranges,
    with_time_columns,
)


def capture_requests(
    lake: Lake, requests_df: DataFrame, log_files: LogFiles
) -> DataFrame:
    """Convert requests to events, write the new ones to ``log_files``, and return all of them.

    Requests that can't be converted go to ``refused_log_requests``.
    """
    parsed_df = materialize(events.parse_requests(requests_df), "requests")
    events_df = events.requests_to_events(parsed_df)
    event_date = col("event_time").cast("date")
    min_date, max_date = events_df.agg(F.min(event_date), F.max(event_date)).first()
    rejected_df = events.get_dead_letters(parsed_df.filter(~events.is_storable()))
    writes = [
        partial(
            append_new_rows,
            lake.control("refused_log_requests"),
            rejected_df,
            "request_id",
        )
    ]
    if min_date:
        existing_ids_df = log_files.read(min_date, max_date).select("event_id")
        writes.append(
            partial(
                log_files.store,
                events_df.join(existing_ids_df, "event_id", "left_anti"),
            )
        )
    run_in_parallel(lake.spark, writes)
    return events_df


def store_dead_letters(lake: Lake, requests_df: DataFrame) -> DataFrame:
    """Idempotently append invalid requests to the dead-letter table, and return its contents."""
    table = lake.control("log_dead_letters")
    with cached(
        events.parse_requests(requests_df).select(*events.DEAD_LETTER_COLUMNS)
    ) as parsed_df:
        append_new_rows(table, events.get_dead_letters(parsed_df), "request_id")
    return table.read()


def ingest_records(lake: Lake, records_df: DataFrame) -> None:
    """Append new events to the log table and quarantine malformed records."""
    log_table = lake.operations(LOG_TABLE)
    is_valid = col("log_date").isNotNull()
    with cached(events.records_to_events(records_df)) as parsed_df:
        valid_df = with_time_columns(
            parsed_df.filter(is_valid).drop("raw_line"), "event_time"
        )
        malformed_df = parsed_df.filter(~is_valid).select("raw_line")
        actions = [
            malformed_df.count,
            partial(log_table.append, filter_new_events(log_table, valid_df)),
        ]
        if run_in_parallel(lake.spark, actions)[0]:
            append_new_rows(
                lake.control("unreadable_log_records"),
                malformed_df.distinct(),
                "raw_line",
            )


def read_log(lake: Lake) -> DataFrame:
    """Return the ingested events with their ``log_date``."""
    return lake.operations(LOG_TABLE).read().drop(MINUTE_COLUMN)


def filter_new_events(table: TimePartitionedTable, rows: DataFrame) -> DataFrame:
    """Return the deduplicated events not yet in ``table``, handling late and repeated delivery.

    ``rows`` must have the time columns. Duplicates share an event time, so existing ids are read
    only for the minutes present in ``rows``.
    """
    deduplicated_df = rows.dropDuplicates(["event_id"])
    if not table.exists():
        return deduplicated_df
    return deduplicated_df.join(
        table.read_spans(collect_minute_ranges(rows)).select("event_id"),
        "event_id",
        "left_anti",
    )


def append_new_rows(table: Table, rows: DataFrame, key: str) -> None:
    """Append the rows whose ``key`` is not already in the table."""
    if table.exists():
        rows = rows.join(table.read().select(key), key, "left_anti")
    table.append(rows)
