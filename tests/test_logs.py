"""Tests for capturing log requests and ingesting log files."""

from __future__ import annotations

import json
import uuid
from datetime import date

import pyarrow.parquet as pq

from tenantlake.jobs.operations import log_capture, log_poison_quarantine
from tenantlake.operators import events
from tenantlake.plans import log_load
from tenantlake.schemas import EVENT_PAYLOAD, LOG_EVENTS, LOG_TABLE
from tests.building import timestamp_at_minute, local_path, table
from tests.comparing import in_order, sorted_rows

REQUIRED_FIELDS_JSON = '"tenant_id": "a", "event_type": "E", "status": "S"'

# Synthetic request bodies, both valid and deliberately malformed.
REQUEST_BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "\N{NO-BREAK SPACE}",
        "oops",
        "NaN",
        "1, 2",
        '1],["x"',
        "01",
    ),
    *(
        "null",
        "[]",
        '"text"',
        " 1.5 ",
        "true",
        "{}",
        "{'status': 'S'}",
        '{"a": 1,}',
        '{"a": "\n"}',
    ),
    *(
        "{" + REQUIRED_FIELDS_JSON,
        "{" + REQUIRED_FIELDS_JSON + "} x",
        "{" + REQUIRED_FIELDS_JSON + "}{}",
        "\n{" + REQUIRED_FIELDS_JSON + "}\n",
    ),
    *(
        "{" + REQUIRED_FIELDS_JSON + ", " + extra_fields + "}"
        for extra_fields in (
            '"status": null',
            '"Message": "x", "event_id": "mine", "extra": {"message": "y"}',
            '"message": "first", "message": "l\\u00e4st\\n\\ud83d\\udd29"',
            '"run_id": 7, "details": {"a": [1, true, null], "b": "é"}, "component": false',
            '"duration_seconds": "1.5"',
            '"duration_seconds": [1]',
            '"duration_seconds": {"a": 1, "a": 2}, "message": "after"',
            '"duration_seconds": null',
            '"duration_seconds": -2.5e1',
            '"duration_seconds": "x", "duration_seconds": 12',
            '"duration_seconds": 123456789012345678901234567890',
        )
    ),
]


def reference_parse_body(body):
    """Return the reject reason and, for a JSON object, the payload, using Python's parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def as_text(value):
        compact = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if value is None or isinstance(value, str) else compact

    if not (body or "").strip(" \t\r\n"):
        return "EMPTY", None
    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "INVALID_JSON", None
    if not isinstance(parsed, dict):
        return "NOT_OBJECT", None
    duration = parsed.get("duration_seconds")
    seconds = float(duration) if type(duration) in (int, float) else None
    payload = (
        *(as_text(parsed.get(name)) for name in EVENT_PAYLOAD.names[:-1]),
        seconds,
    )
    if any(parsed.get(name) is None for name in ("tenant_id", "event_type", "status")):
        return "INCOMPLETE", payload
    return "BAD_DURATION" if duration is not None and seconds is None else None, payload


def make_log_requests(spark, bodies):
    rows = [
        {"request_id": n, "received_at": timestamp_at_minute(n), "body": b}
        for n, b in enumerate(bodies)
    ]
    return table(spark, "log_requests", rows * 2)


def test_parse_requests_matches_strict_reference_parser(spark):
    for row in events.parse_requests(
        make_log_requests(spark, REQUEST_BODIES)
    ).collect():
        reason, payload = reference_parse_body(row.body)
        assert (row.reason, row.deliveries) == (reason, 2), row.body
        assert payload in (
            None,
            tuple(row[name] for name in EVENT_PAYLOAD.names),
        ), row.body


def test_exported_requests_produce_expected_events_and_dead_letters(spark, test_data):
    export_dir = test_data / "sf0.01"
    requests = pq.read_table(export_dir / "log_requests.parquet").to_pylist()
    expected_by_id = {
        req["request_id"]: (req["received_at"], *reference_parse_body(req["body"]))
        for req in requests
    }

    captured_df = log_capture(spark, str(export_dir))
    assert sorted_rows(captured_df.drop("event_id")) == in_order(
        (request_id, *payload, received_at.isoformat(), f"{received_at:%Y/%m/%d}")
        for request_id, (received_at, _, payload) in expected_by_id.items()
        if payload
    )
    ids = [uuid.UUID(event_id) for (event_id,) in sorted_rows(captured_df, "event_id")]
    assert len(set(ids)) == len(ids)
    assert sorted_rows(
        log_poison_quarantine(spark, str(export_dir)), "request_id", "reason"
    ) == in_order(
        (request_id, reason)
        for request_id, (_, reason, _) in expected_by_id.items()
        if reason
    )


def test_capture_is_idempotent(spark, lake):
    files = lake.log_files()
    bodies = ["{}", "oops", "{" + REQUIRED_FIELDS_JSON + "}"]
    for count in (2, 3):
        log_load.capture_requests(lake, make_log_requests(spark, bodies[:count]), files)
        dead_letters_df = log_load.store_dead_letters(
            lake, make_log_requests(spark, bodies[:count])
        )
    texts = [
        path.read_text()
        for path in (local_path(files.folder) / "2026/04/01").rglob("*.json")
    ]
    records = [json.loads(line) for line in "".join(texts).splitlines()]
    assert [list(record) for record in records] == [LOG_EVENTS.names] * 2
    assert sorted_rows(lake.control("refused_log_requests").read(), "body") == [
        ("oops",)
    ]
    assert sorted_rows(dead_letters_df, "request_id", "reason") == [
        (0, "INCOMPLETE"),
        (1, "INVALID_JSON"),
    ]


def test_ingest_preserves_fields_deduplicates_and_quarantines_corrupt_records(
    spark, lake
):
    event_rows = [
        {
            "event_id": "1",
            "message": "two\nlines é🔩",
            "details": "",
            "event_time": timestamp_at_minute(1e-6),
        },
        {
            "event_id": "2",
            "duration_seconds": float("inf"),
            "event_time": timestamp_at_minute(1440),
        },
    ]
    files = lake.log_files()
    files.store(table(spark, LOG_TABLE, event_rows * 2))
    # Synthetic, deliberately corrupted records.
    files.folder.create_text(
        "2026/04/01/torn.json", '{"event_id": "3", "ev\n{"event_id": "4"}\n'
    )
    for last_day in (date(2026, 4, 1), date.max):
        log_load.ingest_records(lake, files.read(last_day=last_day))
    ingested_df = log_load.read_log(lake).drop("log_date")
    assert sorted_rows(ingested_df) == sorted_rows(table(spark, LOG_TABLE, event_rows))
    assert lake.control("unreadable_log_records").read().count() == 2
