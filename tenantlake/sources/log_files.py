"""Operational events stored as immutable JSON Lines files in ``yyyy/MM/dd`` directories."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantlake.functions.readable import parse_folder_date
from tenantlake.functions.text import format_iso_timestamp
from tenantlake.schemas import EVENT_PAYLOAD, LOG_EVENTS, STRING, columns
from tenantlake.session import writer
from tenantlake.sources.storage import Folder, escape_glob, partition_value

# The ten stored fields, plus a corrupt record column for lines that fail to parse.
LOG_RECORD = columns(
    columns(event_id=STRING), EVENT_PAYLOAD, event_time=STRING, raw_line=STRING
)

_READ_OPTIONS = {"recursiveFileLookup": "true", "columnNameOfCorruptRecord": "raw_line"}


class LogFiles:
    """Reads and writes the log files under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def store(self, events_df: DataFrame) -> None:
        """Append ``events_df`` as a new batch of files, partitioned by event date."""
        batch_id = uuid.uuid4().hex
        staging_dir = f"_draft-{batch_id}"
        event_time = col("event_time")
        records_df = (
            events_df.select(*LOG_EVENTS.names)
            .withColumns(
                {
                    "day": event_time.cast("date"),
                    "event_time": format_iso_timestamp(event_time),
                }
            )
            .hint("rebalance", "day")
        )
        writer(records_df).partitionBy("day").json(
            self.folder / staging_dir, ignoreNullFields=False
        )
        for partition_dir in self.folder.find(f"{staging_dir}/day=*"):
            self.folder.move(
                partition_dir,
                f"{partition_value(partition_dir).replace('-', '/')}/{batch_id}",
            )

    def store_records(self, day: date, records: Sequence[Mapping[str, Any]]) -> None:
        """Write one step's small batch of events to a single file without starting a Spark job."""
        lines = "".join(json.dumps(record) + "\n" for record in records)
        self.folder.create_text(f"{day:%Y/%m/%d}/{uuid.uuid4().hex}.json", lines)

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Read the records in the date partitions from ``first_day`` to ``last_day``, inclusive."""
        paths = []
        for date_dir in self.folder.find("[0-9]*/[0-9]*/[0-9]*"):
            day = parse_folder_date(date_dir.replace("/", ""))
            if day and first_day <= day <= last_day:
                paths.append(escape_glob(self.folder / date_dir))
        return self.spark.read.schema(LOG_RECORD).options(**_READ_OPTIONS).json(paths)

    def stream(self, files_per_batch: int = 10_000) -> DataFrame:
        """Stream the records from all existing and newly arriving log files."""
        self.folder.ensure()
        reader = self.spark.readStream.schema(LOG_RECORD).options(**_READ_OPTIONS)
        return reader.option("maxFilesPerTrigger", files_per_batch).json(
            self.folder.path
        )
