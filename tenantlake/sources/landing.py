"""The landing zone: raw CSV files partitioned by tenant and date, retained for replay.

A file is either uploaded directly by its producer, or written by :meth:`LandingZone.land` as part
files that each start with the header::

    tenant_id=<t>/ingestion_date=<d>/<source>.csv
    tenant_id=<t>/ingestion_date=<d>/part=<source>.<delivery>.<header digest>.<n>/

A delivery is committed once its receipt (commit marker) is written. The latest version of a file
supersedes all earlier ones.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    greatest,
    lit,
    ltrim,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    spark_partition_id,
    substr,
    substring_index,
    try_url_decode,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tenantlake.functions.csv import is_record
from tenantlake.functions.readable import parse_folder_date
from tenantlake.operators.keyed import union_all
from tenantlake.operators.records import CsvRecords
from tenantlake.schemas import (
    FILE_KEY,
    PARTITION_KEY,
    STRING,
    TABLES,
    TIMESTAMP,
    columns,
)
from tenantlake.session import (
    distinct_values,
    create_local_dataframe,
    materialize,
    writer,
)
from tenantlake.sources.storage import (
    Folder,
    escape_glob,
    partition_folder,
    partition_value,
)

PART_BYTES = 32 * 1024 * 1024

# Spark's CSV reader skips lines with no character above U+0020, and treats NUL, line breaks and the
# delimiter specially. Only affected records are percent-encoded, and flagged with a prefix.
_ENCODED_PREFIX = "\x1e"
_VISIBLE_CHARACTER = r"[^\x00-\x20]"
_PLAIN_LINE_PATTERN = r"\A(?!\x1e)[^\x00\n\r\x1f]++\z"
_CONTROL_CHARACTER = r"[\x00-\x08\x0a-\x1f]"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_UNUSED_SEPARATOR = "\x1f"
_TENANT_PARTITION_PREFIX = "/tenant_id="
_WITHDRAWN = "_withdrawn"
_CONTENTS = "_contents"
_RECEIPTS = "receipts"

_FILE_KEY_SCHEMA = columns(**dict.fromkeys(FILE_KEY, STRING))
_FILE_LOCATION_SCHEMA = columns(_FILE_KEY_SCHEMA, place=STRING)


@dataclass(frozen=True)
class LandedFile:
    """The latest version of a landed file. ``marker`` is the path whose arrival committed it."""

    tenant_id: str
    folder_date: str
    source_table: str
    places: tuple[str, ...]
    marker: str

    @property
    def names(self) -> tuple[str, str, str]:
        """The file key: tenant ID, partition date and source table."""
        return self.tenant_id, self.folder_date, self.source_table

    @property
    def date(self) -> date | None:
        """The parsed partition date, or None if it is invalid."""
        return parse_folder_date(self.folder_date)


class LandingZone:
    """Reads and writes the landed files under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def land(self, lines_df: DataFrame, part_bytes: int = PART_BYTES) -> None:
        """Write and commit raw CSV lines, unchanged, as part files of about ``part_bytes``."""
        for receipt_path in self.store(lines_df, lit(0), part_bytes):
            self.confirm(receipt_path)

    def store(
        self, lines_df: DataFrame, delivery_number: Column, part_bytes: int = PART_BYTES
    ) -> list[str]:
        """Stage one delivery per distinct ``delivery_number`` and return the receipt paths.

        A delivery is invisible to loads until its receipt path is passed to :meth:`confirm`.
        """
        batch_id = f"{datetime.now(UTC):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        line = col("csv_line")
        group_keys = [*FILE_KEY, "header", "delivery"]
        header = coalesce("csv_header", lit(""))
        keyed_df = lines_df.select(*FILE_KEY, header, delivery_number, line).toDF(
            *group_keys, "csv_line"
        )
        total_bytes = greatest(F.sum(octet_length(line)), lit(1))
        layout_df = keyed_df.groupBy(*group_keys).agg(
            ceil(total_bytes / part_bytes).alias("parts"),
            format_string(f"{batch_id}-%04d", "delivery").alias("delivery_name"),
        )
        stem = concat_ws(".", "source_table", "delivery_name", md5("header"))
        layout_df, layout_path = (
            layout_df.withColumn("stem", stem),
            self.folder / f"{_CONTENTS}/{batch_id}",
        )
        writer(layout_df).parquet(layout_path)
        layout_df = self.spark.read.schema(layout_df.schema).parquet(
            escape_glob(layout_path)
        )

        # Salt the hash with the input partition ID so duplicate lines also spread across parts.
        part_number = pmod(xxhash64(line, "split"), col("parts"))
        records_df = (
            keyed_df.filter(is_record(line))
            .withColumn("split", spark_partition_id())
            .join(layout_df, group_keys)
            .select(
                *PARTITION_KEY,
                concat_ws(".", "stem", part_number),
                lit(1),
                _encode_line(line),
            )
        )
        all_part_numbers = explode(sequence(lit(0), col("parts") - 1))
        headers_df = layout_df.withColumn("number", all_part_numbers).select(
            *PARTITION_KEY,
            concat_ws(".", "stem", "number"),
            lit(0),
            _header_line(col("header")),
        )
        parts_df = (
            records_df.union(headers_df)
            .toDF(*PARTITION_KEY, "part", "rank", "line")
            .repartition(*PARTITION_KEY, "part")
            .sortWithinPartitions(*PARTITION_KEY, "part", "rank")
            .drop("rank")
        )
        part_writer = (
            writer(parts_df)
            .option("maxRecordsPerFile", 0)
            .partitionBy(*PARTITION_KEY, "part")
        )
        part_writer.mode("append").text(self.folder.path)
        return [_receipt(name) for name in distinct_values(layout_df, "delivery_name")]

    def confirm(self, receipt_path: str) -> None:
        """Commit a staged delivery, superseding earlier versions of its files."""
        self.folder.create_text(receipt_path, receipt_path)

    def files(
        self,
        tenant_id: str | None = None,
        folder_date: str | None = None,
        source_table: str | None = None,
    ) -> list[LandedFile]:
        """List the files matching the given filters, using only directory listings."""
        landed_files = self._files_in([_partition_glob(tenant_id, folder_date)])
        return [
            file for file in landed_files if source_table in (None, file.source_table)
        ]

    def files_beside(self, markers: Iterable[str]) -> list[LandedFile]:
        """List the files in the partitions affected by ``markers``, without scanning any others."""
        patterns = set()
        for marker in markers:
            parent_dir, _, filename = marker.rpartition("/")
            if parent_dir != _RECEIPTS:
                patterns.add(escape_glob(parent_dir))
                continue
            delivery_name = filename.removesuffix(".receipt")
            layout_path = escape_glob(
                self.folder / f"{_CONTENTS}/{delivery_name.rpartition('-')[0]}"
            )
            delivery_df = self.spark.read.parquet(layout_path).filter(
                col("delivery_name") == delivery_name
            )
            patterns.update(
                _partition_glob(*row)
                for row in delivery_df.select(*PARTITION_KEY).toLocalIterator()
            )
        return self._files_in(patterns)

    def withdraw(self, tenant_ids: Collection[str]) -> list[str]:
        """Soft-delete tenant directories so loads skip them until purged. Return their paths."""
        tenant_dirs = [
            path
            for path in self.folder.find("tenant_id=*")
            if partition_value(path) in tenant_ids
        ]
        for tenant_dir in tenant_dirs:
            if not self.folder.exists(f"{tenant_dir}/{_WITHDRAWN}"):
                self.folder.create_text(f"{tenant_dir}/{_WITHDRAWN}", "")
        return [self.folder / tenant_dir for tenant_dir in tenant_dirs]

    def arrivals(self, files_per_batch: int = 1000) -> DataFrame:
        """Stream the ``marker`` path of each arriving file without reading file contents."""
        self.folder.ensure()
        listing_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(recursiveFileLookup=True, pathGlobFilter="*.{csv,receipt}")
            .option("maxFilesPerTrigger", files_per_batch)
            .load(self.folder.path)
        )
        marker_pattern = "(?:tenant_id=[^/]*/ingestion_date=[^/]*|receipts)/[^/]*$"
        return listing_df.select(
            regexp_extract("path", marker_pattern, 0).alias("marker")
        )

    def read(self, files: Sequence[LandedFile]) -> CsvRecords:
        """Read the records of ``files`` in one splittable scan, even if their headers differ.

        Headers are also extracted on the executors, as the first non-blank line of each file's
        first split.
        """
        locations = [
            (*file.names, relative_path)
            for file in files
            for relative_path in file.places
        ]
        paths = [
            escape_glob(self.folder / relative_path) for *_, relative_path in locations
        ]
        # Match URIs on their path within the landing zone, since the scheme's format varies.
        stored_as = substring_index(
            "_metadata.file_path", _TENANT_PARTITION_PREFIX, -1
        ).alias("stored_as")

        line = ltrim("value", lit(_BYTE_ORDER_MARK))
        first_lines_df = (
            self.spark.read.text(paths, recursiveFileLookup=True)
            .filter(
                (col("_metadata.file_block_start") == 0)
                & line.rlike(_VISIBLE_CHARACTER)
            )
            .select(
                stored_as,
                line.alias("line"),
                monotonically_increasing_id().alias("number"),
            )
            .groupBy(F.hash("stored_as"), "stored_as")
            .agg(min_by("line", "number").alias("csv_header"))
        )
        decoded_path = url_decode(replace("stored_as", lit("+"), lit("%2B")))
        relative_path = concat(
            lit(_TENANT_PARTITION_PREFIX[1:]), substring_index(decoded_path, "/", 3)
        )
        headers_df = (
            create_local_dataframe(self.spark, locations, _FILE_LOCATION_SCHEMA)
            .join(first_lines_df.withColumn("place", relative_path), "place", "left")
            .select(*FILE_KEY, "csv_header", "stored_as")
            .withColumn("header_no", monotonically_increasing_id())
        )
        raw_df = self.spark.read.csv(
            paths,
            columns(line=STRING),
            sep=_UNUSED_SEPARATOR,
            quote="",
            header=True,
            recursiveFileLookup=True,
        )
        records_df = raw_df.select(
            stored_as, _decode_line(col("line")).alias("csv_line")
        )
        return CsvRecords(materialize(headers_df, "headers"), records_df, ["stored_as"])

    def lines(self) -> DataFrame:
        """Read all files as one row per line, plus a null line each so that empty files appear."""
        files = self.files()
        modified_times = {
            marker: self.folder.modified_at(marker)
            for marker in {file.marker for file in files}
        }
        arrivals = [(*file.names, modified_times[file.marker]) for file in files]
        arrivals_df = create_local_dataframe(
            self.spark, arrivals, columns(_FILE_KEY_SCHEMA, landed_at=TIMESTAMP)
        )
        csv_records = self.read(files)
        lines_df = union_all([csv_records.headers, csv_records.joined()])
        return arrivals_df.join(lines_df, list(FILE_KEY), "left").select(
            TABLES["bronze_lines"].names
        )

    def _latest(self, markers: Sequence[str]) -> str:
        if len(markers) == 1:
            return markers[0]
        return max(
            markers, key=lambda marker: (self.folder.modified_at(marker), marker)
        )

    def _files_in(self, patterns: Iterable[str]) -> list[LandedFile]:
        """Return the latest version of each file in the partitions matching the glob patterns."""
        exists = cache(self.folder.exists)
        versions = defaultdict(lambda: defaultdict(list))
        for path in sorted(
            {path for pattern in patterns for path in self.folder.find(f"{pattern}/*")}
        ):
            tenant_dir, date_dir, name = path.split("/")
            partition_values = partition_value(tenant_dir), partition_value(date_dir)
            if exists(f"{tenant_dir}/{_WITHDRAWN}"):
                continue
            if name.startswith("part="):
                source_table, delivery_name, _, _ = partition_value(name).rsplit(".", 3)
                if exists(_receipt(delivery_name)):
                    versions[*partition_values, source_table][
                        _receipt(delivery_name)
                    ].append(path)
            elif name.endswith(".csv") and not name.startswith(("_", ".")):
                versions[*partition_values, name.removesuffix(".csv")][path].append(
                    path
                )
        latest_markers = {
            key: self._latest(list(paths_by_marker))
            for key, paths_by_marker in sorted(versions.items())
        }
        return [
            LandedFile(*key, tuple(versions[key][marker]), marker)
            for key, marker in latest_markers.items()
        ]


def _receipt(delivery_name: str) -> str:
    return f"{_RECEIPTS}/{delivery_name}.receipt"


def _partition_glob(tenant_id: str | None, folder_date: str | None) -> str:
    """Build a glob for a partition's raw and Spark-escaped paths. None matches any value."""

    def segment_glob(column_name: str, value: str | None) -> str:
        if value is None:
            return f"{column_name}=*"
        unescaped = f"{column_name}={value}"
        variants = (
            [unescaped]
            if "/" not in value and partition_value(unescaped) == value
            else []
        )
        variants = {*variants, partition_folder(column_name, value)}
        return (
            "{"
            + ",".join(escape_glob(variant).replace(",", r"\,") for variant in variants)
            + "}"
        )

    return "/".join(map(segment_glob, PARTITION_KEY, (tenant_id, folder_date)))


def _header_line(header: Column) -> Column:
    """Sanitize a header. A blank one becomes a single comma, because readers skip blank lines."""
    line = regexp_replace(header, _CONTROL_CHARACTER, " ")
    return when(line.rlike(r"\S"), line).otherwise(",")


def _encode_line(line: Column) -> Column:
    encoded = concat(lit(_ENCODED_PREFIX), url_encode(line))
    return when(
        line.rlike(_PLAIN_LINE_PATTERN) & line.rlike(_VISIBLE_CHARACTER), line
    ).otherwise(encoded)


def _decode_line(line: Column) -> Column:
    decoded = try_url_decode(substr(line, lit(2)))
    return coalesce(when(line.startswith(_ENCODED_PREFIX), decoded), line)
