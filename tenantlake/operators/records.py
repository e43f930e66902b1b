"""Parsing, validation and schema inference for CSV records.

A *lines DataFrame* has one row per line of a file: the file's ``tenant_id``, ``ingestion_date``
(the raw folder string) and ``source_table``, its ``csv_header`` and the ``csv_line``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, StructType

from tenantlake.functions import csv
from tenantlake.functions.columns import explode_matching_labels, first_matching_label
from tenantlake.functions.readable import (
    TYPE_PATTERNS,
    folder_date,
    is_full_match,
    parse_as,
)
from tenantlake.operators.keyed import join_per_key
from tenantlake.schemas import (
    AUDIT,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    FILE_KEY,
    INT,
    MAX_COLUMNS,
    RESERVED,
    PARTITION_KEY,
    STRING,
    TIMESTAMP,
    columns,
)
from tenantlake.session import materialize, ensure_parallelism

# Candidate types for inference. Numeric types are ordered from narrowest to widest.
_NUMERIC = (INT, BIGINT, DOUBLE)
_INFERRED = (*_NUMERIC, BOOLEAN, DATE, TIMESTAMP, STRING)
TYPE_NAMES = ["int", "bigint", "double", "boolean", "date", "timestamp", "string"]


@dataclass(frozen=True)
class CsvRecords:
    """The records and headers of a set of CSV files, stored in separate DataFrames.

    ``headers`` has the file key columns, ``csv_header`` and a ``header_no`` for each value of the
    join key ``key``. ``records`` has the join key and the ``csv_line``.
    """

    headers: DataFrame
    records: DataFrame
    key: Sequence[str]

    @classmethod
    def of_table(cls, lines: DataFrame) -> CsvRecords:
        """Split a lines DataFrame into headers and records."""
        key = [*FILE_KEY, "csv_header"]
        headers = lines.select(key).distinct()
        headers_with_id = headers.withColumn("header_no", monotonically_increasing_id())
        records = lines.filter(csv.is_record(col("csv_line"))).select(*key, "csv_line")
        return cls(
            materialize(headers_with_id, "headers"), ensure_parallelism(records), key
        )

    @property
    def named_headers(self) -> DataFrame:
        """The headers with their parsed, lowercase column ``names``."""
        return self.headers.withColumn("names", csv.parse_header(col("csv_header")))

    def joined(self, **header_cols: Column) -> DataFrame:
        """Join records to their parsed headers, evaluating ``header_cols`` once per header."""
        return join_per_key(
            self.records, self.named_headers.withColumns(header_cols), self.key, "inner"
        )

    def column_names(
        self, limit: int = MAX_COLUMNS, known: Collection[str] = ()
    ) -> list[str]:
        """Return up to ``limit`` non-empty column names that are not in ``known``, sorted.

        If the limit is exceeded, names from headers with the fewest new columns take priority.
        """
        new_names = self._new_names(known).select(
            size("names").alias("n"), explode("names")
        )
        ranked = new_names.groupBy("col").agg(F.min("n").alias("n")).orderBy("n", "col")
        return sorted(row.col for row in ranked.limit(limit).collect())

    def files_beyond(self, known: Collection[str]) -> DataFrame:
        """Return the files whose header has a column name that is not in ``known``."""
        return (
            self._new_names(known)
            .filter(size("names") > 0)
            .select(*FILE_KEY)
            .distinct()
        )

    def _new_names(self, known: Collection[str]) -> DataFrame:
        excluded_names = split(lit(",".join(["", *known])), ",")
        return self.named_headers.withColumn(
            "names", array_except("names", excluded_names)
        )


def parse_records(csv_records: CsvRecords, schema: StructType) -> DataFrame:
    """Parse records into the columns of ``schema``, followed by their folder's tenant and date.

    Fields are matched by header name. Missing, empty and unparseable fields become null, and extra
    fields are ignored. Records in folders with an invalid date are dropped.
    """
    positions = [csv.header_index(col("names"), name) for name in schema.names]
    parsed_cols = [
        _parse_field(col(f"_field_{i}"), field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    fields_df = _with_fields(csv_records, positions).filter(col("_day").isNotNull())
    return fields_df.withColumn("ingestion_date", col("_day")).select(
        *parsed_cols, *PARTITION_KEY
    )


def validate_records(
    csv_records: CsvRecords, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return each record with the ``reason`` a strict load would reject it, or null if valid.

    The reason is BAD_FOLDER_DATE, FIELD_COUNT, or BAD_VALUE with the leftmost ``bad_column``.
    """
    checks = _typed_field_positions(schemas)
    invalid_positions = [lit(None), lit(None)]
    for i, (data_type, _) in enumerate(checks):
        raw_value = col(f"_field_{i}")
        is_unparseable = (raw_value != "") & parse_as(raw_value, data_type).isNull()
        invalid_positions.append(when(is_unparseable, col(f"_place_{i}")))

    fields_df = _with_fields(csv_records, [position for _, position in checks])
    checked_df = fields_df.withColumn(
        "_bad_place", least(*invalid_positions).cast("int")
    )
    reason = first_matching_label(
        {
            "BAD_FOLDER_DATE": col("_day").isNull(),
            "FIELD_COUNT": size("_fields") != size("names"),
            "BAD_VALUE": col("_bad_place").isNotNull(),
        }
    )
    bad_column = when(col("reason") == "BAD_VALUE", get("names", "_bad_place"))
    return checked_df.withColumn("reason", reason).select(
        *FILE_KEY, "csv_header", "csv_line", "reason", bad_column.alias("bad_column")
    )


def infer_types(
    csv_records: CsvRecords, group_by: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Infer the narrowest type that fits each column, per file or other ``group_by`` key.

    ``loses_zeros`` flags numeric columns that contain a value with leading zeros. Each value is
    first mapped to its own narrowest type, so only one small row per column is shuffled.
    """
    text = col("text")
    fields = posexplode(csv.split_fields(col("csv_line"))).alias("place", "text")
    is_zero_padded = (text.startswith("0") | text.startswith("-0")) & text.rlike(
        "^-?0[0-9]"
    )
    position_stats = (
        csv_records.joined()
        .select("header_no", fields)
        .filter(text != "")
        .withColumn("type_no", _narrowest_type_index(text))
        .groupBy("header_no", "place")
        .agg(F.min("type_no"), F.max("type_no"), count("*"), bool_or(is_zero_padded))
        .toDF("header_no", "place", "narrowest", "widest", "values", "padded")
    )
    names, name = col("names"), col("column_name")
    exploded = csv_records.named_headers.select(
        "*", posexplode(names).alias("place", "column_name")
    )
    header_fields = exploded.filter(
        (name != "") & (col("place") == csv.header_index(names, name))
    )

    widest = F.max("widest")
    is_numeric = widest < len(_NUMERIC)
    is_compatible = is_numeric | (F.min("narrowest") == widest)
    return (
        header_fields.join(position_stats, ["header_no", "place"], "left")
        .groupBy(*group_by, name)
        .agg(
            when(is_compatible, lit(TYPE_NAMES)[widest])
            .otherwise("string")
            .alias("inferred_type"),
            coalesce(F.sum("values"), lit(0)).alias("value_count"),
            (is_numeric & bool_or("padded")).eqNullSafe(True).alias("loses_zeros"),
        )
    )


def inferred_schema(
    csv_records: CsvRecords, min_numeric_type: DataType = BIGINT
) -> StructType:
    """Infer a storage schema by merging the non-string types inferred for each file.

    String results are ignored, so a file with an unparseable value doesn't affect that column's
    type. Numeric types resolve to the widest one, and at least ``min_numeric_type``. Other type
    conflicts and zero-padded codes fall back to string.
    """
    inferred = col("inferred_type")
    candidates = infer_types(csv_records).groupBy("column_name")
    candidates = candidates.agg(
        collect_set(when(inferred != "string", inferred)), F.max("loses_zeros")
    )
    column_types = {}
    for name, type_names, loses_zeros in sorted(
        candidates.limit(MAX_COLUMNS + len(RESERVED)).collect()
    ):
        types = {_INFERRED[TYPE_NAMES.index(type_name)] for type_name in type_names}
        if types and types <= set(_NUMERIC):
            types = {max(*types, min_numeric_type, key=_NUMERIC.index)}
        column_types[name] = (
            types.pop() if len(types) == 1 and not loses_zeros else STRING
        )
    return columns(**column_types)


def unreadable_fields(csv_records: CsvRecords, schema: StructType) -> DataFrame:
    """Count unparseable ``fields`` per file and ``schema`` column, with an ``example`` value."""
    typed_fields = [field for field in schema if field.dataType in TYPE_PATTERNS]
    entries = []
    for i, field in enumerate(typed_fields):
        raw_value = col(f"_field_{i}")
        is_unparseable = (raw_value != "") & parse_as(
            raw_value, field.dataType
        ).isNull()
        entries += [lit(field.name), when(is_unparseable, raw_value)]
    invalid_values = explode(create_map(*entries).cast("map<string, string>"))
    return (
        _with_fields(
            csv_records, [csv.header_index(col("names"), f.name) for f in typed_fields]
        )
        .select(*FILE_KEY, invalid_values.alias("column_name", "text"))
        .dropna(subset="text")
        .groupBy(*FILE_KEY, "column_name")
        .agg(count("*").alias("fields"), F.min("text").alias("example"))
    )


def header_drift(lines: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Detect schema drift between each file's header and the expected ``schemas``.

    Takes a lines DataFrame and reports columns as MISSING, RESERVED, EXTRA, MOVED or CASE.
    """
    expected = coalesce(
        *(
            when(col("source_table") == name, lit(schema.names))
            for name, schema in schemas.items()
        )
    )
    headers = (
        lines.filter(col("source_table").isin(*schemas))
        .select(*FILE_KEY, "csv_header")
        .distinct()
        .select(
            *FILE_KEY,
            expected.alias("expected"),
            csv.parse_header(col("csv_header")).alias("found"),
            split("csv_header", ",").alias("spelled"),
        )
        .withColumn("column_name", explode(array_union("expected", "found")))
    )
    name = col("column_name")
    is_expected = array_contains("expected", name)
    is_present = array_contains("found", name)
    rank_in_file = array_position(array_intersect("found", "expected"), name)
    rank_in_table = array_position(array_intersect("expected", "found"), name)
    raw_name = get("spelled", csv.header_index(col("found"), name))
    drift = explode_matching_labels(
        {
            "MISSING": ~is_present,
            "RESERVED": name.isin(AUDIT.names),
            "EXTRA": ~is_expected & ~name.isin("", *AUDIT.names),
            "MOVED": rank_in_file != rank_in_table,
            "CASE": is_expected & (raw_name != name),
        }
    )
    return headers.select(*FILE_KEY, "column_name", drift.alias("drift")).distinct()


def _with_fields(csv_records: CsvRecords, positions: Sequence[Column]) -> DataFrame:
    """Add the folder date as ``_day`` and the value at ``positions[n]`` as ``_field_<n>``."""
    position_cols = {f"_place_{i}": position for i, position in enumerate(positions)}
    field_cols = {
        f"_field_{i}": get("_fields", name) for i, name in enumerate(position_cols)
    }
    df = csv_records.joined(_day=folder_date(col("ingestion_date")), **position_cols)
    return df.withColumn("_fields", csv.split_fields(col("csv_line"))).withColumns(
        field_cols
    )


def _parse_field(raw_value: Column, data_type: DataType) -> Column:
    return (
        csv.unescape_field(raw_value)
        if data_type == STRING
        else parse_as(raw_value, data_type)
    )


def _typed_field_positions(
    schemas: Mapping[str, StructType],
) -> list[tuple[DataType, Column]]:
    """Return the data type and header position of each field to validate.

    The n-th column of each type shares one entry across all sources, so the work per record
    doesn't grow with the number of sources.
    """
    positions = defaultdict(list)
    for source, schema in schemas.items():
        type_counts = Counter()
        for field in schema:
            if field.dataType in TYPE_PATTERNS:
                type_counts[field.dataType] += 1
                position = csv.header_index(col("names"), field.name)
                source_position = when(col("source_table") == source, position)
                positions[field.dataType, type_counts[field.dataType]].append(
                    source_position
                )
    return [
        (data_type, coalesce(*exprs)) for (data_type, _), exprs in positions.items()
    ]


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``_INFERRED`` of the first type that ``text`` can be parsed as."""
    type_index = _INFERRED.index
    as_bigint = text.try_cast("bigint")
    numeric_index = (
        when(as_bigint.between(-(2**31), 2**31 - 1), type_index(INT))
        .when(as_bigint.isNotNull(), type_index(BIGINT))
        .otherwise(type_index(DOUBLE))
    )
    result = when(is_full_match(text, TYPE_PATTERNS[BIGINT]), numeric_index)
    for data_type in (DOUBLE, BOOLEAN):
        result = result.when(
            is_full_match(text, TYPE_PATTERNS[data_type]), type_index(data_type)
        )
    for data_type in (DATE, TIMESTAMP):
        result = result.when(
            parse_as(text, data_type).isNotNull(), type_index(data_type)
        )
    return result.otherwise(type_index(STRING))
