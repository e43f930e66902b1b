"""Tests for settings, aliases and the validation of mappings before execution."""

from __future__ import annotations

import pytest

from tenantlake.errors import MappingError, MissingDataError, SettingError
from tenantlake.operators import mapping
from tenantlake.operators.merge_spec import MergeSpec, build_dimension
from tenantlake.operators.settings import LOG_DESTINATION, setting
from tenantlake.schemas import STRING, columns
from tenantlake.sources.aliases import read_alias, register_aliases
from tests.building import make_df, mapped, may_date, timestamp_at_minute, table
from tests.comparing import sorted_rows

CONFIG_SCHEMA = "config_key string, config_value string, environment string"
SOURCE_SCHEMA = "name string, tenant_id string, ingestion_date date"

# Synthetic SQL injection attempts in mapping expressions.
UNSAFE_EXPRESSIONS = [
    "version()",
    "version ()",
    "version/**/()",
    "`version`()",
    "(SELECT 'x')",
    "(VALUES 'x')",
    "name; name",
    "CONCAT('\\'', version(), '\\'')",
    'CONCAT("\'", version(), "\'")',
]


def test_setting_requires_exactly_one_value_per_environment(spark):
    values = {"DEV": ["1", "1", ""], "X": ["1", "2"]}
    rows = [
        ("k", value, environment)
        for environment in values
        for value in values[environment]
    ]
    config_df = make_df(spark, CONFIG_SCHEMA, rows)
    assert setting(config_df, "DEV", "k") == "1"
    for environment, expected_error in {"dev": "missing", "X": "ambiguous"}.items():
        with pytest.raises(SettingError, match=expected_error):
            setting(config_df, environment, "k")


def test_log_destination_does_not_leak_into_paths(spark, run, lake):
    # The URL and its access key are fake.
    config_df = make_df(
        spark,
        CONFIG_SCHEMA,
        [(LOG_DESTINATION, "https://logs.invalid/?code=secret", "DEV")],
    )
    path = lake.log_files(
        run.in_environment(config_df, "DEV").log_destination
    ).folder.path
    assert "secret" not in path and path != lake.log_files().folder.path


def test_only_allowed_expressions_are_evaluated(spark):
    expressions = [
        "UPPER(TRIM(name))",
        "CONCAT(name, '; SELECT f(')",
        " ",
        "absent + 1",
        *UNSAFE_EXPRESSIONS,
    ]
    rows = [
        mapped("dim", f"c{i}", source_column="name", transformation_logic=expression)
        for i, expression in enumerate(expressions)
    ]
    schema = columns(**{row["target_column"]: STRING for row in rows})
    key_mapping = mapped("dim", "name", "is_primary_key")
    source_rows = [(" é", "a", may_date(1))]
    column_mapping_df = table(spark, "column_mapping", [*rows, key_mapping])
    dimension_df = build_dimension(
        make_df(spark, SOURCE_SCHEMA, source_rows), column_mapping_df, "dim", schema
    )
    expected_values = ("É", " é; SELECT f(", " é")
    assert sorted_rows(dimension_df, *schema.names) == [
        expected_values + (None,) * (len(UNSAFE_EXPRESSIONS) + 1)
    ]
    with pytest.raises(MappingError, match="unsafe"):
        MergeSpec.read(column_mapping_df, "dim")


def test_mapping_cannot_override_tenant_id(spark):
    spec = MergeSpec("dim", {"name": "name", "tenant_id": "'other'"}, ["name"])
    source_df = make_df(spark, SOURCE_SCHEMA, [("x", "a", may_date(1))])
    assert sorted_rows(spec.project(source_df, spec.definition(source_df).schema)) == [
        ("x", "a", may_date(1))
    ]


def test_validation_reports_each_violation(spark):
    valid_route = dict(zip(mapping.LAYERS, "abcd"), table_map_id="1")
    invalid_overrides = {
        "table_map_id": "2",
        "gold_table": "d\n",
        "load_strategy": "incremental",
    }
    routes = [valid_route, valid_route | invalid_overrides]
    rows = [
        mapped(
            "t", "id", "is_primary_key", transformation_logic="trim(selected) || ';'"
        ),
        mapped("t", "both", "is_scd_type1", "is_scd_type2"),
        mapped("t", "twice"),
        mapped("t", "twice", column_map_id="again"),
        mapped("t", "call", transformation_logic="ltrim(x)", table_map_id=None),
        mapped("u", "1st"),
    ]
    violations_df = mapping.validate_mappings(
        table(spark, "table_mapping", routes), table(spark, "column_mapping", rows)
    )
    assert sorted_rows(violations_df, "map_id", "violation") == [
        ("2", "BAD_NAME"),
        ("2", "NO_WATERMARK"),
        ("again", "DUPLICATE_TARGET"),
        ("t.both", "BOTH_TYPES"),
        ("t.call", "ORPHAN"),
        ("t.call", "UNSAFE_EXPRESSION"),
        ("t.twice", "DUPLICATE_TARGET"),
        ("u.1st", "BAD_NAME"),
        ("u.1st", "NO_KEY"),
    ]


def test_lineage_finds_shortest_paths_in_long_cycle(spark):
    size = 7
    edges = [
        mapped(f"t{(n + 1) % size}", "id", source_table=f"t{n}") for n in range(size)
    ]
    empty_routes_df = table(spark, "table_mapping", [])
    lineage_df = mapping.build_lineage(
        empty_routes_df, table(spark, "column_mapping", edges)
    )
    assert sorted_rows(lineage_df) == [
        (f"t{a}", f"t{b}", (b - a) % size or size)
        for a in range(size)
        for b in range(size)
    ]


def test_builds_merge_spec_from_dimension_mapping(spark):
    flags = (
        "is_business_key",
        "is_scd_type1",
        "is_scd_type2",
        "track_changes",
        "is_active",
    )
    ddl = "dim_name string, source_column string, target_column string, transform_expr string, "
    ddl += ", ".join(f"{flag} boolean" for flag in flags) + ", created_at timestamp_ntz"
    rows = [
        (
            "dim",
            "name",
            "code",
            "LOWER(name)",
            True,
            False,
            False,
            False,
            True,
            timestamp_at_minute(2),
        ),
        (
            "dim",
            "name",
            "code",
            "UPPER(name)",
            True,
            False,
            False,
            False,
            True,
            timestamp_at_minute(1),
        ),
    ]
    spec = MergeSpec.read(
        mapping.from_dimension_mapping(make_df(spark, ddl, rows)), "dim"
    )
    assert (spec.business_key, spec.sources) == (["code"], {"code": "UPPER(name)"})


def test_aliases_resolve_only_when_all_targets_exist(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "ids"))
    with pytest.raises(MissingDataError):
        register_aliases(
            spark, {"found": str(tmp_path / "ids"), "lost": str(tmp_path / "none")}
        )
    assert not spark.catalog.tableExists("found")
    register_aliases(spark, {"sales.ids": str(tmp_path / "ids")})
    assert sorted_rows(read_alias(spark, "sales.ids")) == [(0,), (1,)]
    assert sorted_rows(spark.sql("SELECT * FROM sales.ids")) == [(0,), (1,)]
