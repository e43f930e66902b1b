"""Tests for the tenant lifecycle, cross-tenant schema rollouts and the tenant manifest."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from tenantlake.errors import MappingError, MissingDataError, RegistryError
from tenantlake.operators.merge_spec import MergeSpec
from tenantlake.plans import provisioning
from tenantlake.plans.gold_load import merge_latest
from tenantlake.plans.rollout import roll_out_column, schema_drift
from tenantlake.schemas import DIM_PRODUCTS, PRODUCTS, STRING
from tenantlake.sources.manifest import read_manifest, write_manifest
from tests.building import make_df, mapped, may_date, table
from tests.comparing import sorted_rows
from tests.shop import PRODUCT_COLUMNS, write_product_file, make_control_tables

TENANT_MAPPING_SCHEMA = "tenant_id string, tenant_name string"


def make_tenant_products(spark, *tenant_ids):
    values = dict(
        zip(PRODUCTS.names, [1, 1, 1.0, 2.0, "Nail", "Acme"]),
        ingestion_date=may_date(5),
    )
    return table(
        spark,
        "silver_products",
        [{**values, "tenant_id": tenant_id} for tenant_id in tenant_ids],
    )


def test_register_reactivates_existing_tenant_and_preserves_creation_date(
    spark, run, lake
):
    existing_rows = [
        {"tenant_id": tenant_id, "is_active": False, "deletion_flag": True}
        for tenant_id in ("a", "A")
    ]
    lake.control("tenant_info").replace(table(spark, "tenant_info", existing_rows))
    registry_df = provisioning.register_tenants(
        run, make_df(spark, TENANT_MAPPING_SCHEMA, [("a", "x"), ("b", "y")])
    )
    columns = (
        "tenant_id",
        "warehouse_name",
        "date_created",
        "is_active",
        "deletion_flag",
    )
    assert sorted_rows(registry_df, *columns) == [
        ("A", None, None, False, True),
        ("a", "dw_a", None, True, False),
        ("b", "dw_b", may_date(6), True, False),
    ]


@pytest.mark.parametrize("ids", [["a", "a"], [None]])
def test_register_rejects_duplicate_or_null_tenant_ids(spark, run, lake, ids):
    with pytest.raises(RegistryError):
        provisioning.register_tenants(
            run,
            make_df(
                spark, TENANT_MAPPING_SCHEMA, [(tenant_id, "x") for tenant_id in ids]
            ),
        )
    assert not lake.control("tenant_info").exists()


def test_purge_removes_only_flagged_tenants_and_lists_folders_for_erasure(
    spark, run, lake
):
    rows = [(tenant_id, may_date(1), 1) for tenant_id in ("a", "a", "A")]
    items_df = make_df(spark, "tenant_id string, ingestion_date date, id int", rows)
    lake.silver("items").replace(items_df)
    write_product_file(lake, "a", 5)
    registry_df = make_control_tables(
        spark, "a", "A", a={"deletion_flag": True}
    ).tenant_info
    retained_audit_row = ("silver/items", "A", 1, 1, False)

    audit_df = provisioning.purge_flagged_tenants(
        run, registry_df, lake.tenant_tables()
    )
    assert sorted_rows(audit_df) == [
        retained_audit_row,
        ("silver/items", "a", 2, 0, True),
    ]
    assert lake.landing.files() == []
    assert sorted_rows(spark.read.parquet(lake.silver("items").path), "tenant_id") == [
        ("A",)
    ]
    folders = sorted_rows(lake.control("erasure_list").read(), "folder")
    assert [folder.endswith("tenant_id=a") for (folder,) in folders] == [True, True]
    assert sorted_rows(
        provisioning.purge_flagged_tenants(run, registry_df, lake.tenant_tables())
    ) == [retained_audit_row]


@pytest.mark.parametrize(
    "continues, last, lagging",
    [(False, "SKIPPED", ["b", "c"]), (True, "DEPLOYED", ["b"])],
)
def test_rollout_follows_failure_policy(spark, run, lake, continues, last, lagging):
    registry_df = make_control_tables(
        spark, *"cab", b={"connection_string": None}
    ).tenant_info
    items = lake.warehouse("items")
    items.replace(make_df(spark, "tenant_id string, id int", [("a", 1), ("b", 1)]))
    audit_df = roll_out_column(
        run, registry_df, items, StructField("unit", STRING), continues
    )
    assert sorted_rows(audit_df.drop("database_name")) == [
        ("a", 1, "DEPLOYED", 1, True),
        ("b", 2, "FAILED", 1, False),
        ("c", 3, last, 0, continues),
    ]
    drift_df = schema_drift(registry_df, {"items": items}, {"items": items.schema()})
    assert sorted_rows(drift_df.filter("column_name = 'unit'"), "tenant_id") == list(
        zip(lagging)
    )


def test_merge_does_not_add_mapped_column_to_skipped_warehouse(spark, run, lake):
    control = make_control_tables(spark, *"abc", b={"connection_string": None})
    merge_latest(
        run,
        make_tenant_products(spark, *"abc"),
        MergeSpec.read(control.column_mapping, DIM_PRODUCTS),
    )
    dimension = lake.dimension(DIM_PRODUCTS)
    roll_out_column(run, control.tenant_info, dimension, StructField("unit", STRING))

    unit_mapping = mapped(DIM_PRODUCTS, "unit", "is_scd_type1", "track_changes")
    spec = MergeSpec.read(
        table(spark, "column_mapping", [*PRODUCT_COLUMNS, unit_mapping]), DIM_PRODUCTS
    )
    updates = {"unit": lit("box"), "list_price": lit(3.0)}
    merge_latest(run, make_tenant_products(spark, *"abc").withColumns(updates), spec)
    for tenant_id in "abc":
        raw_df = spark.read.parquet(
            lake.folder / dimension.home_of(tenant_id), mergeSchema=True
        )
        for df in (raw_df, dimension.read_tenant(tenant_id)):
            assert ("unit" in df.columns, df.count()) == (tenant_id == "a", 2)


def test_mapping_new_product_column_requires_rollout(spark, run, lake):
    unit_mapping = mapped(DIM_PRODUCTS, "unit", "is_scd_type1", "track_changes")
    spec = MergeSpec.read(
        table(spark, "column_mapping", [*PRODUCT_COLUMNS, unit_mapping]), DIM_PRODUCTS
    )
    products_df = make_tenant_products(spark, "a").withColumn("unit", lit("box"))
    with pytest.raises(MappingError, match="unit"):
        merge_latest(run, products_df, spec)

    registry_df = make_control_tables(spark, "a").tenant_info
    new_field = StructField("unit", STRING)
    with pytest.raises(MissingDataError):
        roll_out_column(run, registry_df, lake.dimension("misspelled"), new_field)
    roll_out_column(run, registry_df, lake.dimension(DIM_PRODUCTS), new_field)
    merge_latest(run, products_df, spec)
    assert sorted_rows(lake.dimension(DIM_PRODUCTS).read_tenant("a"), "unit") == [
        ("box",)
    ]


def test_manifest_is_single_json_file_sorted_by_tenant_id(spark, tmp_path):
    registry_df = make_control_tables(
        spark, "b", "007", "x", x={"is_active": None}
    ).tenant_info
    write_manifest(registry_df, str(tmp_path / "manifest"))
    (manifest_path,) = (tmp_path / "manifest").glob("*.json")
    entries = json.loads(manifest_path.read_text())["tenants"]
    assert [entry["tenantId"] for entry in entries] == ["007", "b"]


def test_manifest_entry_is_enabled_unless_explicitly_disabled(spark, tmp_path):
    path = tmp_path / "tenants.json"
    disabled_entry = {"tenantId": "a", "enabled": False}
    with pytest.raises(MissingDataError):
        read_manifest(spark, str(path))
    path.write_text(json.dumps({"tenants": [disabled_entry]}))
    with pytest.raises(RegistryError):
        read_manifest(spark, str(path))
    path.write_text(
        json.dumps({"tenants": [disabled_entry, {"tenantId": "b"}]}, indent=2)
    )
    assert sorted_rows(read_manifest(spark, str(path)), "tenant_id", "enabled") == [
        ("b", True)
    ]
