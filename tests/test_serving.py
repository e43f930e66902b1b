"""Tests for silver and warehouse catalog registration, and warehouse storage locations."""

from __future__ import annotations

import re
import shutil

import pytest

from tenantlake.errors import ParameterError
from tenantlake.plans.provisioning import create_warehouses
from tenantlake.plans.serving import count_warehouse_rows
from tenantlake.schemas import DIM_PRODUCTS
from tenantlake.sources.sql_names import warehouse_schema
from tenantlake.sources.warehouse import warehouse_location
from tests.building import make_df, may_date, local_path, table
from tests.comparing import sorted_rows

TENANTS = ["tenant7", "Tenant7", "007", "o'vell", "north yard", "a/b", "ü", ""]
ITEMS_SCHEMA = "id int, tenant_id string, ingestion_date date"


@pytest.fixture
def directory(spark, run, lake):
    """Create one warehouse per tenant, with n products for the tenant at index n."""
    warehouses = create_warehouses(run, TENANTS)
    lake.serve()
    product_tenant_ids = [
        tenant_id for n, tenant_id in enumerate(TENANTS) for _ in range(n)
    ]
    rows = [
        {"tenant_id": tenant_id, "is_active": True} for tenant_id in product_tenant_ids
    ]
    lake.dimension(DIM_PRODUCTS).append(table(spark, DIM_PRODUCTS, rows))
    return warehouses


def test_sql_reflects_silver_data_and_schema_changes(spark, lake):
    lake.silver("items").replace(
        make_df(spark, ITEMS_SCHEMA, [(1, "007", may_date(6)), (2, "7", may_date(6))])
    )
    lake.serve()
    assert sorted_rows(spark.sql("SELECT id, tenant_id FROM sales.items")) == [
        (1, "007"),
        (2, "7"),
    ]
    lake.silver("items").replace(
        make_df(spark, f"{ITEMS_SCHEMA}, more int", [(3, "7", may_date(6), 9)]), ["7"]
    )
    assert sorted_rows(spark.sql("SELECT id, more FROM sales.items")) == [
        (1, None),
        (3, 9),
    ]


def test_schema_names_need_no_quoting_and_are_unique_ignoring_case():
    names = [
        warehouse_schema(tenant_id) for tenant_id in [*TENANTS, "t" * 200, "t" * 201]
    ]
    assert all(re.fullmatch("[a-z0-9_]{1,128}", name) for name in names)
    assert len(set(names)) == len(names)


def test_warehouse_schemas_isolate_tenant_rows(directory):
    row_counts = sorted_rows(
        count_warehouse_rows(directory), "dimension_rows", "tenant_id", "fact_rows"
    )
    assert row_counts == [(n, tenant_id, 0) for n, tenant_id in enumerate(TENANTS)]


def test_warehouse_is_readable_when_copied_out_of_lake(
    spark, lake, directory, tmp_path
):
    shutil.copytree(
        local_path(lake.folder) / warehouse_location("o'vell"), tmp_path / "alone"
    )
    (products_dir,) = (tmp_path / "alone").glob(f"*={DIM_PRODUCTS}")
    assert (
        sorted_rows(spark.read.parquet(str(products_dir)), "tenant_id")
        == [("o'vell",)] * 3
    )
    assert "list_price" in (products_dir / "_table.json").read_text()


def test_serve_raises_on_name_conflict_with_existing_view(spark, lake):
    spark.sql("CREATE SCHEMA IF NOT EXISTS sales")
    spark.sql("CREATE OR REPLACE VIEW sales.taken AS SELECT 1")
    lake.silver("taken").replace(make_df(spark, ITEMS_SCHEMA, []))
    with pytest.raises(ParameterError, match="sales.taken"):
        lake.serve()
