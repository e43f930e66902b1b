"""Schemas for all source files and tables, and constraints for the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tenantlake.errors import SchemaError

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

PARTITION_KEY = ("tenant_id", "ingestion_date")
FILE_KEY = ("tenant_id", "ingestion_date", "source_table")

OPEN_END_DATE = date(9999, 12, 31)
STAGING_TEXT_LIMIT = 8000
SILVER_NAMESPACE = "sales"
GOLD_NAMESPACE = "reporting"
WORKSPACE_PREFIX = "ws_"
WAREHOUSE_PREFIX = "dw_"

# Gold tables with this prefix are upserted by key. All others keep SCD Type 2 history.
FACT_PREFIX = "gold_fact_"
COUNTERS_PREFIX = "counters_"

# Maximum number of columns in a silver table, matching the limit of common SQL warehouses.
MAX_COLUMNS = 1024

# Columns the storage layer adds on read: a row's file, and a warehouse table's directories.
STORED_IN = "_stored_in"
WAREHOUSE_FOLDER = "_warehouse"
TABLE_FOLDER = "_table"

# Ingestion and staging metadata, as opposed to source data.
METADATA_COLUMNS = ("ingestion_timestamp", "silver_table", "truncated")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Concatenate ``base_schemas`` and append a nullable field for each keyword argument."""
    base_fields = [base_field for schema in base_schemas for base_field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge ``schemas`` in first-seen column order, raising ``SchemaError`` on a type conflict."""
    column_types = {}
    for column in (column for schema in schemas for column in schema):
        expected_type = column_types.setdefault(
            column.name, column.dataType
        ).simpleString()
        if expected_type != column.dataType.simpleString():
            raise SchemaError(
                f"{column.name} is {expected_type}, not {column.dataType.simpleString()}"
            )
    return columns(**column_types)


@dataclass(frozen=True)
class TableDefinition:
    """A warehouse table's schema, NOT NULL columns and maximum string lengths.

    Every distinct row with a null key column is rejected, unless ``null_is_a_key`` is set. In that
    case such rows are treated as versions of one key, and only the latest is considered.
    """

    schema: StructType
    required: frozenset[str] = frozenset()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    null_is_a_key: bool = False


AUDIT = columns(tenant_id=STRING, ingestion_timestamp=TIMESTAMP, ingestion_date=DATE)
ORIGIN = columns(tenant_id=STRING, ingestion_date=DATE)
VALIDITY = columns(valid_from=DATE, valid_to=DATE, is_active=BOOLEAN)

# Source file columns with these names are ignored.
RESERVED = (*AUDIT.names, STORED_IN, WAREHOUSE_FOLDER, TABLE_FOLDER)

ORDERS = columns(
    order_id=BIGINT,
    customer_id=BIGINT,
    product_id=BIGINT,
    order_date=DATE,
    qty=INT,
    unit_price=DOUBLE,
    status=STRING,
    channel=STRING,
    priority=INT,
    note=STRING,
    updated_at=TIMESTAMP,
)
PRODUCTS = columns(
    product_id=BIGINT,
    category_id=BIGINT,
    cost_price=DOUBLE,
    list_price=DOUBLE,
    product_name=STRING,
    brand=STRING,
)
CUSTOMERS = columns(
    customer_id=BIGINT,
    site_no=INT,
    customer_name=STRING,
    email=STRING,
    city=STRING,
    postal_code=STRING,
    segment=STRING,
    credit_limit=DOUBLE,
    tax_exempt=BOOLEAN,
    signup_date=DATE,
)
STORES = columns(store_id=BIGINT, store_name=STRING, city=STRING, floor_area=DOUBLE)

# Expected schema for each source table. Any additional column in a file is read as a string.
SOURCE_COLUMNS = {
    "bronze_orders": ORDERS,
    "bronze_products": PRODUCTS,
    "bronze_customers": CUSTOMERS,
    "bronze_trade_customers": CUSTOMERS,
    "bronze_stores": STORES,
}

FACT_ORDERS = "gold_fact_orders"

# Columns that order the versions of a key, for tables where the ingestion date isn't enough.
VERSION_ORDER = dict.fromkeys(
    ["silver_orders", FACT_ORDERS], ("updated_at", "ingestion_date")
)

DIM_PRODUCTS = "gold_dim_products"
PRODUCT_DIMENSION = TableDefinition(
    schema=columns(PRODUCTS, ORIGIN),
    required=frozenset([*PRODUCTS.names, "tenant_id"]),
    max_lengths={"product_name": 100, "brand": 100, "tenant_id": 50},
    null_is_a_key=True,
)

# Warehouse tables with a fixed definition. The others derive theirs from the column mapping.
GOLD_DEFINITIONS = {DIM_PRODUCTS: PRODUCT_DIMENSION}

DIM_CATALOG = "gold_dim_catalog"
CATALOG = columns(
    product_key=BIGINT,
    display_name=STRING,
    brand_name=STRING,
    category_key=BIGINT,
    unit_margin=DOUBLE,
    price_band=STRING,
)
CATALOG_HISTORY = columns(CATALOG, ORIGIN, VALIDITY)
CUSTOMER_DIMENSION = columns(
    columns(customer_key=BIGINT, site_no=INT, display_name=STRING, email=STRING),
    columns(city=STRING, segment=STRING, credit_limit=DOUBLE),
    ORIGIN,
    VALIDITY,
)

ORDER_FACTS = columns(
    columns(tenant_id=STRING, order_id=BIGINT, customer_id=BIGINT, product_id=BIGINT),
    columns(
        order_date=DATE, qty=INT, unit_price=DOUBLE, status=STRING, updated_at=TIMESTAMP
    ),
)
FACT_DATES = columns(date_created=DATE, last_update=DATE)

# Fact tables with a fixed definition. Their required columns form the primary key.
FACT_DEFINITIONS = {
    FACT_ORDERS: TableDefinition(ORDER_FACTS, frozenset(["tenant_id", "order_id"]))
}

LOG_TABLE = "log_events"
EVENT_PAYLOAD = columns(
    run_id=STRING,
    tenant_id=STRING,
    event_type=STRING,
    component=STRING,
    details=STRING,
    status=STRING,
    message=STRING,
    duration_seconds=DOUBLE,
)
LOG_EVENTS = columns(columns(event_id=STRING), EVENT_PAYLOAD, event_time=TIMESTAMP)

TENANT_BINDING = columns(
    tenant_id=STRING,
    tenant_name=STRING,
    capacity_id=STRING,
    connection_id=STRING,
    workspace_id=STRING,
    warehouse_id=STRING,
    connection_string=STRING,
)

TABLES = {
    "bronze_lines": columns(
        tenant_id=STRING,
        ingestion_date=STRING,
        source_table=STRING,
        landed_at=TIMESTAMP,
        csv_header=STRING,
        csv_line=STRING,
    ),
    "silver_orders": columns(ORDERS, AUDIT),
    "silver_products": columns(PRODUCTS, AUDIT),
    DIM_PRODUCTS: columns(PRODUCT_DIMENSION.schema, VALIDITY),
    "log_requests": columns(request_id=BIGINT, received_at=TIMESTAMP, body=STRING),
    LOG_TABLE: LOG_EVENTS,
    "data_quality_results": columns(
        run_id=STRING,
        tenant_id=STRING,
        entity_name=STRING,
        rule_type=STRING,
        column_name=STRING,
        failed_count=BIGINT,
        status=STRING,
        severity=STRING,
        event_time=TIMESTAMP,
    ),
    "tenant_info": columns(
        tenant_id=STRING,
        tenant_name=STRING,
        capacity_id=STRING,
        connection_id=STRING,
        workspace_id=STRING,
        workspace_name=STRING,
        warehouse_id=STRING,
        connection_string=STRING,
        warehouse_name=STRING,
        date_created=DATE,
        created_by=STRING,
        is_active=BOOLEAN,
        last_update=DATE,
        deletion_flag=BOOLEAN,
    ),
    "table_mapping": columns(
        table_map_id=STRING,
        pipeline_id=STRING,
        source_table=STRING,
        silver_table=STRING,
        gold_table=STRING,
        primary_table=BOOLEAN,
        load_strategy=STRING,
        watermark_column=STRING,
        tenant_id=STRING,
        created_at=TIMESTAMP,
        is_active=BOOLEAN,
        staging_gold_table=STRING,
    ),
    "column_mapping": columns(
        column_map_id=STRING,
        table_map_id=STRING,
        source_table=STRING,
        source_column=STRING,
        target_column=STRING,
        target_table=STRING,
        transformation_logic=STRING,
        is_scd_type1=BOOLEAN,
        is_scd_type2=BOOLEAN,
        track_changes=BOOLEAN,
        is_primary_key=BOOLEAN,
        is_nullable=BOOLEAN,
        is_active=BOOLEAN,
    ),
    "data_quality_rules": columns(
        entity_name=STRING,
        rule_type=STRING,
        column_name=STRING,
        rule_value=STRING,
        severity=STRING,
        is_active=BOOLEAN,
    ),
    "env_config": columns(config_key=STRING, config_value=STRING, environment=STRING),
    "warehouse_definition": columns(
        table_name=STRING, column_name=STRING, data_type=STRING
    ),
    "warehouse_columns": columns(
        tenant_id=STRING, table_name=STRING, column_name=STRING, data_type=STRING
    ),
}
SILVER_TABLES = [name for name in TABLES if name.startswith("silver_")]
