"""Metadata-driven, multi-tenant ETL on Spark, from landing zone files to versioned warehouses."""

__version__ = "0.1.0"
