"""Data sources and sinks: landed files, tables, warehouses and log files."""
