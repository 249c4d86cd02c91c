"""Table sources and sinks: Parquet folders, catalogs, warehouses and text files."""
