"""Data I/O: schema definitions, Parquet tables, CSV files and shared storage."""
