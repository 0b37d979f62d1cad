"""I/O for extract files, Parquet tables, the catalog and shared scratch storage."""
