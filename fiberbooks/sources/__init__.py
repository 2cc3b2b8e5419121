"""Data I/O: table definitions, Parquet stores with atomic releases, scratch space and databases."""
