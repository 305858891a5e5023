"""Storage utilities: versioned Parquet tables, small JSON files and shared scratch space."""
