"""Cross-source data quality checks for orphaned foreign keys, mistyped labels and ports that generate no revenue."""
