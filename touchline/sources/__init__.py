"""Storage: Parquet tables in warehouse layers, relational databases and data exchange files."""
