"""Writers: Parquet tables (append, overwrite, partition replacement, keyed merge) and JDBC."""
