"""Jobs that create, modify, read and maintain partitioned Parquet tables."""
