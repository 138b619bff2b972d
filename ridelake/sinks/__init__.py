"""Writers: Parquet and CSV files, partitioned layouts and catalog tables."""
