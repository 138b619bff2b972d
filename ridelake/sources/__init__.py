"""Readers: monthly CSV files, the Parquet lake, JDBC tables and catalog tables."""
