"""Readers and writers for CSV exports, JSON run reports, JDBC and Parquet datasets."""
