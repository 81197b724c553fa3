"""Readers and writers: CSV, Parquet, JDBC, export drop folders, table folders, working tables and session settings."""
