"""Data sources and sinks: Parquet folders, SQL databases and CSV files."""
