"""Data loss audits and data quality checks for the sync."""
