"""BI tables and reports over the synced data."""
