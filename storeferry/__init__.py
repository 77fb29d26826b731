"""Incremental sync from a retail back office to a BI warehouse, plus downstream jobs."""

__version__ = "0.1.0"
