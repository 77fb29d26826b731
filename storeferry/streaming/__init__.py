"""Streaming jobs that process the files added since their last run, then stop.

Rows can arrive arbitrarily late and must not be dropped, so no watermark could safely evict
entries from Spark's state store. These jobs use their output table as state instead, and each
micro-batch reads and rewrites only the part it affects.
"""
