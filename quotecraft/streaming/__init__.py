"""Structured Streaming jobs over arriving quote files, change-log tables and the
incremental customer-table refresh."""
