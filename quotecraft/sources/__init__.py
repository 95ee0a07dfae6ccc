"""Declared schemas, Parquet readers and delimited-text sources and sinks."""
