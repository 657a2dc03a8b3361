"""Typed sources and sinks: Parquet tables, CSV extracts and log appends."""
