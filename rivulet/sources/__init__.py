"""Readers and writers: Parquet tables of a data folder, CSV exports, partitioned sinks."""
