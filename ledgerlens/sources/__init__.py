"""Readers and writers: parquet tables with declared schemas, CSV files and
the all-text staging form of the raw export."""
