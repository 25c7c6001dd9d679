"""Readers and writers: archives, Parquet tables, keyed tables and text exports."""
