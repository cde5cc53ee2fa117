"""Readers and writers: Parquet tables, topic streams and the Parquet lake."""
