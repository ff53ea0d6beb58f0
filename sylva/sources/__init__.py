"""Readers and writers: Parquet tables, watched line-file folders, Kafka frames."""
