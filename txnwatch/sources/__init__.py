"""Readers and writers: Parquet tables, the account dimension, topic messages and CSV."""
