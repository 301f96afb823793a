"""Readers and writers for captured inputs, partitioned Parquet tables and replays."""
