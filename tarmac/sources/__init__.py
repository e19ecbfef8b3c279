"""Readers and writers: Parquet tables and header CSV folders."""
