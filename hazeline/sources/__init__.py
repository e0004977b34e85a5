"""Readers and writers for raw feeds, archives, Parquet tables and incrementally updated tables."""
