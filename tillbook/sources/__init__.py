"""Readers and writers for Parquet tables, CSV files, persisted tables and scratch space."""
