"""Readers and writers for feed folders, Parquet tables, databases, CSV and scratch space."""
