"""Persistence on shared storage: Parquet tables, cursors, audit rows and scratch data."""
