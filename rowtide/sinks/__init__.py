"""Sinks that write changes to stored tables, catalog tables, files and databases."""
