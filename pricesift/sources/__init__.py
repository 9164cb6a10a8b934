"""Readers and writers for tables, line-delimited files, databases and atomically replaced outputs."""
