"""Readers and writers: landed tables, lookups, CSV exports, JDBC landing."""
