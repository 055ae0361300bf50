"""Readers and writers for input tables, CSV files, feeds, stored tables and the catalog."""
