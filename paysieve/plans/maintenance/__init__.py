"""Incremental maintenance of stored tables as new data arrives, without full rebuilds."""
