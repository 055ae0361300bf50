"""Batch jobs, organized by domain.

A job is a function that takes ``(spark, data_dir)`` plus keyword-only options and returns a DataFrame.
Its transformations take DataFrames and are defined in the same module.
"""
