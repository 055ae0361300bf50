"""Helpers for comparing Spark results with expected rows or DuckDB results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from paysieve.sql_checks import get_reference_sql


def records(df):
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df, *columns):
    """Collect rows as tuples, optionally selecting only ``columns``."""
    return [
        tuple(record.values())
        for record in records(df.select(*columns) if columns else df)
    ]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result, job, data_dir):
    """Assert that ``result`` has the same columns and rows as the job's reference SQL run on ``data_dir``."""
    expected = connect_duckdb(data_dir).execute(get_reference_sql(job))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(rows(result), expected.fetchall())


def assert_empty_input_result(result, job, empty_dir):
    """Assert that a result on empty input matches the reference SQL or, if there is none, has no nonzero numbers."""
    if get_reference_sql(job):
        assert_matches_sql(result, job, empty_dir)
    else:
        assert not any(
            value
            for row in rows(result)
            for value in row
            if isinstance(value, int | float)
        )


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _order(row):
    non_float_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
