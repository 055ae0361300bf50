from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysieve.functions.csv_text import format_field
from paysieve.functions.money import (
    cap_amount,
    format_whole_number,
    round_to_cents,
    times,
)
from paysieve.functions.time import Month, format_timestamp, parse_timestamp, utc_date
from paysieve.schemas import MONEY
from tests.builders import at, create_df
from tests.comparing import rows


def assert_expression_results(spark, data_type, expression, expected):
    input_df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    assert dict(rows(input_df, "value", expression)) == expected


def test_utc_date_rolls_over_at_utc_midnight(spark):
    expected = {
        at("01-01"): date(2026, 1, 1),
        at("01-01 23:59:59.999999"): date(2026, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999): date(1969, 12, 31),
        datetime(9999, 12, 30, 23, 59, 59, 999999): date(9999, 12, 30),
        None: None,
    }
    assert_expression_results(spark, "timestamp", utc_date(F.col("value")), expected)


def test_parses_only_complete_iso_8601_timestamps(spark):
    valid = {
        "2026-01-12T07:30:00Z": at("01-12 07:30"),
        "2026-01-12T07:30:00.5+01:00": at("01-12 06:30:00.500000"),
        "2026-01-12T07:30:00.000001-05:30": at("01-12 13:00:00.000001"),
    }
    # Synthetic inputs, each invalid in exactly one way.
    invalid = [
        "2026-02-30T07:30:00Z",
        "2026-01-12T24:00:00Z",
        "2026-01-12T07:30:60Z",
        "2026-01-12 07:30:00Z",
        "2026-01-12T07:30:00",
        "2026-01-12T07:30:00.Z",
        "2026-01-12T07:30:00.1234567Z",
        "2026-01-12T07:30:00+25:00",
        "2026-01-12T07:30:00Z\n",
        "0000-01-12T07:30:00Z",
        "",
        None,
    ]
    assert_expression_results(
        spark, "string", parse_timestamp(F.col("value")), valid | dict.fromkeys(invalid)
    )


def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark):
    expected = {None: None, "2026-01-01T00:00:00Z": at("01-01")}
    assert_expression_results(
        spark, "string", parse_timestamp(F.col("value"), strict=True), expected
    )
    with pytest.raises(Exception, match="not an ISO 8601 instant: soon"):
        spark.range(1).select(parse_timestamp(F.lit("soon"), strict=True)).collect()


def test_format_timestamp_includes_fractional_seconds_only_when_nonzero(spark):
    expected = {
        at("03-08 02:30"): "2026-03-08T02:30:00Z",
        at("01-12 07:30:00.050"): "2026-01-12T07:30:00.050000Z",
        datetime(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001Z",
        None: None,
    }
    assert_expression_results(
        spark, "timestamp", format_timestamp(F.col("value")), expected
    )


def test_formats_amounts_in_fixed_point_with_at_least_one_decimal(spark):
    amount_strings = [
        "20.0",
        "-3.25",
        "0.0",
        "100.0",
        "0.000000001",
        "10.05",
        "9" * 29 + ".0",
    ]
    assert_expression_results(
        spark,
        "decimal(38,9)",
        format_field(F.col("value"), MONEY),
        {Decimal(text): text for text in amount_strings},
    )


@pytest.mark.parametrize(
    ("text", "days"),
    [("2026-01", 31), ("2026-02", 28), ("2024-02", 29), ("2025-12", 31)],
)
def test_month_lengths(text, days):
    month = Month.parse(text)
    assert (str(month), month.days, month.end.day) == (text, days, 1)


def test_rejects_malformed_month():
    with pytest.raises(ValueError, match="YYYY-MM"):
        Month.parse("2026-13")


def test_clamp_preserves_fractional_seconds_within_month(spark):
    expected = {
        datetime(1970, 1, 1): at("01-01"),
        at("01-31 23:59:59.5"): at("01-31 23:59:59.5"),
        at("02-01"): at("01-31 23:59:59"),
        None: None,
    }
    assert_expression_results(
        spark, "timestamp", Month.parse("2026-01").clamp(F.col("value")), expected
    )


def test_rounding_is_half_even_and_cap_preserves_null(spark):
    cases = {
        "2.125": "2.12",
        "2.135": "2.14",
        "-2.125": "-2.12",
        "2.125000001": "2.13",
        "2500.01": "2500",
    }
    expected = {Decimal(before): Decimal(after) for before, after in cases.items()} | {
        None: None
    }
    assert_expression_results(
        spark,
        "decimal(38,9)",
        cap_amount(round_to_cents(F.col("value")), 2500),
        expected,
    )


def test_multiplication_preserves_nine_decimal_places(spark):
    assert_expression_results(
        spark,
        "decimal(38,9)",
        times(F.col("value"), F.lit(3)),
        {Decimal("1e-9"): Decimal("3e-9")},
    )


def test_format_whole_number_rounds_half_even_and_adds_thousands_separators(spark):
    expected = {
        Decimal("1234567.5"): "1,234,568",
        Decimal("1234566.5"): "1,234,566",
        Decimal(0): "0",
    }
    assert_expression_results(
        spark, "decimal(38,9)", format_whole_number(F.col("value")), expected
    )
