"""Strict CSV parsing and formatting for delivered files: RFC 4180 records with one accepted format per data type.

Spark's CSV reader repairs malformed quoting and accepts many representations of a value. The raw layer must not guess,
so records are validated with regular expressions instead. All unbounded quantifiers are possessive, which keeps
matching linear and avoids stack overflows on lines of any length.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from paysieve.functions.rules import any_of
from paysieve.functions.time import format_timestamp, parse_timestamp
from paysieve.schemas import BOOLEAN, TIMESTAMP, MONEY, STRING

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_AMOUNT_PATTERN = r"\A-?\d{1,29}(\.\d{1,9})?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"


def build_header(schema: StructType) -> str:
    """Return the required CSV header line for ``schema``."""
    return ",".join(schema.fieldNames())


def join_fields(fields: Iterable[Column]) -> Column:
    """Join string fields into a CSV record. Nulls become empty fields, and fields are quoted only when needed."""
    return F.concat_ws(",", *(_quote(F.coalesce(field, F.lit(""))) for field in fields))


def split_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty or malformed."""
    if data_type == STRING:
        return F.when(text != "", text)
    if data_type == TIMESTAMP:
        return parse_timestamp(text)
    if data_type == MONEY:
        return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))
    if data_type == BOOLEAN:
        return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast(BOOLEAN))
    raise TypeError(
        f"the delivery format has no spelling for {data_type.simpleString()}"
    )


def format_field(value: Column, data_type: DataType) -> Column:
    """Format ``value`` as an unquoted string that round-trips through :func:`parse_field`."""
    if data_type == STRING:
        return value
    if data_type == TIMESTAMP:
        return format_timestamp(value)
    if data_type == MONEY:
        # try_cast never uses scientific notation, regardless of the session's ANSI mode.
        return F.regexp_replace(value.try_cast(STRING), r"(\.\d+?)0+\z", "$1")
    if data_type == BOOLEAN:
        return F.initcap(value.cast(STRING))
    raise TypeError(
        f"the delivery format has no spelling for {data_type.simpleString()}"
    )


def _quote(field: Column) -> Column:
    quote_char = F.lit('"')
    quoted = F.concat(quote_char, F.replace(field, quote_char, F.lit('""')), quote_char)
    return F.when(any_of(map(field.contains, ',"\r\n')), quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
