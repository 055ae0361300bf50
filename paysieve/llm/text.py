"""Text column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 64


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def fingerprint(text: Column | str) -> Column:
    """Return a 12-byte truncated SHA-256 hash, wide enough to distinguish trillions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 24))


def extract_words(text: Column) -> Column:
    """Return an array of the words in the text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in the text that match a regex character class such as ``[0-9]``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside higher-order array functions, so a value referenced by a
    lambda would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with initial value 0, such as a running sum or running maximum.

    The scan runs in blocks, because appending each result to a single array would copy that array at every step.
    """

    def reduce_array(array: Column) -> Column:
        return F.aggregate(array, F.lit(0), lambda acc, x: combine(acc, x))

    def append_running_value(acc: Column, x: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), x))

    def split_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(array, start, _SCAN_BLOCK_SIZE)
        )

    def scan(blocks: Column, totals: Column) -> Column:
        def scan_block(block: Column, block_index: Column) -> Column:
            initial = F.array(reduce_array(F.slice(totals, 1, block_index)))
            return F.slice(
                F.aggregate(block, initial, append_running_value), 2, _SCAN_BLOCK_SIZE
            )

        return F.flatten(F.transform(blocks, scan_block))

    return bind_once(
        bind_once(values, split_blocks),
        lambda blocks: bind_once(
            F.transform(blocks, reduce_array), lambda totals: scan(blocks, totals)
        ),
    )
