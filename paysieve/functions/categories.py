"""Normalization of categorical values against the lists of allowed values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.rules import first_matching_label
from paysieve.schemas import CATEGORICAL_VALUES


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def normalize_category(text: Column | str, category: str) -> Column:
    """Map ``text`` to its canonical ``category`` value, ignoring padding and case. Return null if none matches."""
    normalized = normalize_text(text)
    return first_matching_label(
        {value: normalized == value.lower() for value in CATEGORICAL_VALUES[category]}
    )
