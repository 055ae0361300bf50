"""Regex patterns that generate candidate PII spans, and the computation of their match offsets.

Quantifiers are possessive and matches are anchored to the start of a character run. This does not change the matches,
but keeps matching time linear and stack depth constant on runs of any length.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.pii.gazetteers import (
    CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    MAIL_PROVIDERS,
    STREET_TYPES,
    build_word_regex,
)
from paysieve.llm.text import bind_once, prefix_scan

CONTEXT_CHARACTERS = 24

_DIGIT = "[0-9]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


class PiiPattern(NamedTuple):
    """A detection pattern for one format of a ``kind`` of PII.

    ``hint`` is a prefilter regex: only texts that match it are searched. Matches shorter than ``min_length`` are
    skipped, and ``check`` validates a match. A valid match of a ``base`` pattern is always PII, regardless of the
    labeler votes. ``layout`` matches the conventional grouping for this kind of value, and ``known`` matches a
    gazetteer entry within it. If ``needs_cue`` is set, a match is presumed not to be PII unless a context word
    precedes it.
    """

    kind: str
    hint: str
    regex: str
    check: Callable[[Column], Column] | None = None
    layout: str | None = None
    known: str | None = None
    base: bool = False
    needs_cue: bool = False
    min_length: int = 0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    digits = _extract_digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""

    def mod97_step(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1


PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        check=F.isnotnull,
        known=build_word_regex(MAIL_PROVIDERS + GIVEN_NAMES),
        base=True,
    ),
    PiiPattern(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip, base=True
    ),
    PiiPattern(
        "card",
        _DIGIT,
        r"[0-9](?:[\x20-]?[0-9])++",
        check=_is_card,
        layout=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}$",
        known=r"^(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){13,14}$",
        base=True,
        min_length=13,
    ),
    PiiPattern(
        "phone",
        _DIGIT,
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=lambda value: F.length(_extract_digits(value)).between(10, 15),
        known=r"^\+(?:1|33|34|44|49)[ .(-]",
        base=True,
        min_length=8,
    ),
    PiiPattern(
        "email",
        r"[(\[]at[)\]]",
        r"(?<![\w.])[\w.]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| dot | ?[(\[]dot[)\]] ?)[\w-]++)++",
        check=F.isnotnull,
        known=build_word_regex(MAIL_PROVIDERS + GIVEN_NAMES),
    ),
    PiiPattern(
        "phone",
        _DIGIT,
        r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        layout=r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-]",
    ),
    PiiPattern(
        "national_id",
        _DIGIT,
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiPattern(
        "iban",
        _DIGIT,
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9][A-Z0-9]{0,2})?",
        check=_is_iban,
        known="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PT)",
    ),
    PiiPattern(
        "birth_date",
        _DIGIT,
        r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})",
        needs_cue=True,
    ),
    PiiPattern(
        "address",
        _DIGIT,
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        known=build_word_regex(STREET_TYPES),
    ),
    PiiPattern(
        "name",
        rf"{_CAPITALISED} \p{{Lu}}\p{{Ll}}",
        rf"(?<!\p{{L}})(?=\p{{Lu}})(?!{build_word_regex(' '.join(CUES.values()))}){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        known=build_word_regex(GIVEN_NAMES + FAMILY_NAMES),
    ),
)


def find_matches(text: Column, pattern: PiiPattern) -> Column:
    """Return leftmost non-overlapping matches: ``start`` and ``end`` in code points, ``value``, ``before`` and ``after``.

    Spark does not report match offsets, so they are computed as a prefix sum of match and gap lengths.
    """

    def meets_min_length(value: Column) -> Column:
        return F.length(value) >= pattern.min_length

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(1)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.filter(
            F.transform(prefix_scan(segment_lengths, add), build_span),
            lambda match: meets_min_length(match["value"]),
        )

    def build_spans_if_matched(values: Column) -> Column:
        spans = bind_once(
            F.split(text, pattern.regex), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.exists(values, meets_min_length), spans).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), build_spans_if_matched
    )
