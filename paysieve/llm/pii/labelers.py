"""Labeling functions that vote on each candidate span: 1 for PII, -1 for not PII, or 0 to abstain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.llm.pii.gazetteers import (
    NEGATIVE_CUES,
    CUES,
    IMPERSONAL_WORDS,
    build_word_regex,
)
from paysieve.llm.pii.patterns import PATTERNS, PiiPattern, find_matches

LABELERS = (
    "format",
    "layout",
    "boundary",
    "known_entry",
    "impersonal_word",
    "cue",
    "counter_cue",
)

# Classifier features in addition to the votes, as (match field, regex to search for) pairs.
REGEX_FEATURES = (
    ("before", r"[:=]\s*$"),
    ("before", r"(?:^|[.!?\n])\s*$"),
    ("value", r"[ .-].*[ .-]"),
    ("value", r"^.{17}"),
    ("after", r"[,.;]"),
)


def label_candidates(text: Column) -> Column:
    """Return all candidate spans with ``start``, ``pattern`` index, ``end``, ``base``, ``votes`` and ``traits``."""

    def label_matches(pattern_index: int, pattern: PiiPattern) -> Column:
        return F.transform(
            find_matches(text, pattern),
            lambda match: _label_match(match, pattern_index, pattern),
        )

    def candidates_for_hint(hint: str) -> Column:
        candidates = (
            label_matches(index, pattern)
            for index, pattern in enumerate(PATTERNS)
            if pattern.hint == hint
        )
        return F.when(text.rlike(hint), F.concat(*candidates)).otherwise(F.array())

    return F.concat(
        *map(candidates_for_hint, dict.fromkeys(pattern.hint for pattern in PATTERNS))
    )


def _label_match(match: Column, pattern_index: int, pattern: PiiPattern) -> Column:
    value = match["value"]
    before = match["before"]
    abstain = F.lit(0)

    def regex_flag(text: Column, regex: str) -> Column:
        return text.rlike(regex).cast("int")

    is_valid = pattern.check(value) if pattern.check else F.lit(None)
    cue = regex_flag(before, build_word_regex(CUES[pattern.kind]))
    negative_cue = regex_flag(before, build_word_regex(NEGATIVE_CUES))
    votes = {
        "format": F.coalesce(2 * is_valid.cast("int") - 1, abstain),
        "layout": (
            regex_flag(value, pattern.layout) * (1 - negative_cue)
            if pattern.layout
            else abstain
        ),
        "boundary": -regex_flag(
            F.concat(F.right(before, F.lit(1)), match["after"]), r"[\p{L}\p{N}_/]"
        ),
        "known_entry": regex_flag(value, pattern.known) if pattern.known else abstain,
        "impersonal_word": (
            abstain
            if pattern.kind == "address"
            else -regex_flag(value, build_word_regex(IMPERSONAL_WORDS))
        ),
        "cue": 2 * cue - 1 if pattern.needs_cue else cue,
        "counter_cue": -negative_cue,
    }
    return F.struct(
        match["start"].alias("start"),
        F.lit(pattern_index).alias("pattern"),
        match["end"].alias("end"),
        (is_valid if pattern.base else F.lit(False)).alias("base"),
        F.array(*(votes[labeler] for labeler in LABELERS)).alias("votes"),
        F.array(
            *(regex_flag(match[field], regex) for field, regex in REGEX_FEATURES)
        ).alias("traits"),
    )
