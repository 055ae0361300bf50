"""Heuristic quality filtering: threshold rules compiled into a single projection of built-in functions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.rules import any_of
from paysieve.llm.text import (
    WORD_PATTERN,
    bind_once,
    count_characters,
    sanitize_text,
    extract_words,
)

SYMBOLS = "[#*$%&|<>]"
BULLETS = ("- ", "* ", "• ")
REPEAT_WINDOW = 8

# The most common function words of each language that the stop-word rule applies to.
STOP_WORDS = {
    "en": "the of and to a in is that it was for with as on by are this be from at have not or",
    "de": "der die das und ist den von zu mit nicht ein eine einen dem des auf für sich als im",
    "fr": "le la les de des et un une du en est que qui dans pour pas par sur avec au",
    "es": "el la los las de del y que en un una por con para se su al no es lo",
}


class QualityRule(NamedTuple):
    """A text of ``from_words`` words or more fails if its ``measure`` is below ``at_least`` or above ``at_most``."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


# Minimum requirements for a usable text, applied in addition to any configured rules.
BASE_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("repeat_word_share", at_most=0.3),
)

RULES = (
    QualityRule("mean_word_length", at_least=2.5, at_most=15),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("letter_share", at_least=0.5),
    QualityRule("upper_case_share", at_most=0.5),
    QualityRule("stutter_share", at_most=0.3),
    QualityRule("stop_word_share", at_least=0.02, from_words=50),
    QualityRule("duplicate_line_share", at_most=0.4),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    language: str | None = None,
) -> DataFrame:
    """Add text statistics, ``failed_rules`` (metric names) and the ``base_failed`` and ``kept`` flags to ``docs``.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams that occur more than once in the text). A text
    is kept if it passes both ``BASE_RULES`` and ``rules``. If ``language`` names a column, the stop-word rule is
    skipped for languages missing from ``STOP_WORDS``; it still applies when the language is null.

    Rows are evaluated independently, without a shuffle, so duplicate rows get the same result. A null or empty text
    has counts of 0 and fails the minimum length rule. A text of n words takes O(n log n) time in the worst case.
    """
    has_stop_words = (
        F.coalesce(F.col(language).isin(*STOP_WORDS), F.lit(True))
        if language
        else F.lit(True)
    )
    parts = bind_once(sanitize_text(text), _parts)
    result = bind_once(
        bind_once(parts, _compute_counts),
        lambda counts: _evaluate_rules(
            counts, _compute_metrics(counts, has_stop_words), rules
        ),
    )
    # Emit the result from a generator so it is evaluated once, however many of its fields a downstream filter reads.
    result_fields = F.inline(F.array(result))
    overwritten_columns = {name.lower() for name in docs.select(result_fields).columns}
    return docs.select("*", result_fields).drop(
        *(docs[name] for name in docs.columns if name.lower() in overwritten_columns)
    )


def _parts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        text.alias("text"), extract_words(text).alias("words"), lines.alias("lines")
    )


def _compute_counts(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    lowercase_stop_words = {
        word for line in STOP_WORDS.values() for word in line.split()
    }
    stop_words = sorted(
        {
            variant
            for word in lowercase_stop_words
            for variant in (word, word.title(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_characters(text, SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_non_letters": count_characters(text, r"[^a-z\s\p{L}\p{M}]"),
        "n_upper_case": count_characters(text, r"\p{Lu}"),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(
                lines, lambda line: F.substring(F.ltrim(line), 1, 2).isin(*BULLETS)
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return any_of(
                entry["window"] == F.get(sorted_ngrams, i + offset)["window"]
                for offset in (-1, 1)
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def _compute_metrics(counts: Column, has_stop_words: Column) -> dict[str, Column]:
    """Return the metrics that rules can reference. A ratio with a zero denominator is null and fails no rule."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(counts[numerator], counts[denominator])

    has_enough_lines = counts["n_lines"] > 2
    return {
        "n_words": counts["n_words"],
        "mean_word_length": ratio("word_chars", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": 1 - ratio("n_non_letters", "word_chars"),
        "upper_case_share": ratio("n_upper_case", "word_chars"),
        "stutter_share": ratio("n_stutters", "n_words"),
        "stop_word_share": F.when(has_stop_words, ratio("n_stop_words", "n_words")),
        "duplicate_line_share": F.when(
            has_enough_lines, ratio("n_dup_lines", "n_lines")
        ),
        "bullet_line_share": F.when(
            has_enough_lines, ratio("n_bullet_lines", "n_lines")
        ),
        "ellipsis_line_share": F.when(
            has_enough_lines, ratio("n_ellipsis_lines", "n_lines")
        ),
    }


def _evaluate_rules(
    counts: Column, metrics: Mapping[str, Column], rules: Sequence[QualityRule]
) -> Column:
    def is_violated(rule: QualityRule) -> Column:
        if rule.measure not in metrics:
            raise ValueError(
                f"unknown measure {rule.measure!r}; choose from {', '.join(metrics)}"
            )
        value = metrics[rule.measure]
        return (counts["n_words"] >= rule.from_words) & any_of(
            [value < rule.at_least, value > rule.at_most]
        )

    violations = {rule: is_violated(rule) for rule in (*BASE_RULES, *rules)}
    failed_metrics = (
        F.when(violated, rule.measure) for rule, violated in violations.items()
    )
    output_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return F.struct(
        *(counts[name].alias(name) for name in output_counts),
        any_of(violations[rule] for rule in BASE_RULES).alias("base_failed"),
        (~any_of(violations.values())).alias("kept"),
        F.array_compact(F.array(*failed_metrics)).alias("failed_rules"),
    )
