from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysieve.llm.quality import QualityRule, assess_quality
from paysieve.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, records, rows
from tests.llm.corpora import documents, create_df, load, prose, split_words

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "n_words": prose(0, 19),
    "repeat_word_share": prose(1, 30) + " " + prose(1, 30),
    "mean_word_length": " ".join(word * 5 for word in prose(2, 40).split()),
    "symbols_per_word": prose(3).replace(" ", " #"),
    "letter_share": " ".join(f"the {number}" for number in range(100_000, 100_030)),
    "upper_case_share": prose(4).upper(),
    "stutter_share": " ".join(f"{word} {word}" for word in prose(5).split()),
    "stop_word_share": " ".join(
        word for word in prose(6, 200).split() if len(word) > 4
    ),
    "duplicate_line_share": prose(7, 200)
    + "\nbuy\nnow\nhere" * 2
    + "\nbuy\nhere\nnow\nnow\nbuy\nbuy",
    "bullet_line_share": "\n".join(f"- {prose(seed, 6)}" for seed in range(8)),
    "ellipsis_line_share": "\n".join(f"{prose(seed, 6)}..." for seed in range(8)),
}


def counted(row):
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_without_python_udfs_or_shuffle(
    spark, corpus, corpus_dir, capsys
):
    quality_df = quality_verdicts(spark, corpus_dir)
    assert_same_rows(rows(quality_df, *COUNT_COLUMNS), [counted(row) for row in corpus])
    quality_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_repetition_counts_match_brute_force_on_edge_cases(spark):
    ngram = "a b c d e f g h"
    unique_words = [f"w{n}" for n in range(42)]
    exactly_thirty_percent = " ".join([ngram, "i", *unique_words, ngram, "i"])
    texts = [
        "a " * 8,
        "a " * 9,
        f"{ngram} x {ngram}",
        f"{ngram} {ngram.upper()}",
        "a b " * 20_000,
    ]
    docs = documents(
        [
            *texts,
            exactly_thirty_percent,
            exactly_thirty_percent.replace(" w0", ""),
            "x\nx\r\nx\n \n \n",
        ]
    )
    assert_same_rows(
        rows(assess_quality(create_df(spark, "documents", docs)), *COUNT_COLUMNS),
        [counted(row) for row in docs],
    )


def test_each_rule_rejects_violating_text_and_keeps_clean_text(spark):
    *low_quality_rows, clean_row = records(
        assess_quality(
            create_df(
                spark, "documents", documents([*LOW_QUALITY_TEXTS.values(), prose(9)])
            )
        )
    )
    assert [
        rule
        for rule, row in zip(LOW_QUALITY_TEXTS, low_quality_rows)
        if row["kept"] or rule not in row["failed_rules"]
    ] == []
    assert (clean_row["kept"], clean_row["failed_rules"]) == (True, [])


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in load(sample_dir, "labels")}
    predictions = rows(
        quality_verdicts(spark, sample_dir).filter("NOT base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in predictions if doc_id in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_handles_custom_rules_other_languages_and_conflicting_columns(spark):
    docs = [
        row | {"lang": lang}
        for row in documents([LOW_QUALITY_TEXTS["stop_word_share"]])
        for lang in ("en", "fi", None)
    ]
    conflicting_df = create_df(spark, "documents", docs).withColumns(
        {"Kept": F.lit("old"), "words": F.lit("mine")}
    )
    actual = rows(assess_quality(conflicting_df, language="lang"), "kept", "words")
    assert actual == [(False, "mine"), (True, "mine"), (False, "mine")]
    assert (
        rows(
            assess_quality(conflicting_df, [QualityRule("n_words", at_most=30)]),
            "failed_rules",
        )
        == [(["n_words"],)] * 3
    )
    with pytest.raises(ValueError, match="unknown measure"):
        assess_quality(conflicting_df, [QualityRule("beauty", at_least=1)])
