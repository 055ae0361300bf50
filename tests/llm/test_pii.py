"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysieve.llm.pii.model import estimate_reliability
from paysieve.llm.pii.spans import (
    find_personal_data,
    train_span_model,
    redact_personal_data,
)
from paysieve.llm.queries import personal_data_spans
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_df, prose, store


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}

REDACTION_CASES = {
    "write to ann@mail.example.org, please": "write to [EMAIL], please",
    "😀\ufeff 10.0.0.1\ufeff😀 4111 1111 1111 1111": "😀\ufeff [IP]\ufeff😀 [CARD]",
    "+1 (415) 555-0100 and +3056 9309 0259 04 overlap": "[PHONE] and [PHONE] overlap",
    "call 020 7946 0958 or (415) 555-0100.": "call [PHONE] or [PHONE].",
    "ann [at] example [dot] org": "[EMAIL]",
    "SSN 219-09-9999": "SSN [NATIONAL_ID]",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "born on 1984-03-12 at 12 Maple Street": "born on [BIRTH_DATE] at [ADDRESS]",
    "a letter from Maria Garcia to Mr Quorrin Vale": "a letter from [NAME] to Mr [NAME]",
}
NON_PII_TEXTS = [
    "the meeting is on 2024-03-12 in the Green Room of the Santa Maria Hospital",
    "order 1234 5678 9012 3456 has version 300.1.2.3 and costs 1 250 000",
    "a number like 000-12-3456 or GB00 1234 5678 9012 3456 is not valid",
]


def find_baseline_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (regex, is_valid)) in enumerate(BASELINE_DETECTORS.items())
        if kind != "email" or "@" in text
        for match in re.finditer(regex, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_baseline_spans_match_reference_regexes(spark, corpus, data_dir, capsys):
    fragments = [
        *"@.-+ (é😀\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        ".0",
        "007",
        "4111111111111111",
        "30569309025904",
        "+1 415",
    ]
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    dense_pii_text = " é ".join(f"u{n}@h.org 10.0.{n % 300}.1" for n in range(3000))
    long_runs = ["1 " * 50_000, "x@" + "y." * 50_000]
    docs = corpus + documents(
        [*fuzz_texts, dense_pii_text, "a@b.c+d@e.f", *long_runs, *REDACTION_CASES], 5000
    )
    result_df = personal_data_spans(spark, store(data_dir, documents=docs))
    actual = rows(result_df)

    expected, spans_by_digest = [], {}
    for row in docs:
        spans = find_baseline_spans(row["text"] or "")
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(
                    sum(span.startswith(kind) for span in spans)
                    for kind in BASELINE_DETECTORS
                ),
                digest,
            )
        )
        spans_by_digest[digest] = set(spans)
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(
        spans_by_digest[digest] <= set(spans.split(",")) for *_, digest, spans in actual
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_model_trained_on_other_documents_redacts_only_pii(spark, corpus):
    model = train_span_model(create_df(spark, "documents", corpus))
    clean_texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1),
        "a" * 300_000 + " @ " + "1" * 300_000,
    ]
    docs_df = create_df(
        spark, "documents", documents([*REDACTION_CASES, *clean_texts])
    ).withColumn("spans", F.lit("mine"))
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    assert rows(redacted_df, "text", "spans") == [
        (text, "mine") for text in [*REDACTION_CASES.values(), *clean_texts]
    ]


def test_additional_span_is_dropped_only_if_contained_in_earlier_span(spark):
    texts = [
        "at 12 Old Maple Street Maria Garcia waits",
        "x219-09-9999_219-09-9998@mail.example.org",
    ]
    docs_df = create_df(spark, "documents", documents(texts))
    model = train_span_model(docs_df)
    kinds_df = find_personal_data(docs_df, model).select(
        F.array_join("spans.kind", " ")
    )
    assert rows(kinds_df) == [("address name",), ("email",)]
    assert rows(redact_personal_data(docs_df, model), "text") == [
        ("at [ADDRESS] waits",),
        ("[EMAIL]",),
    ]


def test_estimates_reliability_from_votes_without_labels():
    rng = np.random.default_rng(0)
    true_reliability = np.array([0.95, 0.8, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_reliability, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimate = estimate_reliability(vote_patterns, np.zeros(len(counts), bool), counts)
    assert estimate == pytest.approx(true_reliability, abs=0.02)


def test_failed_checksum_is_overridden_only_if_unreliable_in_training_corpus(spark):
    mistyped_cards = [
        f"my card is 4111 1111 1111 111{digit} thanks" for digit in "234567"
    ] * 20
    input_df = create_df(
        spark, "documents", documents(["use 1234 5678 9012 3456 today"])
    )
    for texts, expected in (
        (mistyped_cards, "use [CARD] today"),
        ([prose(1)], "use 1234 5678 9012 3456 today"),
    ):
        model = train_span_model(create_df(spark, "documents", documents(texts)))
        assert rows(redact_personal_data(input_df, model), "text") == [(expected,)]
