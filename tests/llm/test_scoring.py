import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paysieve.llm.queries import language_model_scores
from paysieve.llm.scoring.contexts import (
    LONG_CONTEXT_MASKS,
    SHORT_CONTEXT_MASKS,
    BitCounts,
    extract_events,
)
from paysieve.llm.scoring.mixer import Mixer
from paysieve.llm.scoring.prices import EventCostTable
from paysieve.llm.scoring.scores import score_documents
from paysieve.llm.scoring.training import ContextModel
from tests.comparing import assert_same_rows, records, rows
from tests.llm.corpora import (
    FIRST_SAMPLE_ID,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    split_lowercase_words,
    prose,
)

BASELINE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


def compute_unigram_scores(docs, is_held_out):
    tokenized_docs = [[*split_lowercase_words(row["text"]), None] for row in docs]
    counts = Counter(
        token
        for row, tokens in zip(docs, tokenized_docs)
        if not is_held_out(row["doc_id"])
        for token in tokens
    )
    total = counts.total()
    return [
        (
            row["doc_id"],
            is_held_out(row["doc_id"]),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for row, tokens in zip(docs, tokenized_docs)
    ]


def build_unsharded_model(spark, texts, **options):
    """Build a Mixer from the trained parameters and unsharded counts computed locally without Spark."""
    training_df = create_df(spark, "documents", documents(texts)).withColumn(
        "held_out", F.lit(False)
    )
    events, event_counts = np.unique(
        extract_events(pa.array(texts))[1], return_counts=True
    )
    bit_counts = [
        BitCounts(events, event_counts, masks)
        for masks in (SHORT_CONTEXT_MASKS, LONG_CONTEXT_MASKS)
    ]
    return Mixer(
        bit_counts, ContextModel(training_df, head_bytes=0, **options).parameters
    )


@pytest.fixture(scope="module")
def model(spark):
    return build_unsharded_model(spark, [prose(seed) for seed in range(200)])


def test_bit_counts_match_brute_force():
    train_events, query_events = (
        extract_events(pa.array([text]))[1]
        for text in (prose(1) + " ☃ ÿ", prose(1)[:40] + " new ☃")
    )
    masks = SHORT_CONTEXT_MASKS + LONG_CONTEXT_MASKS

    def count_matches(event, mask, shift, bit):
        return np.sum(
            (train_events & mask == event & mask)
            & ((train_events & 0xFF) >> shift == (event & 0xFF) >> shift & ~1 | bit)
        )

    cases = product(query_events, masks, range(7, -1, -1), (0, 1))
    actual = BitCounts(*np.unique(train_events, return_counts=True), masks).along(
        query_events
    )
    assert actual.ravel().tolist() == [count_matches(*case) for case in cases]


def test_cost_table_returns_known_costs_and_reports_missing_events():
    rng = np.random.default_rng(0)
    events = rng.permutation(
        np.unique(np.append(rng.integers(1 << 48, size=300_000), np.arange(100_000)))
    )
    costs = rng.integers(1, 1 << 28, len(events))
    is_known = rng.random(len(events)) < 0.6
    actual_costs, missing_indices = EventCostTable(
        events[is_known], costs[is_known]
    ).find(events)
    assert np.array_equal(actual_costs, costs * is_known)
    assert np.array_equal(missing_indices, np.flatnonzero(~is_known))


def test_sharded_scores_match_unsharded_model_regardless_of_head_bytes(spark):
    training_texts = [*map(prose, range(40)), *["one text over and over " * 50] * 20]
    texts = [*training_texts, prose("new"), "never seen ☃", ""]
    model = build_unsharded_model(spark, training_texts, shard_events=500)
    expected = [
        -model.costs(extract_events(pa.array([text]))[1]).sum() * math.log10(2)
        for text in texts
    ]
    docs_df = create_df(spark, "documents", documents(texts)).repartition(3)
    for head_bytes in (0, 1 << 20):
        scored_df = score_documents(
            docs_df,
            F.col("doc_id") >= len(training_texts),
            head_bytes=head_bytes,
            shard_events=500,
        )
        assert [
            score for _, score in sorted(rows(scored_df, "doc_id", "score"))
        ] == pytest.approx(expected, rel=1e-5)


def test_unigram_scores_match_brute_force_and_model_beats_zlib_on_held_out_text(
    spark, corpus, corpus_dir
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    scores = records(language_model_scores(spark, corpus_dir))
    assert_same_rows(
        [tuple(row[name] for name in BASELINE_COLUMNS) for row in scores],
        compute_unigram_scores(corpus, is_held_out),
    )
    assert all(-math.inf < row["score"] < 0 for row in scores)

    # The edge-case documents use a different synthetic language from the sample, so they should need more bits per byte.
    held_out_docs = (
        row
        for row in corpus
        if is_held_out(row["doc_id"]) and row["doc_id"] >= FIRST_SAMPLE_ID
    )
    compressed = zlib.compress(
        "\n".join(
            " ".join(split_lowercase_words(row["text"])) for row in held_out_docs
        ).encode(),
        9,
    )
    in_domain = [
        row for row in scores if row["held_out"] and row["doc_id"] >= FIRST_SAMPLE_ID
    ]
    out_of_domain = [
        row for row in scores if row["held_out"] and row["doc_id"] < FIRST_SAMPLE_ID
    ]
    assert -sum(row["score"] for row in in_domain) / math.log10(2) < 0.75 * 8 * len(
        compressed
    )
    assert min(row["bits_per_byte"] for row in out_of_domain) > np.median(
        [row["bits_per_byte"] for row in in_domain]
    )


def test_held_out_rows_and_partitioning_do_not_affect_models(spark, model):
    # The characters of the second text are deliberately shuffled.
    held_out_texts = [
        prose("new"),
        "".join(random.Random(0).sample(prose("new"), len(prose("new")))),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents([*map(prose, range(200)), *held_out_texts])
    conflicting_df = (
        create_df(spark, "documents", docs[::-1])
        .repartition(5)
        .withColumns({"score": F.lit(1), "row": F.lit(2)})
    )
    scored_df = score_documents(conflicting_df, F.col("doc_id") >= 200, head_bytes=2000)
    assert_same_rows(
        rows(scored_df, *BASELINE_COLUMNS),
        compute_unigram_scores(docs, lambda doc_id: doc_id >= 200),
    )
    bits_per_byte = [
        rate
        for _, rate in sorted(
            rows(scored_df.filter("held_out"), "doc_id", "bits_per_byte")
        )
    ]
    expected = [
        model.costs(extract_events(pa.array([text or ""]))[1]).mean()
        for text in held_out_texts
    ]
    assert bits_per_byte == pytest.approx(expected, rel=1e-4)
    assert bits_per_byte[1] > 2 * bits_per_byte[0]


@pytest.mark.parametrize("history", ["", "bade", "the kami", "never seen ☃"])
def test_next_byte_probabilities_sum_to_one(model, history):
    last_event = extract_events(pa.array([history]))[1][-1]
    costs = model.costs(last_event & ~0xFF | np.arange(256))
    assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_trained_weights_outperform_averaging_predictors(model):
    events = extract_events(pa.array([prose("unseen", 2000)]))[1]
    assert model.costs(events).mean() < 0.95 * Mixer(model.counts).costs(events).mean()


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    scored_df = score_documents(
        create_df(spark, "documents", documents(["some text", None])), F.lit(True)
    )
    assert (
        rows(scored_df, "n_known", "train_tokens", "base_score", "bits_per_byte")
        == [(0, 0, 0, pytest.approx(8))] * 2
    )
