import hashlib
import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysieve.llm.queries import bpe_round_trips
from paysieve.llm.tokens import vocabulary
from paysieve.llm.tokens.backtracking import BacktrackingEncoder
from paysieve.llm.tokens.bpe import Codec, decode_ids, encode_texts
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    tokenizer_path,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            *"aAeEsStT '.,!|<>1\n\u00a0\u0301\u030cJßİΣé",
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "'ll",
            "the",
        ]
    )
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_corpus_round_trip_matches_reference_tokenizer(spark, corpus, corpus_dir):
    reference = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encodings = reference.encode_batch(
        [row["text"] or "" for row in corpus], add_special_tokens=False
    )
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        )
        for row, ids in zip(corpus, (encoding.ids for encoding in encodings))
    ]
    assert_same_rows(rows(bpe_round_trips(spark, corpus_dir)), expected)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_codec_matches_reference_tokenizer_on_arbitrary_text(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None)
@given(
    index_pairs=st.lists(
        st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12
    ),
    piece=st.text("ab", min_size=1),
)
def test_backtracking_matches_rank_based_bpe_for_arbitrary_merges(index_pairs, piece):
    vocab, merges = ["a", "b"], []
    for left, right in index_pairs:
        pair = vocab[left % len(vocab)], vocab[right % len(vocab)]
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    tokens = list(piece)
    while candidates := [
        (merges.index(pair), position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        rank, position = min(candidates)
        tokens[position : position + 2] = ["".join(merges[rank])]
    encoder = BacktrackingEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    assert [vocab[token_id] for token_id in encoder.encode(piece)] == tokens


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, prose(1)]
    docs = create_df(spark, "documents", documents(texts)).withColumns(
        {"token_ids": F.lit("old"), "a.b": F.lit(1)}
    )
    decoded = decode_ids(encode_texts(docs, path), path)
    assert rows(decoded, "decoded", "`a.b`") == [(text or "", 1) for text in texts]


def test_null_and_unknown_ids_are_skipped(spark):
    ids = spark.createDataFrame(
        [([320, None, 999_999, -1, 49407],), (None,), ([],)], "token_ids array<int>"
    )
    assert rows(decode_ids(ids)) == [("a</w> <|endoftext|>",), ("",), ("",)]


def test_encoding_is_correct_after_word_cache_overflow(monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_WORDS", 50)
    tokenizer_json = Path(tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(tokenizer_json)
    encode = vocabulary.TextEncoder(
        tokenizer_json, lambda words: [reference.encode(word).ids for word in words]
    )
    for text in map(prose, [1, 2, 1, 3]):
        assert encode(pa.array([text])).to_pylist() == [reference.encode(text).ids]


def test_rejects_unsupported_tokenizer():
    spec = json.loads(
        Path(tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="byte-level"):
        Codec(json.dumps(spec | {"pre_tokenizer": {"type": "Whitespace"}}))
