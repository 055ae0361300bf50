import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysieve.llm.queries import token_shards
from paysieve.llm.tokens.shards import TokenStore, write_token_store
from paysieve.llm.tokens.wavelet import BLOCK_BITS, WaveletMatrix, pack_matrix
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    tokenizer_path,
)


@pytest.mark.parametrize(
    "size, alphabet",
    [(0, 1), (1, 1), (100, 2), (BLOCK_BITS, 300), (2 * BLOCK_BITS + 9, 200_000)],
)
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    rng = np.random.default_rng(size)
    tokens = rng.zipf(1.2, size) % alphabet
    matrix = WaveletMatrix(pa.BufferReader(pack_matrix(tokens, b"notes")))
    assert (matrix.size, matrix.notes) == (size, b"notes")
    assert np.array_equal(matrix.decode(), tokens)
    positions = rng.permutation(size)[:500]
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in {-1, 0, 1, 7, alphabet - 1, 10 * alphabet, *tokens[-3:].tolist()}:
        assert np.array_equal(matrix.locate(token), np.flatnonzero(tokens == token))
        assert matrix.count(token, size // 3, size // 2) == np.count_nonzero(
            tokens[size // 3 : size // 2] == token
        )


def test_rejects_corrupt_data_out_of_range_positions_and_unknown_formats():
    content = bytearray(pack_matrix(np.random.default_rng(0).integers(1000, size=5000)))
    content[-20] ^= 1
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(pa.BufferReader(content)).decode()
    with pytest.raises(IndexError):
        WaveletMatrix(pa.BufferReader(content)).access(np.array([5000]))
    with pytest.raises(ValueError, match="not a token shard"):
        WaveletMatrix(pa.BufferReader(b"something else"))


def test_corpus_round_trip_preserves_order_across_tasks(
    spark, settings_of, corpus, corpus_dir
):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        [row["text"] or "" for row in corpus], add_special_tokens=False
    )
    expected = [
        (
            row["doc_id"],
            len(encoding) + 1,
            zlib.crc32(np.array([*encoding.ids, 2], "<u4")),
        )
        for row, encoding in zip(corpus, encodings)
    ]
    with settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            rows(
                token_shards(spark, corpus_dir),
                "start",
                "doc_id",
                "n_tokens",
                "ids_crc32",
            )
        )
    assert_same_rows([row[1:] for row in actual], expected)
    starts, doc_ids, lengths, _ = zip(*actual)
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_store_with_small_shards_can_be_reopened_and_queried(spark, tmp_path):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    store_dir = str(tmp_path / "token store")
    docs = documents([*map(prose, range(8)), *EDGE_CASE_TEXTS])
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [[*tokenizer.encode(row["text"] or "").ids, 50256] for row in docs]
    token_stream = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    conflicting_df = create_df(spark, "documents", docs[::-1]).withColumn(
        "start", F.lit("old")
    )
    write_token_store(
        conflicting_df, store_dir, tokenizer_file, end_id=50256, shard_tokens=500
    )

    store = TokenStore(spark, store_dir)
    assert store.manifest.count() == len(list(tmp_path.glob("*/*.wm"))) > 3
    assert sorted(rows(store.documents(), "doc_id", "token_ids")) == list(
        enumerate(encoded)
    )
    assert sorted(rows(store.window(400, 1300))) == [
        (position, token_stream[position][2]) for position in range(400, 1300)
    ]
    counts = Counter(token for *_, token in token_stream)
    assert dict(rows(store.count([13, 50256, 50000]))) == {
        token: counts[token] for token in (13, 50256, 50000)
    }
    period_occurrences = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(token_stream)
        if token == 13
    ]
    assert sorted(rows(store.occurrences(13))) == period_occurrences
