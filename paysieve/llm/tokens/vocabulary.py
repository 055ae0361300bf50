"""Load ``tokenizers`` library files and encode text with word-level deduplication and caching."""

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from paysieve.llm.arrays import EncodedWords, to_list_array, dictionary_encode_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_LIST_TYPE = pa.list_(pa.int32())

# Normalizers and pre-tokenizer split used by tokenizers with an end-of-word suffix. They discard whitespace and
# never match across it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Combining marks start at U+0300. From there on, lowercasing and NFC composition may not commute.
_NON_LATIN_PATTERN = r"[^\x00-\x{2FF}]"
_REMEMBERED_WORDS = 1 << 20

EncodeStrings = Callable[[list[str]], Sequence[Sequence[int]]]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's JSON to the workers. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass a tokenizer file or set TOKENIZER_DIR")
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class TextEncoder:
    """Encodes arrays of texts into lists of token ids using ``encode_fn``.

    If the tokenizer encodes each word independently, ``encode_fn`` receives only uncached words. Otherwise it
    receives whole texts.
    """

    def __init__(self, definition: str, encode_fn: EncodeStrings) -> None:
        spec = json.loads(definition)
        self._encode = encode_fn
        self._by_word = _encodes_words_independently(spec)
        special_patterns = (
            re.escape(token["content"].lower()) for token in spec["added_tokens"]
        )
        self._delicate = "|".join([_NON_LATIN_PATTERN, *special_patterns])
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(self._encode(texts.to_pylist()), ID_LIST_TYPE)
        words = dictionary_encode_words(texts)
        pieces = dictionary_encode_words(self._simplify(words.distinct))
        return _gather_token_ids(
            _gather_token_ids(self._ids_of(pieces.distinct), pieces), words
        )

    def _simplify(self, words: pa.Array) -> pa.Array:
        """Lowercase words and split off trailing punctuation, as the tokenizer would, to reduce cardinality.

        Words containing special tokens or code points above U+02FF are left unchanged.
        """
        lowercased = pc.ascii_lower(words)
        normalized = pc.replace_substring_regex(
            lowercased, r"([a-z])([[:punct:]]+)$", r"\1 \2"
        )
        return pc.if_else(
            pc.match_substring_regex(lowercased, self._delicate), words, normalized
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(self._encode(uncached_words.to_pylist()), ID_LIST_TYPE),
            ]
        )
        # Frequent words tend to appear early, so evict the newer half when the cache overflows.
        cache_size = (
            len(ids) if len(ids) <= _REMEMBERED_WORDS else _REMEMBERED_WORDS // 2
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)


def _gather_token_ids(ids: pa.ListArray, words: EncodedWords) -> pa.ListArray:
    """Assemble each text's token ids from the ``ids`` of the distinct words."""
    ids_per_word = ids.take(words.codes)
    return to_list_array(
        ids_per_word.offsets.to_numpy()[words.offsets], ids_per_word.values
    )


def _encodes_words_independently(spec: dict) -> bool:
    return (
        (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers", [])[:1] == [_WORD_SPLIT]
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )
