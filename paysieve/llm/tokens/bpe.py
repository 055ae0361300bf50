"""BPE encoding and decoding of a corpus, with the same results as the ``tokenizers`` library."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysieve.llm.arrays import to_list_array, lengths_to_offsets
from paysieve.llm.tokens.backtracking import BacktrackingEncoder
from paysieve.llm.tokens.vocabulary import TextEncoder, broadcast_tokenizer
from paysieve.llm.workers import map_column, map_texts

_PIECE_CACHE_SIZE = 1 << 14


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``token_ids``, using the byte-level BPE tokenizer at ``tokenizer_path``.

    Texts are encoded row by row, without truncation or a shuffle. No special tokens are added, but any that appear
    literally in a text are mapped to their ids. Null or empty text produces no ids.
    """
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    return map_texts(
        docs_df,
        text,
        lambda texts: [load_codec(definition.value).encode(texts)],
        "token_ids array<int>",
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str | None = None, *, ids: str = "token_ids"
) -> DataFrame:
    """Replace the token id column with the ``decoded`` text.

    Special tokens are kept in the output. Null and unknown ids are skipped, and a null array decodes to empty text.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    non_null_ids = F.coalesce(F.array_compact(ids), F.array())
    return map_column(
        df,
        ids,
        non_null_ids,
        lambda batch: [load_codec(definition.value).decode(batch)],
        "decoded string",
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Encode like :func:`encode_texts` and, in the same pass, add the ``decoded`` text that a model would see."""
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        codec = load_codec(definition.value)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_texts(docs_df, text, round_trip, "token_ids array<int>, decoded string")


class Codec:
    """Encodes and decodes Arrow arrays for one tokenizer definition.

    The ``tokenizers`` library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        _check_supported(spec)
        model = spec["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        piece_encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._encode_piece = lru_cache(_PIECE_CACHE_SIZE)(piece_encoder.encode)
        spec_without_vocab = spec | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(spec_without_vocab))
        self._normalize = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._cut = preprocessor.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, special_longest_first)) or '(?!)'})"
        )
        self.encode = TextEncoder(
            definition, lambda texts: [self._encode_string(text) for text in texts]
        )

        self._restores_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        # Arrow stores the token bytes as one contiguous buffer plus offsets, which decoding gathers from.
        self._spellings = pa.array(
            [self._spelling(id_to_token.get(i)) for i in range(max(id_to_token) + 2)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, join the token strings with spaces."""
        flat_ids = ids.flatten().to_numpy()
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(offsets, token_bytes.drop_null()),
            b"" if self._restores_bytes else b" ",
        )
        if self._restores_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())

    def _encode_string(self, text: str) -> list[int]:
        ids = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
            else:
                for piece, _ in self._cut(self._normalize(segment)):
                    ids += self._encode_piece(piece)
        return ids

    def _spelling(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        if self._restores_bytes and token not in self._special:
            return token.translate(_build_byte_escape_map()).encode("latin-1")
        return token.encode()


@lru_cache(maxsize=1)
def load_codec(definition: str) -> Codec:
    """Return the codec for a tokenizer definition, cached per worker for reuse across tasks."""
    return Codec(definition)


@lru_cache(maxsize=1)
def _build_byte_escape_map() -> dict[int, int]:
    """Map escape code points back to bytes.

    Byte-level vocabularies represent the space and non-printable Latin-1 bytes as code points starting at 256.
    """
    escaped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=256))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    if (
        "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or (spec["normalizer"] and any(token["normalized"] for token in added_tokens))
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
