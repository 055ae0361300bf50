"""Reduce each distinct text to the shingles it shares with other texts, since only those contribute to an overlap.

A shingle is identified by a 48-bit hash. Its *rarity* is the base-2 logarithm of its document frequency, and its *key*
packs the rarity above the hash, so keys sort from rare to common.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paysieve.llm import arrays
from paysieve.llm.workers import Batches, map_batches, map_groups, slice_batches

HASH_BITS = 48

_TEXT_INDEX_BITS = 64 - HASH_BITS
# Bytes of input text per hash bucket. Each bucket's shingles are counted in one task.
_BUCKET_BYTES = 8 << 20
# A shingle in at least _MIN_COMMON_COUNT sampled texts is common. It is known to be shared, so it skips the full count.
_SAMPLE_BYTES = 16 << 20
_MIN_COMMON_COUNT = 4
_MAX_COMMON_SHINGLES = 1 << 20
_LOOKUP_BATCH_SIZE = 1 << 16

# Texts are processed in blocks. A *posting* packs a shingle's hash above its text's index in the block. Each block
# sends its postings to their hash buckets, which return the shared ones with their rarities. One extra message per
# block carries its text metadata and common postings, and passes through its bucket unchanged.
_RESPONSE_SCHEMA = pa.schema(
    {
        "block": pa.binary(),
        "postings": pa.binary(),
        "rarities": pa.binary(),
        "fingerprints": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
    }
)
_REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("bucket", pa.int64()))


class _ShingleRarities(NamedTuple):
    """A lookup table from sorted shingle ``hashes`` to their ``rarities``."""

    hashes: np.ndarray
    rarities: np.ndarray

    def find(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the postings whose shingle is in the table, and the rarities of those postings."""
        rarities = np.zeros(len(postings), np.uint8)
        for start in range(
            0, len(postings) if len(self.hashes) else 0, _LOOKUP_BATCH_SIZE
        ):
            query_hashes = _hashes(postings[start : start + _LOOKUP_BATCH_SIZE])
            indices = np.searchsorted(self.hashes[:-1], query_hashes)
            rarities[start : start + _LOOKUP_BATCH_SIZE] = self.rarities[indices] * (
                self.hashes[indices] == query_hashes
            )
        return rarities > 0, rarities[rarities > 0]


def find_shared_shingles(texts: DataFrame, text_bytes: int, width: int) -> DataFrame:
    """Return each text's ``fingerprint``, the ``size`` of its shingle set and the sorted ``keys`` of its shared shingles.

    Shingles are counted in hash buckets, whose number scales with ``text_bytes``, the total length of the texts. Common
    shingles bypass the count to avoid skew. The sample that detects them affects only performance. A duplicated text
    yields one row per partition that contains it.
    """
    num_buckets = max(1, math.ceil(text_bytes / _BUCKET_BYTES))
    common_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, text_bytes, width)
    )

    def generate_requests(batches: Batches) -> Batches:
        for block in _blocks(batches):
            yield from _build_requests(block, width, num_buckets, common_shingles.value)

    # Sort so that a retried task produces the same blocks.
    requests = map_batches(
        texts.sortWithinPartitions("fingerprint"),
        generate_requests,
        from_arrow_schema(_REQUEST_SCHEMA),
    )
    responses = map_groups(
        requests, ["bucket"], _find_shared_postings, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    return map_groups(
        responses,
        ["block"],
        _assemble_responses,
        "fingerprint binary, size long, keys array<long>",
    )


def build_shingle_postings(texts: pa.Array, width: int) -> np.ndarray:
    """Return the sorted, distinct postings of a block of texts.

    Only ASCII letters are lower-cased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = arrays.dictionary_encode_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Pad each text with zeros so that windows do not cross text boundaries.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        window_hashes = arrays.splitmix64(
            window_hashes ^ padded[step : step + len(window_hashes)]
        )

    word_counts = np.diff(words.offsets)
    offsets = arrays.lengths_to_offsets(
        np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    )
    text_indices = arrays.segment_ids(offsets)
    starts = (
        words.offsets[text_indices]
        + width * text_indices
        + arrays.segment_positions(offsets)
    )
    postings = np.sort(
        window_hashes[starts] << _TEXT_INDEX_BITS | text_indices.astype(np.uint64)
    )
    return postings[arrays.find_run_offsets(postings)[:-1]]


def _find_common_shingles(
    texts: DataFrame, text_bytes: int, width: int
) -> _ShingleRarities:
    stride = max(1, math.ceil(text_bytes / _SAMPLE_BYTES))

    def extract_hashes(batches: Batches) -> Batches:
        for block in _blocks(batches):
            yield pa.record_batch(
                [_hashes(build_shingle_postings(block["text"], width))], ["hash"]
            )

    sampled = map_batches(
        texts.where(F.xxhash64("text") % stride == 0), extract_hashes, "hash long"
    )
    counts = sampled.groupBy("hash").count()
    common = (
        counts.where(F.col("count") >= _MIN_COMMON_COUNT)
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("hash")
    )
    return _ShingleRarities(
        common["hash"].to_numpy(),
        _compute_rarities(common["count"].to_numpy() * stride),
    )


def _blocks(batches: Batches) -> Batches:
    """Drop consecutive duplicates and yield blocks whose text indices fit in ``_TEXT_INDEX_BITS`` bits."""
    previous = pa.array([b""])
    for batch in slice_batches(batches, "text"):
        fingerprints = batch["fingerprint"]
        distinct = batch.filter(
            pc.not_equal(fingerprints, pa.concat_arrays([previous, fingerprints[:-1]]))
        )
        previous = fingerprints[-1:]
        for start in range(0, len(distinct), 1 << _TEXT_INDEX_BITS):
            yield distinct.slice(start, 1 << _TEXT_INDEX_BITS)


def _build_requests(
    block: pa.RecordBatch,
    width: int,
    num_buckets: int,
    common_shingles: _ShingleRarities,
) -> Batches:
    block_id = xxhash.xxh3_128_digest(arrays.from_binary_array(block["fingerprint"])[1])
    postings = build_shingle_postings(block["text"], width)
    is_common, rarities = common_shingles.find(postings)
    yield _build_message_batch(
        _REQUEST_SCHEMA,
        bucket=[int.from_bytes(block_id) % num_buckets],
        block=[block_id],
        postings=[postings[is_common].tobytes()],
        rarities=[rarities.tobytes()],
        fingerprints=arrays.to_list_array([0, len(block)], block["fingerprint"]),
        sizes=[np.bincount(_text_indices(postings), minlength=len(block))],
    )
    uncommon = postings[~is_common]
    bucket = _hashes(uncommon) // -(-(1 << HASH_BITS) // num_buckets)
    runs = arrays.find_run_offsets(bucket)
    yield _build_message_batch(
        _REQUEST_SCHEMA,
        bucket=bucket[runs[:-1]],
        block=[block_id] * (len(runs) - 1),
        postings=_pack_binary(runs, uncommon),
    )


def _find_shared_postings(bucket: pa.Table) -> pa.Table:
    """Return, per block, the postings in this bucket whose hash occurs in more than one text."""
    bucket = bucket.select(_RESPONSE_SCHEMA.names).cast(_RESPONSE_SCHEMA)
    requests = bucket.filter(bucket["sizes"].is_null())
    passthrough = bucket.filter(bucket["sizes"].is_valid())
    offsets, postings = _unpack_binary(requests["postings"], np.uint64)
    sorted_hashes = np.sort(postings)
    sorted_hashes >>= _TEXT_INDEX_BITS
    shared_hashes, repeat_counts = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], return_counts=True
    )
    is_shared, rarities = _ShingleRarities(
        shared_hashes.view(np.int64), _compute_rarities(repeat_counts + 1)
    ).find(postings)
    shared_offsets = np.searchsorted(np.flatnonzero(is_shared), offsets)
    responses = _build_message_batch(
        _RESPONSE_SCHEMA,
        block=requests["block"].combine_chunks(),
        postings=_pack_binary(shared_offsets, postings[is_shared]),
        rarities=_pack_binary(shared_offsets, rarities),
    )
    return pa.Table.from_batches(
        [responses.filter(np.diff(shared_offsets) > 0), *passthrough.to_batches()]
    )


def _assemble_responses(block: pa.Table) -> pa.Table:
    """Group a block's responses by text. Identical blocks share an ID, so their repeated postings are deduplicated."""
    _, postings = _unpack_binary(block["postings"], np.uint64)
    postings, first_indices = np.unique(postings, return_index=True)
    rarities = _unpack_binary(block["rarities"], np.uint8)[1][first_indices]
    order = np.lexsort([rarities, _text_indices(postings)])
    keys = (rarities.astype(np.int64) << HASH_BITS | _hashes(postings))[order]
    fingerprints, sizes = (
        block[column].drop_null()[0].values for column in ("fingerprints", "sizes")
    )
    offsets = arrays.lengths_to_offsets(
        np.bincount(_text_indices(postings), minlength=len(sizes))
    )
    return pa.table(
        {
            "fingerprint": fingerprints,
            "size": sizes,
            "keys": arrays.to_list_array(offsets, keys),
        }
    )


def _build_message_batch(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type) for field in schema
    }
    return pa.record_batch(null_columns | columns, schema)


def _pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(offsets * values.itemsize, values.view(np.uint8))


def _unpack_binary(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = arrays.from_binary_array(column.combine_chunks())
    return offsets // np.dtype(dtype).itemsize, data.view(dtype)


def _hashes(postings: np.ndarray) -> np.ndarray:
    return (postings >> _TEXT_INDEX_BITS).view(np.int64)


def _text_indices(postings: np.ndarray) -> np.ndarray:
    return postings.astype(np.uint16)


def _compute_rarities(doc_frequencies: np.ndarray) -> np.ndarray:
    return np.log2(doc_frequencies, dtype=np.float32).astype(np.uint8)
