"""Arrow and NumPy helpers shared by the executor-side code of several operators."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words and dictionary-encode them, so each distinct word is processed only once."""
    words = word_lists(texts)
    encoded = words.values.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_size(lengths: np.ndarray, max_size: int) -> list[slice]:
    """Group consecutive segments into slices of total length at most ``max_size``, excluding each slice's first one."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(lengths) // max_size, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(lengths)])]


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of an Arrow list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), pc.list_flatten(list_array).to_numpy(
        zero_copy_only=False
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a flat byte array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of an Arrow binary or string array, which must not contain nulls."""
    buffer = pc.binary_join(
        to_list_array([0, len(values)], values.cast(pa.binary())), b""
    )[0].as_buffer()
    return lengths_to_offsets(pc.binary_length(values).to_numpy()), np.frombuffer(
        buffer, np.uint8
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
