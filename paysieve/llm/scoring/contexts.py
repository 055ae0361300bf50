"""Byte context extraction and bit counts per hashed context.

An *event* is a byte and the preceding context available to the model, packed into 48 bits: the byte itself, then the
previous four bytes, then a hash of the current word prefix. Events are highly repetitive, so counting, training and
cost computation all operate on deduplicated events.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.llm import arrays

ORDER = 4
EVENT_BITS = 48
# Each mask selects the event bits that one predictor uses. The short contexts are orders 0, 1 and 2.
SHORT_CONTEXT_MASKS = (0, 0xFF00, 0xFFFF00)
# The long contexts are order 3, order 4, and order 4 plus the word hash. Each includes the previous one.
LONG_CONTEXT_MASKS = (0xFFFFFF00, 0xFFFFFFFF00, 0xFFFFFFFFFF00)

_CHUNK_BYTES = 1 << 17
# Word prefixes up to this length are hashed by content, and longer ones by length only.
_WORD_HASH_BYTES = 7
_MAX_WORD_LENGTH = 15
_BIT_SHIFTS = np.arange(7, -1, -1)
_WORD_HASH_MULTIPLIER = 37
_CONTEXT_HASH_BITS = 54


def iter_event_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply :func:`extract_events` to small chunks of texts, so that the working arrays fit in the CPU cache."""
    return (
        extract_events(texts[chunk])
        for chunk in arrays.split_by_size(
            pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
        )
    )


def extract_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and one event per byte.

    Each text is normalized first: its words are ASCII-lowercased, joined by single spaces and followed by a newline.
    """
    normalized = pc.binary_join(arrays.word_lists(pc.ascii_lower(texts)), " ")
    offsets, data = arrays.from_binary_array(
        pc.binary_join_element_wise(normalized, "\n", "")
    )
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    events = np.ndarray(len(data), ">i8", padded, strides=1).astype("<i8")
    events &= (1 << 8 * (ORDER + 1)) - 1
    for context_length in range(ORDER):
        boundary_indices = (offsets[:-1] + context_length)[
            np.diff(offsets) > context_length
        ]
        events[boundary_indices] &= (1 << 8 * (context_length + 1)) - 1
    events.view(np.uint8)[ORDER + 1 :: 8] = _word_hashes(data)
    return offsets, events


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """Return an 8-bit hash of each byte's word prefix, from its length and its bytes before the last ``ORDER``."""
    padded = np.pad(data, (_MAX_WORD_LENGTH, 0), constant_values=ord(" "))
    is_word_byte = ((padded != ord(" ")) & (padded != ord("\n"))).view(np.uint8)
    in_same_word = np.ones_like(data)
    length = np.zeros_like(data)
    content_hash = np.zeros_like(data)
    for lag in range(1, _MAX_WORD_LENGTH + 1):
        lagged = slice(_MAX_WORD_LENGTH - lag, -lag)
        in_same_word &= is_word_byte[lagged]
        length += in_same_word
        if ORDER < lag <= _WORD_HASH_BYTES:
            content_hash = (
                content_hash + padded[lagged] * in_same_word
            ) * _WORD_HASH_MULTIPLIER
    return content_hash * (length <= _WORD_HASH_BYTES) + length


def unpack_event_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight bits of each event's byte, MSB first, and each bit's prefix with a leading sentinel 1."""
    with_sentinel = (events[:, None] & 0xFF | 0x100) >> _BIT_SHIFTS
    return with_sentinel & 1, with_sentinel >> 1


class BitCounts:
    """Per-context bit counts for the given context ``masks``, built from ``events`` and their ``frequencies``.

    Each key is a context hash followed by the byte. Once keys are sorted, bytes with the same bit prefix are
    contiguous within a context, so any bit count is the difference of two prefix sums.
    """

    def __init__(
        self, events: np.ndarray, frequencies: np.ndarray, masks: Sequence[int]
    ) -> None:
        self._masks = np.array(masks)
        keys = self._keys_of(events).ravel()
        sort_order = np.argsort(keys)
        run_offsets = arrays.find_run_offsets(keys[sort_order])
        self._keys = keys[sort_order[run_offsets[:-1]]]
        self._totals = arrays.lengths_to_offsets(frequencies[sort_order // len(masks)])[
            run_offsets
        ]

    def along(self, events: np.ndarray) -> np.ndarray:
        """Return the counts of zeros and ones observed in each bit's context, with shape (events, predictors, 8, 2)."""
        keys, inverse = np.unique(self._keys_of(events), return_inverse=True)
        widths = 1 << _BIT_SHIFTS[:, None]
        bounds = (keys & -2 * widths) + np.arange(3)[:, None, None] * widths
        counts = np.diff(self._totals[np.searchsorted(self._keys, bounds)], axis=0)
        return np.ascontiguousarray(counts.T, np.float32)[
            inverse.reshape(len(events), -1)
        ]

    def _keys_of(self, events: np.ndarray) -> np.ndarray:
        contexts = events[:, None] & self._masks | np.arange(len(self._masks))
        hashes = arrays.splitmix64(contexts.view(np.uint64)) >> 64 - _CONTEXT_HASH_BITS
        return hashes.view(np.int64) << 8 | events[:, None] & 0xFF
