"""Find substrings shared by many pages, using a suffix array over their concatenated tokens."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from paysieve.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    splitmix64,
    dictionary_encode_words,
)


class WindowCounts(NamedTuple):
    """The 64-bit hashes of token ``windows`` and the number of ``pages`` that contain each one."""

    windows: np.ndarray
    pages: np.ndarray


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` tokens, and the offsets of intervals with equal prefixes.

    Uses prefix doubling (Manber and Myers, 1993), stopping at the requested depth.
    """
    rank = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = rank << 32
        keys[: max(len(keys) - step, 0)] |= rank[step:]
        order = np.argsort(keys)
        intervals = find_run_offsets(keys[order])
        prefix_length += step
        if prefix_length == depth:
            return order, intervals
        rank[order] = segment_ids(intervals) + 1


class RepeatedSubstrings:
    """Find substrings of at least ``length`` tokens that repeat across pages, given as lists of blocks.

    Tokens are words and block separators, so a run of short blocks also forms a long substring. Every longer repeat is
    a union of repeats of exactly ``length`` tokens, so suffixes only need to be sorted to that depth. A window's hash
    depends only on its tokens, so counts from disjoint sets of pages can be summed.
    """

    def __init__(self, pages: pa.ListArray, length: int) -> None:
        words = dictionary_encode_words(pages.flatten())
        page_of_block = segment_ids(
            lengths_to_offsets(pages.value_lengths().to_numpy())
        )
        block_of_word = segment_ids(words.offsets)
        # Encode each page as a unique sentinel token, a separator, and then its blocks, each followed by a separator.
        word_positions = (
            np.arange(len(words.codes))
            + block_of_word
            + 2 * (page_of_block[block_of_word] + 1)
        )
        first_blocks = np.searchsorted(page_of_block, np.arange(len(pages) + 1))
        page_starts = (
            words.offsets[first_blocks] + first_blocks + 2 * np.arange(len(pages) + 1)
        )
        separator = len(words.distinct)
        stream = np.full(page_starts[-1], separator)
        stream[word_positions] = words.codes
        stream[page_starts[:-1]] = separator + 1 + np.arange(len(pages))

        token_hashes = np.zeros(len(stream), np.uint64)
        token_hashes[word_positions] = _hashes(words.distinct)[words.codes]
        window_hashes = np.ones(len(stream), np.uint64)
        for offset in range(length):
            window_hashes = splitmix64(window_hashes ^ np.roll(token_hashes, -offset))
        self._hashes = window_hashes.view(np.int64)
        self._page_of_token = segment_ids(page_starts)
        window_ends = np.arange(len(stream)) + length
        self._within_page = (stream <= separator) & (
            window_ends <= page_starts[self._page_of_token + 1]
        )
        self._length = length
        self._places = word_positions
        self._word_offsets = words.offsets
        self._stream = stream

    def count(self) -> WindowCounts:
        """Return every distinct window with the number of pages that contain it."""
        order, intervals = build_suffix_array(self._stream, self._length)
        page_counts = _count_distinct_pages(
            segment_ids(intervals), self._page_of_token[order]
        )
        starts = order[intervals[:-1]]
        is_valid = self._within_page[starts]
        return WindowCounts(self._hashes[starts[is_valid]], page_counts[is_valid])

    def coverage(
        self, min_pages: float, counts: WindowCounts | None = None
    ) -> np.ndarray:
        """Return the fraction of each block's words that lie in a substring found on at least ``min_pages`` pages.

        ``counts`` supplies window counts from a superset of these pages. By default, only these pages are counted.
        """
        windows, page_counts = counts or self.count()
        starts = np.flatnonzero(
            self._within_page
            & isin_hashes(self._hashes, windows[page_counts >= min_pages])
        )
        covered = np.zeros(len(self._stream), bool)
        for offset in range(self._length):
            covered[starts + offset] = True
        return segment_sums(covered[self._places], self._word_offsets) / np.diff(
            self._word_offsets
        )


def isin_hashes(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that are in ``value_set``. Unlike ``np.isin``, this does not sort."""
    return pc.is_in(hashes, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _hashes(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, texts.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.uint64,
    )


def _count_distinct_pages(window_ids: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Count the distinct pages per window id, given the window id and page of every occurrence."""
    occurrences = np.sort(window_ids.astype(np.int64) << 32 | pages)
    return np.bincount(occurrences[find_run_offsets(occurrences)[:-1]] >> 32)
