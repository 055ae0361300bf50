"""Byte-pair encoding (BPE) by backtracking instead of applying merges iteratively.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text.
The encoder therefore picks the longest token compatible with the previous one and backtracks when there is none. Only
one valid sequence reaches any position, so failed positions are never retried and encoding runs in linear time.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick

# All byte-level symbols are below this code point. It is added as an offset to mark the last symbol of a word.
_WORD_END = 0x1000
_PAIR_CACHE_SIZE = 1 << 15


class BacktrackingEncoder:
    """Encodes pre-tokenized strings of byte-level symbols using the given vocabulary and ranked merges."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> None:
        self._word_end = word_suffix
        self._pair_rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        symbols_by_id = {
            token_id: self._spell(token) for token, token_id in vocabulary.items()
        }
        self._rank = {
            token_id: -1
            for token_id, symbols in symbols_by_id.items()
            if len(symbols) == 1
        }
        self._parts: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            # Skip unreachable merges, where an earlier merge always crosses the boundary between the two tokens.
            if all(token_id in self._rank for token_id in pair) and self._stay_apart(
                *pair, rank
            ):
                (
                    self._rank[vocabulary[left + right]],
                    self._parts[vocabulary[left + right]],
                ) = (rank, pair)

        self._length = {
            token_id: len(symbols_by_id[token_id]) for token_id in self._rank
        }
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id in self._rank:
            self._matcher.add_word(symbols_by_id[token_id], token_id)
        self._matcher.make_automaton()
        self._shorter = {
            token_id: self._longest_proper_prefix(symbols_by_id[token_id])
            for token_id in self._rank
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, piece: str) -> list[int]:
        """Return the same token ids as applying the merges in rank order."""
        symbols = self._spell(piece + self._word_end)
        longest_match: list[int | None] = [None] * len(symbols)
        for end_index, token_id in self._matcher.iter(symbols):
            longest_match[end_index + 1 - self._length[token_id]] = token_id
        if None in longest_match:
            raise ValueError(f"the vocabulary lacks a symbol of {piece!r}")

        token_ids: list[int] = []
        failed_positions = set()
        position, token_id = 0, longest_match[0]
        while True:
            if token_id is None:
                failed_positions.add(position)
                position -= self._length[token_ids[-1]]
                token_id = self._shorter[token_ids.pop()]
                continue
            end = position + self._length[token_id]
            if end in failed_positions or (
                token_ids and not self._compatible(token_ids[-1], token_id)
            ):
                token_id = self._shorter[token_id]
                continue
            token_ids.append(token_id)
            if end == len(symbols):
                return token_ids
            position, token_id = end, longest_match[end]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. When ranks tie, the left merge is applied first.
        """
        while self._pair_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif right in self._parts:
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _spell(self, token: str) -> str:
        """Return one character per base symbol, encoding any end-of-word suffix in the last character."""
        stem = token.removesuffix(self._word_end)
        return (
            stem[:-1] + chr(ord(stem[-1]) + _WORD_END)
            if stem and stem != token
            else token
        )

    def _longest_proper_prefix(self, symbols: str) -> int | None:
        prefixes = (symbols[:length] for length in range(len(symbols) - 1, 0, -1))
        return next(
            (
                self._matcher.get(prefix)
                for prefix in prefixes
                if prefix in self._matcher
            ),
            None,
        )
