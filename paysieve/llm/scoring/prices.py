"""A hash table of coding costs for frequent events, which resolves most lookups with a single memory access."""

import numpy as np
import pyarrow as pa

from paysieve.llm import arrays
from paysieve.llm.scoring.contexts import EVENT_BITS, iter_event_chunks

# Costs are fixed-point integers, so totals do not depend on summation order.
UNITS_PER_BIT = 1 << 20
PARTIAL_COSTS_SCHEMA = "n_bytes long, price long, rare_events array<long>"

_MISSING_SENTINEL = 1 << 31
_MIN_SLOT_BITS = 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class EventCostTable:
    """A multi-level hash table from distinct ``events`` to their ``costs``, given in ascending order of frequency.

    The high bits of an event's bijective hash select a slot, which stores the rest of the hash and, in the freed
    bits, the cost. On a collision the most frequent event keeps the slot and the others overflow to the next level.
    """

    def __init__(self, events: np.ndarray, costs: np.ndarray) -> None:
        self._levels: list[np.ndarray] = []
        while len(events):
            level = np.full(
                1 << max(_MIN_SLOT_BITS, len(events).bit_length()),
                _MISSING_SENTINEL,
                np.uint64,
            )
            self._levels.append(level)
            slots, tags = self._locate(events, len(self._levels) - 1)
            level[slots] = entries = tags | costs.view(np.uint64)
            displaced = level[slots] != entries
            events = events[displaced]
            costs = costs[displaced]

    def score(self, texts: pa.Array) -> list:
        """Return the ``PARTIAL_COSTS_SCHEMA`` columns: byte count, cost of the events found, and events to look up."""
        chunk_results = []
        for offsets, events in iter_event_chunks(texts):
            costs, rare_indices = self.find(events)
            n_rare = np.diff(np.searchsorted(rare_indices, offsets))
            chunk_results.append(
                (
                    np.diff(offsets),
                    arrays.segment_sums(costs, offsets),
                    n_rare,
                    events[rare_indices],
                )
            )
        n_bytes, totals, n_rare, rare_events = map(np.concatenate, zip(*chunk_results))
        return [
            n_bytes,
            totals,
            arrays.to_list_array(arrays.lengths_to_offsets(n_rare), rare_events),
        ]

    def find(self, events: np.ndarray, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Look up events starting at level ``depth``. Return their costs (0 if missing) and the indices of the misses."""
        if depth == len(self._levels) or not len(events):
            return np.zeros(len(events), np.int64), np.arange(len(events))
        slots, costs = self._locate(events, depth)
        costs ^= self._levels[depth].take(slots)
        miss_indices = np.flatnonzero(costs >= _MISSING_SENTINEL)
        costs[miss_indices], still_missing = self.find(events[miss_indices], depth + 1)
        return costs.view(np.int64), miss_indices[still_missing]

    def _locate(self, events: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        slot_bits = len(self._levels[depth]).bit_length() - 1
        hashes = events.view(np.uint64) * np.uint64(
            pow(_GOLDEN_RATIO, depth + 1, 1 << EVENT_BITS) << 64 - EVENT_BITS
        )
        return (hashes >> 64 - slot_bits).view(np.int64), hashes << slot_bits
