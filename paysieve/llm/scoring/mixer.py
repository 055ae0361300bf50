"""Logistic mixing of bit predictions (Mahoney, "Adaptive Weighing of Context Models", 2005).

Each predictor converts its context's counts to log odds. The mixer computes their weighted sum, with weights gated by
the bit position, the predictor's observation count and whether its context is deterministic. An adaptive probability
map then refines the sum by interpolating in a small table selected by the preceding bits of the current byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from paysieve.llm.scoring.contexts import (
    LONG_CONTEXT_MASKS,
    SHORT_CONTEXT_MASKS,
    BitCounts,
    unpack_event_bits,
)

_NUM_PREDICTORS = len(SHORT_CONTEXT_MASKS + LONG_CONTEXT_MASKS)
_EVIDENCE_LEVELS = 18
_WEIGHT_SHAPE = (_NUM_PREDICTORS, 8, _EVIDENCE_LEVELS, 2)
_NUM_WEIGHTS = int(np.prod(_WEIGHT_SHAPE))
_NUM_KNOTS = 13
_MAX_LOG_ODDS = 12
NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _NUM_KNOTS

_PRIOR_COUNT = np.float32(0.4)
_LEARNING_RATE = 0.05
_TARGET_UPDATES = 1024
_MIN_BATCH_SIZE = 16
_SCORING_BATCH_SIZE = 1 << 11
_LOOKUP_BATCH_SIZE = 1 << 13


class _Prediction(NamedTuple):
    """Predicted log odds per bit, with the indices (``used``) and coefficients (``factors``) of the active parameters."""

    bits: np.ndarray
    log_odds: np.ndarray
    used: list[np.ndarray]
    factors: list[np.ndarray]


class Mixer:
    """Predicts events from short- and long-context ``counts``, using the given ``parameters`` or the initial ones."""

    def __init__(
        self, counts: Sequence[BitCounts], parameters: np.ndarray | None = None
    ) -> None:
        self.counts = counts
        self.parameters = initial_parameters() if parameters is None else parameters

    def learn(self, events: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Train for one epoch with mini-batch AdaGrad.

        The events are already included in the counts, so predictions are leave-one-out. Returns each parameter's
        evidence: its sum of squared gradients, scaled by the mean sample weight.
        """
        squared_grad_sum = np.zeros(NUM_PARAMETERS)
        normalized_weights = sample_weights / sample_weights.mean()
        for batch, counts in self._batches(
            events, max(_MIN_BATCH_SIZE, len(events) // _TARGET_UPDATES)
        ):
            prediction = self._predict(events[batch], counts, leave_out=True)
            errors = (
                (1 / (1 + np.exp(-prediction.log_odds)) - prediction.bits)
                * normalized_weights[batch, None]
            )[:, None]
            terms = zip(prediction.used, prediction.factors)
            gradient = sum(
                np.bincount(indices.ravel(), (errors * factor).ravel(), NUM_PARAMETERS)
                for indices, factor in terms
            )
            squared_grad_sum += gradient**2
            self.parameters -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 1)
            ).astype(np.float32)
        return squared_grad_sum * sample_weights.mean()

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return each event's coding cost (negative log-likelihood) in bits."""
        costs = np.zeros(len(events))
        for batch, counts in self._batches(events, _SCORING_BATCH_SIZE):
            prediction = self._predict(events[batch], counts)
            error_log_odds = np.where(
                prediction.bits, -prediction.log_odds, prediction.log_odds
            )
            costs[batch] = np.log1p(np.exp(error_log_odds)).sum(axis=1) / np.log(2)
        return costs

    def _batches(
        self, events: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``batch_size`` events with their bit counts, which are looked up for many batches at once."""
        stride = batch_size * max(1, _LOOKUP_BATCH_SIZE // batch_size)
        for offset in range(0, len(events), stride):
            counts = np.hstack(
                [table.along(events[offset : offset + stride]) for table in self.counts]
            )
            for start in range(0, len(counts), batch_size):
                yield slice(offset + start, offset + start + batch_size), counts[
                    start : start + batch_size
                ]

    def _predict(
        self, events: np.ndarray, counts: np.ndarray, leave_out: bool = False
    ) -> _Prediction:
        """Run the forward pass. Array axes are (events, predictors, bits)."""
        bits, prefixes = unpack_event_bits(events)
        zeros, ones = counts[..., 0], counts[..., 1]
        if leave_out:
            target_bits = bits[:, None].astype(np.float32)
            zeros = zeros - (1 - target_bits)
            ones = ones - target_bits
        input_log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        weight_offsets = np.arange(
            0, _NUM_WEIGHTS, 2 * _EVIDENCE_LEVELS, dtype=np.int32
        ).reshape(_WEIGHT_SHAPE[:2])
        evidence_level = np.minimum(np.frexp(zeros + ones)[1], _EVIDENCE_LEVELS - 1)
        weight_indices = weight_offsets + 2 * evidence_level + (zeros * ones == 0)
        mixed = np.clip(
            (self.parameters.take(weight_indices) * input_log_odds).sum(axis=1),
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )

        position = (mixed + _MAX_LOG_ODDS) * ((_NUM_KNOTS - 1) / (2 * _MAX_LOG_ODDS))
        knot = np.minimum(np.floor(position), _NUM_KNOTS - 2)
        lower = _NUM_WEIGHTS + prefixes * _NUM_KNOTS + knot.astype(np.int64)
        fraction = position - knot
        refined = (
            mixed
            + self.parameters[lower] * (1 - fraction)
            + self.parameters[lower + 1] * fraction
        )
        lower = lower[:, None]
        fraction = fraction[:, None]
        return _Prediction(
            bits,
            refined,
            [weight_indices, lower, lower + 1],
            [input_log_odds, 1 - fraction, fraction],
        )


def initial_parameters() -> np.ndarray:
    """Return uniform mixing weights and an adaptive probability map that applies no correction."""
    return np.where(
        np.arange(NUM_PARAMETERS) < _NUM_WEIGHTS, 1 / _NUM_PREDICTORS, 0
    ).astype(np.float32)
