"""Train a span classifier from labeler votes, without labelled data (after Ratner et al., "Data Programming", 2016).

Spark counts each combination of votes and regex features (``traits``) across the corpus. These counts are sufficient
statistics for training, and their number is bounded by the labelers and features, regardless of corpus size.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm.pii.labelers import LABELERS, REGEX_FEATURES
from paysieve.llm.pii.patterns import PATTERNS

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of candidates.
_PRIOR_RELIABILITY = 0.9
_PRIOR_CANDIDATES = 20
# Labelers are assumed to be better than chance, which makes the two classes identifiable.
_RELIABILITY_RANGE = (0.55, 0.99)
_TOLERANCE = 1e-7

# Feature vector layout: intercept, votes, regex features.
_VOTE_SLICE = slice(1, 1 + len(LABELERS))
_NUM_FEATURES = _VOTE_SLICE.stop + len(REGEX_FEATURES)


class SpanModel(NamedTuple):
    """Per-pattern model parameters: each labeler's estimated ``reliability`` and the classifier's ``weights``."""

    reliability: np.ndarray
    weights: np.ndarray

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a labelled candidate is PII, or 0 if it has no positive vote."""
        features = F.concat(F.array(F.lit(1)), candidate["votes"], candidate["traits"])
        terms = F.zip_with(
            features,
            F.lit(self.weights.tolist())[candidate["pattern"]],
            lambda x, weight: x * weight,
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.when(
            _has_positive_vote(candidate["votes"]), 1 / (1 + F.exp(-log_odds))
        ).otherwise(0.0)


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate labeler reliabilities from ``candidates`` and train a classifier on the resulting soft labels."""
    positive_candidates = candidates.filter(_has_positive_vote(F.col("votes")))
    combinations = sorted(
        positive_candidates.groupBy("pattern", "base", "votes", "traits")
        .count()
        .collect()
    )
    reliabilities, weights = [], []
    for pattern_index in range(len(PATTERNS)):
        pattern_rows = [row for row in combinations if row["pattern"] == pattern_index]
        features = np.array(
            [[1, *row["votes"], *row["traits"]] for row in pattern_rows]
        ).reshape(-1, _NUM_FEATURES)
        base = np.array([row["base"] for row in pattern_rows], bool)
        counts = np.array([row["count"] for row in pattern_rows], float)
        reliability = estimate_reliability(features[:, _VOTE_SLICE], base, counts)
        labels = _posterior(features[:, _VOTE_SLICE], base, reliability)
        examples, source_rows = _augment_with_masked_votes(features)
        prior_weights = np.concatenate(
            [[0], _logit(reliability), np.zeros(len(REGEX_FEATURES))]
        )
        reliabilities.append(reliability)
        weights.append(
            _fit_logistic(
                examples, labels[source_rows], counts[source_rows], prior_weights
            )
        )
    return SpanModel(np.array(reliabilities), np.array(weights))


def estimate_reliability(
    votes: np.ndarray, base: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, by expectation-maximisation. ``base`` rows are known positives."""
    # Ignore unlabelled rows with a single vote: they are equally likely under any reliability and only slow convergence.
    counts = counts * (base | (np.count_nonzero(votes, axis=1) > 1))
    num_votes = counts @ (votes != 0)
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    while True:
        posterior = _posterior(votes, base, reliability)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_CANDIDATES) / (
            num_votes + _PRIOR_CANDIDATES
        )
        previous = reliability
        reliability = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(reliability - previous).max() < _TOLERANCE:
            return reliability


def _has_positive_vote(votes: Column) -> Column:
    return F.array_contains(votes, 1)


def _posterior(
    votes: np.ndarray, base: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    return np.where(base, 1, _sigmoid(votes @ _logit(reliability)))


def _augment_with_masked_votes(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows plus copies with one vote masked at a time, and the source row index of each example.

    A classifier trained on all votes would only reproduce their weighted sum. Masking makes it predict the label from
    the regex features and the remaining votes, so it generalises to spans that a labeler misses.
    """
    rows, labelers = np.nonzero(features[:, _VOTE_SLICE])
    masked = features[rows]
    masked[np.arange(len(rows)), _VOTE_SLICE.start + labelers] = 0
    has_positive = (masked[:, _VOTE_SLICE] > 0).any(axis=1)
    return np.vstack([features, masked[has_positive]]), np.concatenate(
        [np.arange(len(features)), rows[has_positive]]
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit a soft-label logistic regression, L2-regularised towards ``prior_weights``, by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + np.sum((weights - prior_weights) ** 2) / 2
        )

    weights = prior_weights
    while True:
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior_weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - predicted)) - (weights - prior_weights),
        )
        while loss(weights + step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _TOLERANCE:
                return weights
        weights = weights + step


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
