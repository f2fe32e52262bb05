"""Learning from noisy labelers without ground truth, after Raykar et al., "Learning from Crowds".

A candidate's class follows a logistic regression on its features. Each labeler abstains or votes,
and has its own probability of being correct. Expectation-maximisation alternates between computing
each candidate's posterior and re-estimating the reliabilities and the regression. Features and votes
have low cardinality, so it runs on aggregated counts, whose size does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

INITIAL_RELIABILITY = 0.85
# Assume labelers are imperfect but better than chance; the latter makes the classes identifiable.
RELIABILITY_RANGE = (0.6, 0.99)
# The prior log odds of a candidate with no features or votes.
BASE_LOG_ODDS = -1.0
# Priors are fractions of the data, not counts, so replicating a corpus gives the same model.
RELIABILITY_PRIOR_SHARE = 0.3
TRAIT_PRIOR_SHARE = 0.5
ITERATIONS = 200


@dataclass(frozen=True)
class SpanClassifier:
    """Models a candidate's log odds as the base log odds plus its weighted features and votes."""

    reliabilities: np.ndarray
    trait_weights: np.ndarray

    @property
    def vote_weights(self) -> np.ndarray:
        return np.log(self.reliabilities / (1 - self.reliabilities))

    def probabilities(self, features: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(
            BASE_LOG_ODDS + features @ self.trait_weights + votes @ self.vote_weights
        )


def fit_span_classifier(
    features: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit a classifier to rows of binary features and votes of -1, 0 or 1, weighted by ``counts``.

    A labeler that never votes keeps its initial reliability, and an unseen feature has zero weight.
    """
    vote_counts = counts @ np.abs(votes)
    penalty = np.maximum(TRAIT_PRIOR_SHARE * (counts @ features), 1e-9)
    model = SpanClassifier(
        np.full(votes.shape[1], INITIAL_RELIABILITY), np.zeros(features.shape[1])
    )
    for _ in range(ITERATIONS):
        posterior = model.probabilities(features, votes)

        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        accuracy = np.where(
            vote_counts > 0,
            correct_votes / np.maximum(vote_counts, 1),
            INITIAL_RELIABILITY,
        )
        reliabilities = accuracy + RELIABILITY_PRIOR_SHARE * (
            INITIAL_RELIABILITY - accuracy
        )

        predicted = _sigmoid(BASE_LOG_ODDS + features @ model.trait_weights)
        gradient = (
            counts * (posterior - predicted)
        ) @ features - penalty * model.trait_weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.diag(penalty)
        weights = model.trait_weights + np.linalg.solve(hessian, gradient)
        model = SpanClassifier(reliabilities.clip(*RELIABILITY_RANGE), weights)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
