"""Weak supervision: learn from the votes of noisy labelers, without any labelled examples.

Both models are fitted on counts of distinct vote patterns, so their input does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

# The prior on each labeler's accuracy is equivalent to 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20.0
# Labelers are assumed to be better than chance, which also rules out the symmetric solution with the classes swapped.
_ACCURACY_RANGE = (0.55, 0.99)
_RIDGE = 2.0
_TOLERANCE = 1e-9
_MAX_STEPS = 500


@dataclass(frozen=True)
class LabelModel:
    """Models labelers with independent errors, each with its own ``accuracy`` when it votes (Dawid and Skene, 1979).

    The class prior is fixed as uniform. Candidates are proposed by the labelers themselves, so a learned prior
    would drift to "all positive" and outweigh every negative vote.
    """

    accuracy: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation. Rows of ``votes`` are patterns of 1, 0 and -1, seen ``counts`` times."""
        model = cls(np.full(votes.shape[1], _PRIOR_ACCURACY))
        # A pattern with a single vote carries no information about that labeler's accuracy.
        weights = counts * (np.count_nonzero(votes, axis=1) > 1)
        for _ in range(_MAX_STEPS):
            p_positive = model.probability(votes)[:, None]
            expected_correct = weights @ (
                (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
            )
            accuracy = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                weights @ (votes != 0) + _PRIOR_VOTES
            )
            model, previous = cls(accuracy.clip(*_ACCURACY_RANGE)), model
            if np.abs(model.accuracy - previous.accuracy).max() < _TOLERANCE:
                break
        return model

    @property
    def log_odds(self) -> np.ndarray:
        return np.log(self.accuracy / (1 - self.accuracy))

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(votes @ self.log_odds)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets`` by Newton's method. Unseen features keep their ``prior``."""
    weights = prior.copy()
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + _RIDGE * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
