"""Estimate the accuracy of overlapping labeling functions without ground truth (based on Dawid and Skene, 1979).

A labeling function votes 1 (good), -1 (bad) or 0 (abstain). Each is assumed to have its own fixed accuracy when it
votes. Expectation-maximization finds the accuracies that best explain the observed agreements and conflicts.
"""

from dataclasses import dataclass

import numpy as np

from staylens.llm.training import sigmoid

# Prior accuracy of each labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents) and the accuracy of each labeling function."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to distinct rows of ``votes`` (one column per labeling function), weighted by ``counts``."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
        total_votes = counts @ (votes != 0)
        for _ in range(_MAX_ITERATIONS):
            expected_good = counts * model.chance_of_good(votes)
            expected_correct = expected_good @ (votes > 0) + (
                counts - expected_good
            ) @ (votes < 0)
            accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                total_votes + _PRIOR_VOTES
            )
            previous = model
            model = cls((expected_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if np.abs(accuracies - previous.accuracies).max() < _TOLERANCE:
                break
        return model

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of ``votes``."""
        return sigmoid(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
