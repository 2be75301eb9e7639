"""Estimate labelling function accuracies from their votes alone (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np

from tallymesh.llm.labellers import GOOD, JUNK

# Pseudo-counts of correct and incorrect votes for each labelling function. They assume heuristics
# rarely reject good text but often miss junk, which anchors the classes when one is absent.
_GOOD_ACCURACY_PRIOR = 50.0, 0.5
_JUNK_ACCURACY_PRIOR = 2.0, 2.0
_MAX_EM_ITERATIONS = 500


class LabelModel(NamedTuple):
    """The class prior for good text, and each labelling function's accuracy on good and junk."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @property
    def junk_vote(self) -> np.ndarray:
        """The contribution of each function's junk vote to the log odds that a text is good."""
        return np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each vote row, ignoring abstentions."""
        good_vote = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        evidence = (votes == GOOD) @ good_vote + (votes == JUNK) @ self.junk_vote
        return sigmoid(logit(self.good_share) + evidence)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation on distinct vote patterns and their counts."""
    voted_good = patterns == GOOD
    voted_junk = patterns == JUNK
    p_good = sigmoid(3.0 - 2.0 * voted_junk.sum(axis=1))
    for _ in range(_MAX_EM_ITERATIONS):
        n_good = counts * p_good
        n_junk = counts * (1 - p_good)
        model = LabelModel(
            float(_smoothed_rate(n_good.sum(), n_junk.sum(), (1.0, 1.0))),
            _smoothed_rate(
                n_good @ voted_good, n_good @ voted_junk, _GOOD_ACCURACY_PRIOR
            ),
            _smoothed_rate(
                n_junk @ voted_junk, n_junk @ voted_good, _JUNK_ACCURACY_PRIOR
            ),
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: float) -> float:
    """Convert a probability to log odds."""
    return float(np.log(probability / (1 - probability)))


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (successes + prior[0]) / (successes + failures + sum(prior))
