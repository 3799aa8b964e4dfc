"""Estimate labeller accuracies from their agreement alone (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.labellers import BAD, GOOD

# Prior on each labeller's accuracy, weighted as 0.1% of the documents. This prevents the two
# classes from swapping or collapsing when the corpus contains only one of them.
_PRESUMED_ACCURACY = 0.8
_PRESUMPTION_WEIGHT = 0.001
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation on distinct `votes` rows, weighted by document `counts`."""
    pseudocount = 1 + _PRESUMPTION_WEIGHT * counts.sum()

    def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        correct = weights @ (votes == label)
        incorrect = weights @ (votes == -label)
        return (correct + pseudocount * _PRESUMED_ACCURACY) / (
            correct + incorrect + pseudocount
        )

    # Few labellers detect any given defect, so initialize from BAD votes rather than majority vote.
    p_good = 0.25 ** (votes == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            (counts @ p_good + pseudocount) / (counts.sum() + 2 * pseudocount),
            estimate_accuracy(counts * p_good, GOOD),
            estimate_accuracy(counts * (1 - p_good), BAD),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
