"""Estimate the accuracy of weak labelers from their agreement alone.

Uses the Dawid and Skene (1979) model, in which votes are conditionally independent given the true label. It is fitted
by expectation-maximisation on the distinct vote patterns, weighted by their counts.
"""

from typing import NamedTuple

import numpy as np

from tidebook.llm.logistic import sigmoid

# Prior labeler accuracy and its strength as a pseudo-count of votes. The prior also breaks the symmetry
# between the positive and negative classes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10.0


class LabelModel(NamedTuple):
    """The estimated accuracy of each labeler and the positive-class probability of each vote pattern."""

    reliabilities: np.ndarray
    positive: np.ndarray


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, class_prior: float = 0.5
) -> LabelModel:
    """Fit the label model to vote patterns and their counts.

    ``votes`` has one row per pattern and one column per labeler: 1, -1, or 0 for an abstention, which is uninformative.
    ``class_prior`` is the positive-class probability of a candidate on which all labelers abstain.
    """
    num_votes = counts @ (votes != 0)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(1_000):
        positive_probs = sigmoid(_log_odds(class_prior) + votes @ _log_odds(accuracies))
        num_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        previous = accuracies
        accuracies = (num_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            num_votes + _PRIOR_VOTES
        )
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return LabelModel(accuracies, positive_probs)


def _log_odds(probability):
    return np.log(probability) - np.log1p(-probability)
