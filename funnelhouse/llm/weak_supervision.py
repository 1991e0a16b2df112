"""Train a classifier from labeling function votes, without ground truth (Ratner et al., 2016).

The input is a frequency table of vote and trait combinations. Its size depends only on the number
of labeling functions and traits, so fitting involves just a few thousand numbers.
"""

from typing import NamedTuple

import numpy as np

# Accuracy prior for each labeling function, as pseudo-counts: 40 correct votes out of 50.
_PRIOR_RIGHT, _PRIOR_VOTES = 40, 50
_ACCURACY_RANGE = 0.55, 0.99
# Probability assigned to a candidate when every labeling function abstains.
_NO_VOTE_PROBABILITY = 0.05
_MAX_STEPS = 500


class Classifier(NamedTuple):
    """A logistic model over votes and traits, with the estimated labeling function accuracies."""

    accuracies: list[float]
    vote_weights: list[float]
    trait_weights: list[float]


def _logistic(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    Votes are 1, -1, or 0 (abstain), and are assumed conditionally independent given the true label
    (Dawid and Skene, 1979). A single vote carries no information about accuracy, so only
    candidates with at least two votes are used.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_MAX_STEPS):
        positive_prob = _logistic(votes @ _log_odds(accuracies))[:, None]
        correct_votes = counts @ (
            (votes > 0) * positive_prob + (votes < 0) * (1 - positive_prob)
        )
        estimate = (correct_votes + _PRIOR_RIGHT) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        accuracies, previous = estimate.clip(*_ACCURACY_RANGE), accuracies
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def train_classifier(
    votes: np.ndarray, traits: np.ndarray, counts: np.ndarray, ridge: float = 0.01
) -> Classifier:
    """Fit a logistic regression to the soft labels produced by the weighted vote.

    The model is regularised towards the weighted vote, so rare combinations fall back to it.
    """
    accuracies = estimate_accuracies(votes, counts)
    prior_weights = np.concatenate((_log_odds(accuracies), np.zeros(traits.shape[1])))
    features = np.hstack((votes, traits))
    targets = np.where(
        votes.any(axis=1), _logistic(features @ prior_weights), _NO_VOTE_PROBABILITY
    )
    sample_weights = counts / (counts.sum() + _PRIOR_VOTES)

    # A fixed bound on the Hessian keeps steps from overshooting (Böhning and Lindsay, 1988).
    inv_hessian = np.linalg.inv(
        (features.T * sample_weights) @ features / 4
        + ridge * np.eye(len(prior_weights))
    )
    weights = prior_weights
    for _ in range(_MAX_STEPS):
        errors = sample_weights * (_logistic(features @ weights) - targets)
        weights = weights - inv_hessian @ (
            errors @ features + ridge * (weights - prior_weights)
        )
    vote_weights, trait_weights = np.split(weights, [len(accuracies)])
    return Classifier(
        accuracies.tolist(), vote_weights.tolist(), trait_weights.tolist()
    )
