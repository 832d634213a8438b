"""Weak supervision: learn from noisy labelers using only the counts of their vote patterns.

Based on Ratner et al., "Data programming", 2016. Spark counts the patterns over the whole corpus.
The number of patterns depends only on the labelers, so this module works on a small table.
"""

import numpy as np

# The prior assumes a labeler is correct in 8 of 10 votes. This also rules out the label-flipped
# solution, in which all labelers agree because all are wrong.
_PRIOR_RIGHT, _PRIOR_VOTES = 8.0, 10.0
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 1_000
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being positive.

    ``votes`` has a row per pattern and a column per labeler: 1 positive, -1 negative, 0 abstain.
    Expectation-maximisation alternates between the two estimates.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(max_steps):
        posterior = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        previous = accuracies
        estimates = (correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        # Clamp at 0.5 so a labeler that always contradicts a better one is ignored, not inverted.
        accuracies = np.maximum(estimates, 0.5)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies, posterior


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    steps: int = 500,
) -> np.ndarray:
    """Fit logistic regression on soft labels, with a unit L2 penalty towards the ``prior`` weights.

    Every step uses the same upper bound on the Hessian, so updates cannot overshoot.
    """
    step_size = np.linalg.inv(features.T * counts @ features / 4 + np.eye(len(prior)))
    weights = prior
    for _ in range(steps):
        gradient = (
            features.T @ (counts * (_sigmoid(features @ weights) - labels))
            + weights
            - prior
        )
        weights = weights - step_size @ gradient
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
