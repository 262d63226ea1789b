"""Weak supervision: learn from the votes of noisy labelers without ground-truth labels.

Both steps work on counts of distinct patterns, which Spark aggregates over the whole corpus. See
Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm"
(1979), and Ratner et al., "Data programming" (NIPS 2016).
"""

from __future__ import annotations

import numpy as np

# Weight of a labeler's prior reliability, as a pseudo-count of observed votes.
PRIOR_VOTES = 20
MAX_RELIABILITY = 0.999
RIDGE = 0.01
MAX_STEPS = 200
TOLERANCE = 1e-7


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, by expectation-maximisation.

    ``votes`` has one row of -1, 0 and 1 per pattern. Labelers are assumed no worse than chance.
    """
    reliabilities = priors
    for _ in range(MAX_STEPS):
        posterior = soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = estimate.clip(0.5, MAX_RELIABILITY)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of the positive class for each vote pattern."""
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft labels by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        probs = _sigmoid(features @ weights)
        grad = (counts * (probs - labels)) @ features + RIDGE * weights
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + RIDGE * np.eye(len(weights)), grad)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
