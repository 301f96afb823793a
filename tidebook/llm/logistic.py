"""Logistic regression for small in-memory datasets, such as a bounded sample or aggregated pattern counts."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    counts: np.ndarray | float = 1.0,
    l2: float = 1.0,
) -> np.ndarray:
    """Fit weights to ``labels``, which may be fractional, with an L2 penalty of strength ``l2`` towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(counts * (np.logaddexp(0, logits) - labels * logits))
            + l2 * np.sum((weights - prior) ** 2) / 2
        )

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + l2 * (weights - prior)
        hessian = (features.T * counts * probs * (1 - probs)) @ features + l2 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
