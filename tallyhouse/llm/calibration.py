"""Probability calibration of scores, using counts aggregated by Spark over all labelled rows."""

import numpy as np

RIDGE_PENALTY = 0.05
NEWTON_STEPS = 60


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression weighted by ``counts``; return the coefficients and loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + RIDGE_PENALTY * weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        weights = min(
            (weights - step / 4**num_backtracks for num_backtracks in range(4)),
            key=loss,
        )
    return weights, float(loss(weights))
