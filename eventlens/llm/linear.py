"""Logistic regression on small training sets that fit the driver."""

from __future__ import annotations

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def fit_dense(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a regularised logistic regression by Newton's method; the last one is the intercept."""
    design = np.column_stack([rows, np.ones(len(rows))])
    ridge = np.full(design.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        chance = sigmoid(design @ weights)
        slope = design.T @ (chance - labels) + ridge * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + np.diag(ridge)
        change = np.linalg.solve(curve, slope)
        weights -= change * min(1.0, 5 / max(1e-9, np.abs(change).max()))
        if np.abs(change).max() < 1e-6:
            break
    return weights


def fit_sparse(features: list[np.ndarray], scales: np.ndarray, labels: np.ndarray, steps: int = 60, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept for rows given as feature numbers, each worth scales[number]; adaptive gradient steps."""
    sizes = [len(f) for f in features]
    numbers = np.concatenate(features)
    owner = np.repeat(np.arange(len(features)), sizes)
    values = scales[numbers]
    weights, intercept = np.zeros(len(scales)), 0.0
    seen, seen_intercept = np.full(len(scales), 1e-12), 1e-12
    for _ in range(steps):
        margin = np.bincount(owner, values * weights[numbers], minlength=len(features)) + intercept
        error = (sigmoid(margin) - labels) / len(labels)
        slope = np.bincount(numbers, values * error[owner], minlength=len(scales)) + penalty * weights
        seen += slope * slope
        seen_intercept += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(seen)
        intercept -= 0.25 * error.sum() / np.sqrt(seen_intercept)
    return weights, intercept
