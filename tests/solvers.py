"""A simple, unoptimized reference solver for validating logistic regression fits."""

from __future__ import annotations

import numpy as np


def fit_reference_elastic_net(features, labels, reg_param, l1_ratio=0.8):
    """Fit by proximal gradient descent and return the intercept and unscaled weights."""
    means = features.mean(axis=0)
    stds = features.std(axis=0, ddof=1)
    scaled = (features - means) / stds
    weights = np.zeros(len(means))
    intercept = 0.0
    step = min(1, 4 / len(means))
    for _ in range(5000):
        errors = 1 / (1 + np.exp(-scaled @ weights - intercept)) - labels
        intercept -= step * errors.mean()
        weights -= step * (
            scaled.T @ errors / len(labels) + reg_param * (1 - l1_ratio) * weights
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step * reg_param * l1_ratio, 0
        )
    return np.r_[intercept - weights / stds @ means, weights / stds]


def log_loss(features, labels, coefficients):
    """Return the mean log loss. `coefficients` is the intercept followed by the weights."""
    margins = coefficients[0] + features @ coefficients[1:]
    return np.logaddexp(0, (1 - 2 * labels) * margins).mean()
