"""Multi-instance sparse logistic regression with noisy-or pooling, trained on bag-level labels.

A probability p is represented as the hazard -log(1 - p), which turns the noisy-or into a sum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BIAS = -4.0
_L2_PENALTY = 0.1
_STEPS, _LEARNING_RATE = 500, 0.15
_LEAK_BOUNDS = (1e-4, 0.5)


class MultiInstanceBags(NamedTuple):
    """Bag labels, each instance's bag index, and each active feature's instance and feature index."""

    labels: np.ndarray
    bag_of: np.ndarray
    instance_of: np.ndarray
    features: np.ndarray


def compute_hazard(total_weight: np.ndarray | float) -> np.ndarray:
    """Return the hazard of a logistic instance minus that of an instance with no features.

    Subtracting this baseline prevents a bag from being classified as positive on size alone.
    """
    return np.logaddexp(0, _BIAS + total_weight) - np.logaddexp(0, _BIAS)


def fit_noisy_or(
    bags: MultiInstanceBags, l1_penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative feature weights and the leak, the baseline hazard that no feature explains.

    Projected Adam minimizes the log loss with a per-feature ``l1_penalty``, which keeps most weights
    at 0, and an L2 penalty, which spreads weight across co-occurring features. The leak absorbs
    label noise that would otherwise be attributed to rare features.
    """
    (labels, bag_idx, instance_idx, features), n_features = bags, len(l1_penalty)
    weights, leak = np.ones(n_features), 0.05
    first_moment = np.zeros(n_features)
    second_moment = np.zeros(n_features)
    for step in range(1, _STEPS + 1):
        instance_scores = np.bincount(instance_idx, weights[features], len(bag_idx))
        bag_hazards = leak + np.bincount(
            bag_idx, compute_hazard(instance_scores), len(labels)
        )
        label_prob_ratio = labels / -np.expm1(-bag_hazards)
        instance_grads = (1 - label_prob_ratio)[bag_idx] * (
            0.5 + 0.5 * np.tanh((_BIAS + instance_scores) / 2)
        )
        penalty_grad = l1_penalty + _L2_PENALTY * weights
        gradient = (
            np.bincount(features, instance_grads[instance_idx], n_features)
            + penalty_grad
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - _LEARNING_RATE * (1 - step / _STEPS) * direction, 0
        )
        leak = float(
            np.clip(leak * label_prob_ratio.sum() / max(len(labels), 1), *_LEAK_BOUNDS)
        )
    return weights, leak
