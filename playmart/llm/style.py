"""A language-agnostic document classifier that uses style features and needs no vocabulary."""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from math import log, log1p
from operator import eq
from string import ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "variety",
    "stutter",
    "repeated_lines",
    "finished_lines",
    "compressed",
    "capitals",
    "digits",
    "pauses",
    "symbols",
)

_PAUSE_PUNCTUATION = ".,"
_BYTE_CLASSES = [
    list(characters.encode())
    for characters in (
        ascii_uppercase,
        digits,
        _PAUSE_PUNCTUATION,
        "".join(set(punctuation) - set(_PAUSE_PUNCTUATION)),
    )
]
_KNOT_QUANTILES = (0, 0.02, 0.05, 0.2, 0.5, 0.8, 0.95, 0.98, 1)
_L2_PENALTY = 1.0
_NEWTON_ITERATIONS = 50


def measure_style(text: bytes) -> tuple[float, ...]:
    """Compute the ``FEATURE_NAMES`` values of a UTF-8 text. All but the first two are ratios."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_bytes = max(len(text), 1)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        log1p(len(words)),
        log1p(len(text) / n_words),
        log(len(set(words)) + 2) / log(len(words) + 2),
        sum(map(eq, words, words[1:])) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
        min(len(zlib.compress(text, 1)) / n_bytes, 1.0),
        *(histogram[byte_class].sum() / n_bytes for byte_class in _BYTE_CLASSES),
    )


@dataclass(frozen=True)
class StyleModel:
    """Logistic regression on linear splines with quantile knots, to capture nonlinear effects.

    Features are clipped to the training range to avoid extrapolation.
    """

    ramps: tuple[tuple[str, float, float], ...] = ()
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    good_share: float = 0.5

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> StyleModel:
        """Fit on one row of ``FEATURE_NAMES`` values per label. With no labels, predict 0.5."""
        if not len(labels):
            return cls()
        ramps, design_columns = [], [np.ones(len(labels))]
        for name, values in zip(FEATURE_NAMES, features.T):
            knots = np.unique(np.quantile(values, _KNOT_QUANTILES)).tolist()
            for low, high in zip(knots, knots[1:]):
                ramps.append((name, low, high))
                design_columns.append(np.clip((values - low) / (high - low), 0, 1))
        intercept, *weights = _fit_ridge_logistic(
            np.column_stack(design_columns), labels
        ).tolist()
        positive_rate = float(labels.sum() + 1) / (len(labels) + 2)
        return cls(tuple(ramps), tuple(weights), intercept, positive_rate)

    def log_odds(self) -> Column:
        """Return the log-odds that a document is good, computed from its feature columns."""
        effects = {}
        for (name, low, high), weight in zip(self.ramps, self.weights):
            clipped_offset = F.least(F.greatest(name, F.lit(low)), F.lit(high)) - low
            effects[name] = effects.get(name, 0.0) + clipped_offset * (
                weight / (high - low)
            )
        return sum(effects.values(), F.lit(self.intercept))


def _fit_ridge_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_ITERATIONS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (probs - labels) + _L2_PENALTY * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights
