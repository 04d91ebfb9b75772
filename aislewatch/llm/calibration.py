"""Probability calibration and threshold selection from raw scores on held-out data."""

import math
from dataclasses import dataclass

import numpy as np

from aislewatch.llm.arrays import sigmoid


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing score-to-probability mapping, constant within pooled blocks and linear between them."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm (PAVA). Empty input maps every score to zero."""
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        blocks: list[tuple[float, float, float, float]] = []
        for high, positives, count in zip(
            unique_scores,
            np.bincount(inverse, labels),
            np.bincount(inverse),
            strict=True,
        ):
            low = high
            while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
                low, _, prev_positives, prev_count = blocks.pop()
                positives = positives + prev_positives
                count = count + prev_count
            blocks.append((low, high, positives, count))
        block_stats = np.array(blocks or [(0.0, 0.0, 0.0, 1.0)])
        return cls(
            block_stats[:, :2].ravel(),
            np.repeat(block_stats[:, 2] / block_stats[:, 3], 2),
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


@dataclass(frozen=True)
class Platt:
    """Platt scaling: a logistic mapping from scores to probabilities (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Platt":
        """Fit with damped Newton steps. Label smoothing keeps the slope finite on separable data."""
        positives = labels.sum()
        targets = np.where(
            labels == 1,
            (positives + 1) / (positives + 2),
            1 / (len(labels) - positives + 2),
        )
        design = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(100):
            probabilities = sigmoid(design @ weights)
            hessian = design.T @ (
                design * (probabilities * (1 - probabilities))[:, None]
            ) + 1e-6 * np.eye(2)
            weights += 0.5 * np.linalg.solve(
                hessian, design.T @ (targets - probabilities)
            )
        return cls(*weights.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(np.float64) + self.intercept)


def recall_threshold(positive_probabilities: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, that achieves ``min_recall`` on the given positives."""
    ranked = np.sort(positive_probabilities)[::-1]
    return float(ranked[: math.ceil(min_recall * len(ranked))].min(initial=0.5))
