"""Logistic regression on binary features, with sparse, non-negative feature weights.

Weights are non-negative so that no feature can lower a toxicity score: padding an insult with
harmless prose can't hide it. An L1 penalty leaves most weights at zero. Fitting uses coordinate
descent on a working set that grows by the features with the highest estimated gain. See Friedman,
Hastie and Tibshirani, "Regularization paths for generalized linear models via coordinate descent",
2010.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PENALTY = 0.25

# Number of working set expansions and features added by each, which together bound model size.
GROWTH_STEPS = 24
FEATURES_PER_STEP = 64

# A candidate feature must occur in this many positive rows, at twice the positive base rate.
MIN_SUPPORT = 2

_SWEEPS = 12
_RIDGE = 0.01


@dataclass(frozen=True)
class Presence:
    """Binary row-by-feature matrix in zero-based compressed sparse column (CSC) format."""

    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> "Presence":
        """Build the matrix from distinct (row, feature) pairs. Every feature index must occur."""
        # Pack each pair into one integer, feature in the high bits, to allow an in-place sort.
        packed = bytearray()
        for rows, features in chunks:
            packed += (features.astype(np.int64) << 32 | rows).tobytes()
        pairs = np.frombuffer(packed, np.int64)
        pairs.sort()
        features = np.arange((pairs.max(initial=-1) >> 32) + 2)
        return cls(pairs.astype(np.int32), np.searchsorted(pairs, features << 32))

    def rows_with(self, feature: int) -> np.ndarray:
        """Return the indices of the rows that contain ``feature``."""
        return self.rows[self.starts[feature] : self.starts[feature + 1]]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the rows of each feature."""
        return np.add.reduceat(values.astype(np.float32)[self.rows], self.starts[:-1])

    def only(self, mask: np.ndarray) -> "Presence":
        """Select the features where ``mask`` is true and reindex them."""
        sizes = np.diff(self.starts)
        starts = np.concatenate([[0], np.cumsum(sizes[mask])])
        return Presence(self.rows[np.repeat(mask, sizes)], starts)


@dataclass(frozen=True)
class LinearModel:
    """Log-odds model with a ``bias``, binary feature ``weights`` and dense input ``slopes``."""

    bias: float
    weights: dict[int, float]
    slopes: list[float]

    def probabilities(self, presence: Presence, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row."""
        logits = self.bias + inputs @ np.array(self.slopes)
        for feature, weight in self.weights.items():
            logits[presence.rows_with(feature)] += weight
        return _sigmoid(logits)


def fit(presence: Presence, inputs: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit 0/1 ``labels`` from the binary features and dense ``inputs``, ignoring NaN labels.

    If there are no positive rows, every predicted probability is below 0.5.
    """
    is_labelled = ~np.isnan(labels)
    is_positive = labels == 1
    support = presence.sums(is_positive)
    base_rate = (is_positive.sum() + 0.01) / (is_labelled.sum() + 1)
    is_enriched = support >= min(2 * base_rate, (1 + base_rate) / 2) * presence.sums(
        is_labelled
    )
    is_candidate = (support >= MIN_SUPPORT) & is_enriched
    candidates = presence.only(is_candidate)

    dense = np.column_stack([np.ones(len(labels)), inputs])
    prior = float(np.log(base_rate / (1 - base_rate)))
    slopes = np.zeros(dense.shape[1])
    weights = np.zeros(is_candidate.sum())
    logits = np.full(len(labels), prior)

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(logits[rows])
        return is_labelled[rows] * (probs - is_positive[rows]), is_labelled[
            rows
        ] * probs * (1 - probs)

    def update_slope(column: int) -> None:
        values, (gradient, hessian) = dense[:, column], compute_derivatives(slice(None))
        step = _newton_step(
            gradient @ values + _RIDGE * slopes[column], hessian @ values**2
        )
        slopes[column] += step
        logits[:] += step * values

    def update_weight(feature: int) -> None:
        rows = candidates.rows_with(feature)
        gradient, hessian = compute_derivatives(rows)
        step = max(
            _newton_step(gradient.sum() + PENALTY, hessian.sum()), -weights[feature]
        )
        weights[feature] += step
        logits[rows] += step

    for _ in range(GROWTH_STEPS):
        gradient, hessian = map(candidates.sums, compute_derivatives(slice(None)))
        gain = np.where(weights == 0, -(gradient + PENALTY) / np.sqrt(hessian + 1), 0)
        added = np.argsort(-gain, kind="stable")[:FEATURES_PER_STEP]
        working_set, prev_probs = [
            *np.flatnonzero(weights),
            *added[gain[added] > 0],
        ], _sigmoid(logits)
        for _ in range(_SWEEPS):
            for column in range(len(slopes)):
                update_slope(column)
            for feature in working_set:
                update_weight(feature)
            working_set = [feature for feature in working_set if weights[feature]]
        if np.allclose(prev_probs, _sigmoid(logits), atol=0.005):
            break

    candidate_weights = zip(
        np.flatnonzero(is_candidate).tolist(), weights.tolist(), strict=True
    )
    nonzero_weights = {
        feature: weight for feature, weight in candidate_weights if weight
    }
    return LinearModel(prior + float(slopes[0]), nonzero_weights, slopes[1:].tolist())


def _newton_step(gradient: float, hessian: float) -> float:
    # Clip the step: far from the optimum the Hessian is nearly zero and a full step overshoots.
    return min(max(-gradient / (hessian + _RIDGE), -1.5), 1.5)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
