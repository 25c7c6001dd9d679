"""A second-order factorisation machine for sparse rows (Rendle, 2010).

Each feature has a weight and a latent vector, and the interaction of two features is the inner product of their
vectors. The sum over all pairs is half of ``|sum(x v)|^2 - sum(|x v|^2)``, which takes linear time.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 64
_WEIGHT_RATE, _FACTOR_RATE = 2.0, 0.05
_L2_PENALTY = 1e-4

# Initial AdaGrad accumulator value. It damps early updates so that a single row cannot dominate a rare feature.
_INITIAL_SQUARED_GRADIENTS = 1.0

# Pseudo-counts of positive and negative labels, used to smooth the bias.
_PRIOR_ONES, _PRIOR_ZEROS = 3, 1


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in a CSR-like layout: concatenated ``features`` and ``values``, and positive row ``lengths``."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return np.cumsum(self.lengths) - self.lengths

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.lengths[indices]
        positions = np.arange(lengths.sum()) + np.repeat(
            self.starts[indices] - (np.cumsum(lengths) - lengths), lengths
        )
        return SparseRows(self.features[positions], self.values[positions], lengths)


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a global ``bias``, plus linear ``weights`` and latent ``factors`` indexed by feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row, independently of the other rows in the batch."""
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sparse entry's contribution to the log-loss gradients of its feature's weight and factors."""
        probabilities, scaled, sums = self._forward(rows)
        weight_grads = (
            np.repeat(probabilities - labels, rows.lengths).astype(np.float32)
            * rows.values
        )
        return weight_grads, weight_grads[:, None] * (
            np.repeat(sums, rows.lengths, axis=0) - scaled
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = np.add.reduceat(scaled, rows.starts)
        pairwise = (sums**2 - np.add.reduceat(scaled**2, rows.starts)).sum(
            axis=1, dtype=np.float64
        ) / 2
        linear = np.add.reduceat(
            self.weights[rows.features] * rows.values, rows.starts, dtype=np.float64
        )
        return (1 + np.tanh((self.bias + linear + pairwise) / 2)) / 2, scaled, sums


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int,
    seed: int,
) -> FactorisationMachine:
    """Minimise the log loss with ``steps`` of AdaGrad on random mini-batches. With no rows, all scores are 0.75."""
    rng = np.random.default_rng(seed)
    odds = (labels.sum() + _PRIOR_ONES) / ((1 - labels).sum() + _PRIOR_ZEROS)
    # Features absent from the training data keep zero parameters, so they do not affect predictions.
    parameters = np.zeros((n_features, 1 + rank), np.float32)
    seen_features = np.flatnonzero(np.bincount(rows.features))
    parameters[seen_features, 1:] = (
        rng.standard_normal((len(seen_features), rank)) / 100
    )
    model = FactorisationMachine(
        float(np.log(odds)), parameters[:, 0].copy(), parameters[:, 1:].copy()
    )
    accumulators = np.full_like(parameters, _INITIAL_SQUARED_GRADIENTS)
    learning_rates = np.array([_WEIGHT_RATE, *[_FACTOR_RATE] * rank], np.float32)
    for _ in range(steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        weight_grads, factor_grads = model.gradients(batch, labels[batch_indices])
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        summed_grads = np.column_stack(
            [np.bincount(inverse, column) for column in (weight_grads, *factor_grads.T)]
        )
        batch_params = parameters[feature_ids]
        gradient = summed_grads.astype(np.float32) + _L2_PENALTY * batch_params
        accumulators[feature_ids] = batch_accumulators = (
            accumulators[feature_ids] + gradient**2
        )
        parameters[feature_ids] = batch_params = (
            batch_params - learning_rates * gradient / np.sqrt(batch_accumulators)
        )
        model.weights[feature_ids], model.factors[feature_ids] = (
            batch_params[:, 0],
            batch_params[:, 1:],
        )
    return model
