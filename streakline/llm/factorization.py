"""Factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a weight and a low-dimensional latent factor vector, and each pairwise interaction
is weighted by the dot product of the two vectors. The sum over all pairs equals half of (square of
the sum - sum of the squares), so scoring a row is linear in its number of active features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from streakline.llm.arrays import SparseRows, sigmoid


@dataclass
class FactorizationMachine:
    """A model with a ``bias`` and one ``parameters`` row per feature: weight, then latent factors."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        prior: float,
        n_steps: int = 400,
        batch_size: int = 32,
        learning_rate: float = 0.1,
        weight_decay: float = 1e-3,
    ) -> Self:
        """Minimize log loss with mini-batch AdaGrad, using a fixed random seed.

        ``prior`` is the positive class rate to assume when there are no labels.
        """
        rng = np.random.default_rng(0)
        positive_rate = (labels.sum() + prior) / (len(labels) + 1)
        initial_params = rng.normal(0, 0.01, (n_features, 1 + rank)).astype(np.float32)
        model = cls(float(np.log(positive_rate / (1 - positive_rate))), initial_params)
        grad_sq_sum = np.full_like(initial_params, 0.1)
        for _ in range(n_steps if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=batch_size)
            active_features, gradient = model._gradient(
                rows.take(batch_indices), labels[batch_indices]
            )
            gradient += weight_decay * model.parameters[active_features]
            grad_sq_sum[active_features] += gradient**2
            model.parameters[active_features] -= (
                learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive class probability for each row."""
        return sigmoid(self._margins(rows)[0])

    def _margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log odds along with the intermediate per-entry terms and per-row sums."""
        terms = self.parameters[rows.features.values] * rows.values[:, None].astype(
            float
        )
        sums = rows.features.reduce(terms)
        sum_of_squares = rows.features.reduce(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        )
        interactions = 0.5 * (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares)
        return self.bias + sums[:, 0] + interactions, terms, sums

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the loss gradient for their parameters."""
        margins, terms, sums = self._margins(rows)
        row_indices = rows.features.rows
        entry_gradients = sums[row_indices] - terms
        entry_gradients[:, 0] = 1
        entry_gradients *= ((sigmoid(margins) - labels)[row_indices] * rows.values)[
            :, None
        ]
        active_features, inverse = np.unique(rows.features.values, return_inverse=True)
        return active_features, np.column_stack(
            [np.bincount(inverse, column) for column in entry_gradients.T]
        )
