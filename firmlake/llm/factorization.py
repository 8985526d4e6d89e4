"""A second-order factorization machine for binary classification (Rendle, 2010)."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from firmlake.llm.arrays import lengths_to_offsets, row_sums, spread


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Each row holds distinct ``features`` and their ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = spread(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, linear weights, and latent factors whose inner products weight pairwise interactions.

    ``parameters`` has one row per feature: its linear weight followed by its factors.
    """

    bias: np.ndarray
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        load_shard: Callable[[int], tuple[SparseRows, np.ndarray]],
        n_shards: int,
        n_features: int,
        rank: int = 8,
        steps: int = 800,
        epochs: int = 4,
        batch_size: int = 256,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.3,
        seed: int = 1,
    ) -> "FactorizationMachine":
        """Minimize the logistic loss with AdaGrad on random mini-batches. With ``rank`` 0, the model is linear.

        Training data comes in random shards of rows and labels. Each epoch loads them in order, one at a time.
        ``l2_penalty`` scales the squared weights relative to the summed loss. Factors use stronger regularization
        and a lower learning rate, so they capture only what the linear weights cannot explain.
        """
        rng = np.random.default_rng(seed)
        is_factor = np.arange(1 + rank) > 0
        model = cls(np.zeros(1), np.zeros((n_features, 1 + rank)))
        initial_params = rng.normal(0, 0.02, model.parameters.shape) * is_factor
        is_unseen = np.ones(n_features, bool)
        learning_rates = np.where(is_factor, 0.3, 1) * learning_rate
        penalties = np.where(is_factor, 10, 1) * l2_penalty
        grad_sq_sums = np.full_like(model.parameters, 1e-6)
        bias_grad_sq_sum = 1e-6
        n_loads = epochs * n_shards if n_shards > 1 else 1
        for load_index in range(n_loads):
            rows, labels = load_shard(load_index % n_shards)
            if not load_index:
                model.bias[:] = np.log(
                    (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
                )
            # Initialize features on first occurrence, so those absent from the training data never affect a score.
            is_new = is_unseen & (np.bincount(rows.features, minlength=n_features) > 0)
            model.parameters[is_new], is_unseen[is_new] = initial_params[is_new], False
            for _ in range(math.ceil(steps / n_loads) if len(labels) else 0):
                batch_indices = rng.integers(len(labels), size=batch_size)
                bias_grad, grads = model.slopes(
                    rows.take(batch_indices), labels[batch_indices]
                )
                grads += penalties / (n_shards * len(labels)) * model.parameters
                grad_sq_sums = grad_sq_sums + grads**2
                bias_grad_sq_sum = bias_grad_sq_sum + bias_grad**2
                model.parameters[:] -= learning_rates * grads / np.sqrt(grad_sq_sums)
                model.bias[:] -= learning_rate * bias_grad / np.sqrt(bias_grad_sq_sum)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return self._evaluate(rows)[0]

    def _evaluate(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the class 1 probabilities and the per-factor sums of each row.

        Pairwise interactions take linear time: the square of a sum minus the sum of squares is twice the cross terms.
        """
        features = rows.features.astype(np.intp)
        values = rows.values.astype(float)
        factors = self.parameters[:, 1:]
        sums = np.stack(
            [
                row_sums(column.take(features) * values, rows.offsets)
                for column in self.parameters.T
            ]
        )
        sum_of_squares = row_sums(
            np.einsum("ij,ij->i", factors, factors).take(features) * values**2,
            rows.offsets,
        )
        interactions = (sums[1:] ** 2).sum(axis=0) - sum_of_squares
        return (
            np.exp(-np.logaddexp(0, -(self.bias + sums[0] + interactions / 2))),
            sums[1:],
        )

    def slopes(self, rows: SparseRows, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias and the parameters."""
        probabilities, factor_sums = self._evaluate(rows)
        errors = (probabilities - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        features = rows.features.astype(np.intp)
        entry_grads = np.repeat(errors, lengths) * rows.values

        def sum_by_feature(weights: np.ndarray) -> np.ndarray:
            return np.bincount(features, weights, len(self.parameters))

        columns = [
            sum_by_feature(entry_grads),
            *(
                sum_by_feature(entry_grads * np.repeat(total, lengths))
                for total in factor_sums
            ),
        ]
        grads = np.stack(columns, axis=1, dtype=np.float64)
        grads[:, 1:] -= (
            self.parameters[:, 1:] * sum_by_feature(entry_grads * rows.values)[:, None]
        )
        return errors.sum(), grads
