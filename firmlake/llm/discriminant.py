"""Two-class regularised quadratic discriminant analysis (Friedman, 1989), fitted from class moments alone."""

from dataclasses import dataclass

import numpy as np

# Added to every variance to keep the covariance invertible when a feature is constant in the training data.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Shrinkage:
    """Weights for shrinking each class covariance towards the ``pooled`` covariance, then its own ``diagonal``."""

    pooled: float
    diagonal: float


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and sums of products of ``vectors`` as one matrix, additive across disjoint sets."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return np.einsum("ni,nj->ij", augmented, augmented)


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal density. ``whitener`` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from a mean and a positive definite covariance matrix."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            2 * np.log(np.diag(cholesky_factor)).sum(),
        )

    def log_density(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's log density, omitting the constant term shared by all densities."""
        whitened = np.einsum("ij,nj->ni", self.whitener, vectors - self.mean)
        return -((whitened**2).sum(axis=1) + self.log_determinant) / 2

    def distance_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Decompose each vector's squared Mahalanobis distance into additive per-feature contributions."""
        centred = vectors - self.mean
        return centred * np.einsum(
            "ij,nj->ni", self.whitener.T @ self.whitener, centred
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary classifier defined by the densities of classes 0 and 1 and the prior log odds of class 1."""

    densities: tuple[Gaussian, Gaussian]
    prior_log_odds: float

    @classmethod
    def fit(cls, moments: np.ndarray, shrinkage: Shrinkage) -> "QuadraticDiscriminant":
        """Fit from each class's :func:`compute_moments` matrix. If either class is empty, the model predicts the prior.

        The prior uses add-one smoothing, so it is uniform when there are no examples.
        """
        counts = moments[:, 0, 0]
        identity = np.eye(moments.shape[1] - 1)
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(
                (Gaussian.of(np.zeros(len(identity)), identity),) * 2, prior_log_odds
            )
        means = moments[:, 0, 1:] / counts[:, None]
        class_covariances = [
            sums[1:, 1:] / count - np.outer(mean, mean)
            for sums, count, mean in zip(moments, counts, means)
        ]
        pooled_covariance = np.average(class_covariances, axis=0, weights=counts)

        def shrink_covariance(covariance: np.ndarray) -> np.ndarray:
            blended = (
                1 - shrinkage.pooled
            ) * covariance + shrinkage.pooled * pooled_covariance
            return (
                blended * (1 - shrinkage.diagonal * (1 - identity))
                + _MIN_VARIANCE * identity
            )

        return cls(
            tuple(map(Gaussian.of, means, map(shrink_covariance, class_covariances))),
            prior_log_odds,
        )

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vector."""
        negative, positive = (
            density.log_density(vectors) for density in self.densities
        )
        return np.exp(-np.logaddexp(0, negative - positive - self.prior_log_odds))

    def evidence(self, vectors: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to the log odds of class 1, excluding a constant shared by all vectors."""
        negative, positive = (
            density.distance_parts(vectors) for density in self.densities
        )
        return (negative - positive) / 2
