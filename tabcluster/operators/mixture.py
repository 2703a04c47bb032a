"""Soft clustering with a Gaussian mixture model, to identify rows that lie between clusters.

MLlib's implementation initialises from random rows and does not regularise its covariances, so duplicate vectors
can collapse a component. This one initialises from k-means and adds a small ridge term to each covariance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabcluster.operators.kmeans import Setting, fit_settings
from tabcluster.operators.points import Points, with_computed_columns

# Covariance regularisation, as a fraction of the mean variance within the k-means clusters.
RIDGE = 1e-3
START_ITERATIONS = 3


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    """A Gaussian mixture model with a weight, a mean and a full covariance matrix per component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def fit(
        cls,
        points: Points,
        setting: Setting,
        max_iterations: int = 50,
        tolerance: float = 1e-3,
    ) -> "GaussianMixture":
        """Fit by expectation-maximisation, one pass per iteration, until the mean log-likelihood converges."""
        with points.cached() as cached:
            kmeans_result = fit_settings(cached, [setting], START_ITERATIONS)[setting]
            num_rows, (k, num_features) = (
                kmeans_result.sizes.sum(),
                kmeans_result.centres.shape,
            )
            spherical_cov = np.eye(num_features) * (
                kmeans_result.costs.sum() / (num_rows * num_features) or 1e-12
            )
            model = cls(
                kmeans_result.sizes / num_rows,
                kmeans_result.centres,
                np.tile(spherical_cov, (k, 1, 1)),
            )
            prev_log_likelihood = -np.inf
            for _ in range(max_iterations):
                stats = cached.fold(model._expectations)
                model = model._maximised(stats, RIDGE * spherical_cov)
                if stats["log_likelihood"] - prev_log_likelihood < tolerance * num_rows:
                    break
                prev_log_likelihood = stats["log_likelihood"]
        return model

    def _memberships(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's component responsibilities and its log density under the mixture."""
        log_probs = np.empty((len(self.weights), len(vectors)))
        for component, cholesky in enumerate(np.linalg.cholesky(self.covariances)):
            whitened = (vectors - self.means[component]) @ np.linalg.inv(cholesky).T
            log_scale = (
                np.log(self.weights[component])
                - np.log(cholesky.diagonal() * np.sqrt(2 * np.pi)).sum()
            )
            log_probs[component] = (
                log_scale - np.einsum("ij,ij->i", whitened, whitened) / 2
            )
        max_log_prob = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_prob)
        normaliser = scaled_probs.sum(axis=0)
        return scaled_probs / normaliser, max_log_prob + np.log(normaliser)

    def _expectations(self, vectors: np.ndarray, _group: None) -> dict[str, np.ndarray]:
        responsibilities, log_density = self._memberships(vectors)
        offsets = [vectors - mean for mean in self.means]
        return {
            "log_likelihood": log_density.sum(),
            "mass": responsibilities.sum(axis=1),
            "offset": np.array(
                [resp @ offset for resp, offset in zip(responsibilities, offsets)]
            ),
            "scatter": np.array(
                [
                    (resp * offset.T) @ offset
                    for resp, offset in zip(responsibilities, offsets)
                ]
            ),
        }

    def _maximised(
        self, stats: dict[str, np.ndarray], ridge: np.ndarray
    ) -> "GaussianMixture":
        soft_counts = np.maximum(stats["mass"], 1e-12)
        mean_shifts = stats["offset"] / soft_counts[:, None]
        covariances = (
            stats["scatter"] / soft_counts[:, None, None]
            - mean_shifts[:, :, None] * mean_shifts[:, None, :]
        )
        return GaussianMixture(
            soft_counts / soft_counts.sum(),
            self.means + mean_shifts,
            covariances + ridge,
        )

    def transform(self, frame: DataFrame, vector: str) -> DataFrame:
        """Append the most likely component as ``segment``, and probabilities ``membership_<i>`` that sum to 1.

        ``uncertainty`` is the total probability of the other components, and a low
        ``log_density`` indicates an outlier that fits no component well.
        """

        def predict_batch(vectors: np.ndarray) -> list[np.ndarray]:
            responsibilities, log_density = self._memberships(vectors)
            return [
                responsibilities.argmax(axis=0),
                *responsibilities,
                1 - responsibilities.max(axis=0),
                log_density,
            ]

        membership_fields = ", ".join(
            f"membership_{component} double" for component in range(len(self.weights))
        )
        schema = (
            f"segment int, {membership_fields}, uncertainty double, log_density double"
        )
        return with_computed_columns(frame, vector, predict_batch, schema)
