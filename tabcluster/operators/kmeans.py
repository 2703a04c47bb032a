"""K-means: fitting, prediction, saving and loading.

Centres are initialised with k-means|| over all rows. Each iteration is one pass in which tasks aggregate their
vectors locally; only centres are sent over the network. Unlike MLlib's estimator, this implementation trains any
number of models per pass, accepts initial centres, and gives results independent of row order and file layout.
Sparse vectors stay sparse. ``KMeans(method="mllib")`` uses MLlib's estimator instead.
"""

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from numbers import Integral
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import clustering
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from tabcluster.functions.columns import column
from tabcluster.functions.geometry import (
    distinct_sample,
    merge_samples,
    find_nearest_centres,
    squared_gaps,
)
from tabcluster.functions.lloyd import (
    MAX_ITERATIONS,
    TOLERANCE,
    CentreSets,
    KMeansResult,
    run_lloyd,
)
from tabcluster.functions.seeding import (
    MAX_CENTRES,
    InitLimits,
    fit_all,
    aggregate_cluster_stats,
)
from tabcluster.functions.sparse import Vectors
from tabcluster.functions.vectors import is_ml_vector
from tabcluster.operators.points import Points, with_computed_columns
from tabcluster.operators.scaling import SCALED_FEATURES
from tabcluster.sources.models import load_record, save_portable_kmeans, save_record
from tabcluster.sources.scratch import checkpoint

DEFAULT_K = 2
DEFAULT_SEED = 42


@dataclass(frozen=True, eq=False)
class Centres:
    """A clustering model: one row of ``coordinates`` per centre, in ascending order of ``ids``."""

    ids: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, coordinates: np.ndarray) -> "Centres":
        """Create centres with sequential ids starting at 0."""
        return cls(np.arange(len(coordinates)), np.asarray(coordinates, dtype=float))

    @classmethod
    def from_mllib(cls, model: clustering.KMeansModel) -> "Centres":
        """Extract the centres from a fitted or loaded MLlib model."""
        return cls.numbered(np.array(model.clusterCenters()))

    def assign(self, frame: DataFrame, vector: str) -> DataFrame:
        """Append the nearest ``centre_id`` and the ``sq_distance`` to it. Ties go to the lowest id."""
        ids, coordinates = self.ids, self.coordinates

        def assign_batch(vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
            labels = find_nearest_centres(vectors, coordinates)
            return ids[labels], squared_gaps(vectors, coordinates, labels)

        return with_computed_columns(
            frame,
            vector,
            assign_batch,
            "centre_id bigint, sq_distance double",
            sparse=True,
        )

    def predict(
        self, frame: DataFrame, vector: str, output: str = "prediction"
    ) -> DataFrame:
        """Append only the id of the nearest centre, as an integer column."""
        ids, coordinates = self.ids, self.coordinates

        def predict_batch(vectors: Vectors) -> list[np.ndarray]:
            return [ids[find_nearest_centres(vectors, coordinates)]]

        return with_computed_columns(
            frame, vector, predict_batch, f"{output} int", sparse=True
        )

    def totals(
        self, frame: DataFrame, vector: str, label: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count and sum of squared distances per centre, using the centre ids in ``label``."""
        centres = dict(zip(self.ids.tolist(), self.coordinates))

        def summarise_batch(vectors: Vectors, centre_id: int) -> dict[int, np.ndarray]:
            sq_distances = squared_gaps(
                vectors, centres[centre_id][None], np.zeros(len(vectors), np.int64)
            )
            return {centre_id: np.array([len(sq_distances), sq_distances.sum()])}

        cluster_stats = Points.of(frame, vector, label).sparse().fold(summarise_batch)
        sizes, costs = np.transpose(
            [cluster_stats.get(centre_id, np.zeros(2)) for centre_id in centres]
        )
        return sizes.astype(np.int64), costs

    def to_record(self) -> dict[str, Any]:
        """Convert the model to a JSON-serialisable dict."""
        return {"ids": self.ids.tolist(), "coordinates": self.coordinates.tolist()}

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "Centres":
        """Restore a model from the output of ``to_record``."""
        return cls(np.array(record["ids"]), np.array(record["coordinates"]))


def iter_centre_coordinates(centres: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Yield (0-based centre index, 1-based position, value) for every coordinate of every centre."""
    return (
        (centre, position + 1, value)
        for (centre, position), value in np.ndenumerate(centres)
    )


def collect_centre_sets(table: DataFrame) -> dict[str, Centres]:
    """Collect rows of ``set_name``, ``centre_id`` and ``centre`` into one model per set, sorted by name."""
    rows = table.select("set_name", "centre_id", "centre").take(MAX_CENTRES + 1)
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"over {MAX_CENTRES} centres, too many to send to every task")
    centres_by_set: dict[str, list] = {}
    for set_name, *centre in sorted(rows):
        centres_by_set.setdefault(set_name, []).append(centre)
    return {
        name: Centres(*map(np.array, zip(*centres)))
        for name, centres in centres_by_set.items()
    }


class Setting(NamedTuple):
    """The number of clusters and the random seed for one k-means run."""

    k: int = DEFAULT_K
    seed: int = DEFAULT_SEED

    def validated(self) -> "Setting":
        """Return this setting if both fields are integers and ``k`` is at least 2; otherwise raise ``ValueError``."""
        if not isinstance(self.k, Integral) or self.k < 2:
            raise ValueError(f"k must be an integer of at least 2, not {self.k!r}")
        if not isinstance(self.seed, Integral):
            raise ValueError(f"the seed must be an integer, not {self.seed!r}")
        return self


def refine_centres(
    points: Points,
    initial_centres: CentreSets,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> dict[Hashable, KMeansResult]:
    """Run Lloyd's algorithm on named sets of centres in shared passes. Centres of empty clusters are unchanged."""
    centre_sets = {(None, name): centres for name, centres in initial_centres.items()}
    with points.sparse().cached() as cached:
        results = run_lloyd(
            partial(aggregate_cluster_stats, cached.fold),
            centre_sets,
            max_iterations,
            tolerance,
        )
    return {name: results[None, name] for name in initial_centres}


def sample_distinct(points: Points, size: int) -> dict[Hashable, np.ndarray]:
    """Sample up to ``size`` distinct vectors per group. The result is independent of row order."""
    samples = points.sparse().fold(
        lambda vectors, group: {group: distinct_sample(vectors, size)},
        partial(merge_samples, size=size),
    )
    return {group: vectors for group, (_, vectors) in samples.items()}


def fit_groups(
    points: Points,
    settings: Iterable[Setting],
    max_iterations: int = MAX_ITERATIONS,
    warm_start: np.ndarray | None = None,
    init_limits: InitLimits = InitLimits(),
) -> dict[tuple[Hashable, Setting], KMeansResult]:
    """Fit one model per group and setting, in shared passes over the points.

    Results have no empty clusters; a group with fewer than ``k`` distinct vectors gets fewer centres.
    ``warm_start`` centres are tried as a second initialisation for each model, and used if the final cost is lower.
    Pass ``NO_INIT_LIMITS`` as ``init_limits`` to initialise as thoroughly for a large ``k`` as for a small one.
    """
    settings = [setting.validated() for setting in settings]
    with points.sparse().cached() as cached:
        return fit_all(cached.fold, settings, max_iterations, warm_start, init_limits)


def fit_settings(
    points: Points,
    settings: Iterable[Setting],
    max_iterations: int = MAX_ITERATIONS,
    warm_start: np.ndarray | None = None,
    init_limits: InitLimits = InitLimits(),
) -> dict[Setting, KMeansResult]:
    """Fit one model per setting to all of the points. All settings share the same passes over the data."""
    settings = list(settings)
    results = fit_groups(points, settings, max_iterations, warm_start, init_limits)
    if settings and not results:
        raise ValueError("there are no usable rows to fit")
    return {setting: results[None, setting] for setting in settings}


class KMeans:
    """A k-means model that supports fitting, prediction, saving and loading."""

    def __init__(
        self,
        k: int = DEFAULT_K,
        seed: int = DEFAULT_SEED,
        vector: str = SCALED_FEATURES,
        max_iterations: int = MAX_ITERATIONS,
        method: str = "lloyd",
    ):
        if method not in ("lloyd", "mllib"):
            raise ValueError(f"method must be 'lloyd' or 'mllib', not {method!r}")
        self.setting = Setting(k, seed).validated()
        self.vector = vector
        self.max_iterations = max_iterations
        self.method = method
        self._fit: KMeansResult | None = None

    @property
    def parameters(self) -> dict[str, Any]:
        """The model's constructor arguments."""
        options = {
            "vector": self.vector,
            "max_iterations": self.max_iterations,
            "method": self.method,
        }
        return self.setting._asdict() | options

    @property
    def summary(self) -> KMeansResult:
        """The fitted centres with their cluster sizes and costs."""
        if self._fit is None:
            raise RuntimeError("the model is not fitted yet")
        return self._fit

    @property
    def centres(self) -> Centres:
        """The fitted centres, numbered from 0."""
        return Centres.numbered(self.summary.centres)

    def fit(self, frame: DataFrame, force: bool = False) -> "KMeans":
        """Fit the model to the vector column. Refitting requires ``force=True``."""
        if self._fit is not None and not force:
            raise RuntimeError(
                "the model is already fitted; pass force=True to fit it again"
            )
        if self.method == "mllib":
            self._fit = self._fit_with_mllib(frame)
        else:
            self._fit = fit_settings(
                Points.of(frame, self.vector), [self.setting], self.max_iterations
            )[self.setting]
        return self

    def _fit_with_mllib(self, frame: DataFrame) -> KMeansResult:
        vector = (
            column(self.vector)
            if is_ml_vector(frame, self.vector)
            else array_to_vector(column(self.vector))
        )
        features = checkpoint(frame.select(vector.alias("features")))
        points = Points.of(features, "features")
        if len(sample_distinct(points, 2).get(None, [])) < 2:
            # MLlib fails with fewer than two distinct vectors, where the clustering is trivial anyway.
            return fit_settings(points, [self.setting])[self.setting]
        estimator = clustering.KMeans(
            k=self.setting.k, seed=self.setting.seed, maxIter=self.max_iterations
        )
        centres = Centres.from_mllib(estimator.fit(features))
        return refine_centres(
            points, {"fitted": centres.coordinates}, max_iterations=0
        )["fitted"]

    def transform(self, frame: DataFrame, output: str = "prediction") -> DataFrame:
        """Append the index of each row's nearest centre."""
        return self.centres.predict(frame, self.vector, output)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False) -> None:
        """Save the model to a directory, which must not exist unless ``overwrite`` is set.

        The directory can also be read by Spark ML's ``KMeansModel.load``.
        """
        fit_record = {
            name: np.asarray(value).tolist()
            for name, value in self.summary._asdict().items()
        }
        save_record(
            spark,
            path,
            "kmeans",
            {"parameters": self.parameters, "fit": fit_record},
            overwrite,
        )
        save_portable_kmeans(
            spark, path, self.summary.centres, self.vector, overwrite=True
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeans":
        """Load the model most recently saved to the directory."""
        record = load_record(spark, path, "kmeans")
        *arrays, iterations = (record["fit"][name] for name in KMeansResult._fields)
        return cls.from_fit(
            KMeansResult(*map(np.array, arrays), iterations), **record["parameters"]
        )

    @classmethod
    def from_fit(cls, fit: KMeansResult, **parameters: Any) -> "KMeans":
        """Create a fitted model from an existing result, such as one returned by ``fit_settings``."""
        model = cls(**parameters)
        model._fit = fit
        return model


def fit_restarts(
    frame: DataFrame, vector: str, k: int, seeds: Iterable[int]
) -> list[KMeans]:
    """Fit one model per seed, sorted by ascending cost, since a single run can converge to a poor local optimum."""
    results = fit_settings(
        Points.of(frame, vector), [Setting(k, seed) for seed in seeds]
    )
    ranked = sorted(results.items(), key=lambda item: item[1].costs.sum())
    return [
        KMeans.from_fit(result, vector=vector, **setting._asdict())
        for setting, result in ranked
    ]
