"""K-means on standardized features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.linear import to_feature_vector


@dataclass(frozen=True)
class ClusterModel:
    """Per-feature mean and standard deviation, and the centroids in standardized feature space."""

    scaling: Mapping[str, Sequence[float]]
    centres: Sequence[Sequence[float]]

    def standardized(self) -> list[Column]:
        """Return the feature columns scaled to zero mean and unit variance."""
        return [
            (F.col(name) - mean) / stddev
            for name, (mean, stddev) in self.scaling.items()
        ]

    def nearest(self) -> Column:
        """Return the 0-based index of each row's nearest centroid."""
        point = self.standardized()

        def squared_distance(centroid: Sequence[float]) -> Column:
            return sum(
                (value - coord) ** 2
                for value, coord in zip(point, centroid, strict=True)
            )

        distances = F.array(*map(squared_distance, self.centres))
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_clusters(
    df: DataFrame, features: Sequence[str], k: int, num_runs: int = 2
) -> ClusterModel:
    """Fit k-means `num_runs` times and return the lowest-cost model, with at most `k` centroids.

    `df` should already be materialized.
    """
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    scaling = {
        name: (mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    }
    base_model = ClusterModel(scaling, [[0.0] * len(features)])
    if not any(stddev for _, stddev in stats):
        return base_model
    points = df.select(to_feature_vector(*base_model.standardized()))
    models = (KMeans(k=k, seed=seed, tol=0.01).fit(points) for seed in range(num_runs))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return replace(
        base_model,
        centres=sorted(centroid.tolist() for centroid in best.clusterCenters()),
    )
