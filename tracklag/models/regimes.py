"""Cluster the archive's daily observations into weather regimes with k-means."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tracklag.functions.measures import varies
from tracklag.session import materialize, create_small_dataframe
from tracklag.workspace import Workspace

VARIABLES = (
    "temperature_2m_mean",
    "precipitation_sum",
    "wind_speed_10m_max",
    "relative_humidity_2m_mean",
)
_MODEL_TABLE = "models/weather_regimes"
_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)


@dataclass(frozen=True)
class Regimes:
    """Standardization parameters for `VARIABLES` and standardized cluster `centres`, driest first.

    Values are standardized as `(value - mean) * scale`.
    """

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def scaled(self) -> list[Column]:
        scaling = zip(VARIABLES, self.means, self.scales, strict=True)
        return [(col(name) - mean) * scale for name, mean, scale in scaling]

    def nearest(self) -> Column:
        """Return a struct of the squared `distance` to the nearest centre and its `regime` index."""
        values = self.scaled()

        def squared_distance(centre: list[float]) -> Column:
            return sum(
                (value - coord) ** 2
                for value, coord in zip(values, centre, strict=True)
            )

        candidates = [
            struct(squared_distance(centre), lit(i))
            for i, centre in enumerate(self.centres)
        ]
        return array_min(
            array(*candidates).cast("array<struct<distance: double, regime: int>>")
        )

    def label(self, archive: DataFrame) -> DataFrame:
        """Assign a `regime` to each archive day with no missing `VARIABLES`."""
        regime = self.nearest()["regime"].alias("regime")
        return archive.dropna(subset=VARIABLES).select("lat", "lon", "obs_date", regime)

    def save(self, workspace: Workspace) -> None:
        row = (self.means, self.scales, self.centres)
        workspace.store(
            _MODEL_TABLE, create_small_dataframe(workspace.spark, [row], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, workspace: Workspace) -> "Regimes":
        return cls(*workspace.table(_MODEL_TABLE).read().first())


def fit_regimes(archive: DataFrame, n_clusters: int = 5, seed: int = 0) -> Regimes:
    """Fit `n_clusters` regimes, capped at the number of distinct daily observations."""
    days = materialize(archive.dropna(subset=VARIABLES).select(*VARIABLES))
    scales = (when(varies(v), try_divide(lit(1), stddev_pop(v))) for v in VARIABLES)
    n_days, means, scales = days.agg(
        count("*"), array(*map(avg, VARIABLES)), array(*map(zeroifnull, scales))
    ).first()
    model = Regimes(means, scales, centres=[])
    if n_days == 0:
        return model

    vectors = days.select(array_to_vector(array(*model.scaled())).alias("features"))
    kmeans_model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.01).fit(vectors)
    centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
    return _fill_and_sort_clusters(days, replace(model, centres=centres), n_clusters)


def _fill_and_sort_clusters(
    days: DataFrame, model: Regimes, n_clusters: int
) -> Regimes:
    """Sort clusters by precipitation, seeding missing ones with the point farthest from its centre.

    k-means can return fewer clusters than requested when most observations are similar.
    """
    while True:
        nearest = model.nearest()
        point = struct(
            nearest["distance"].alias("distance"), array(*model.scaled()).alias("at")
        )
        cluster_stats = (
            days.groupBy(nearest["regime"].alias("regime"))
            .agg(avg("precipitation_sum").alias("rain"), F.max(point).alias("worst"))
            .collect()
        )
        cluster_stats.sort(key=lambda row: (row.rain, row.regime))
        centres = [model.centres[row.regime] for row in cluster_stats]
        farthest = max(row.worst for row in cluster_stats)
        if len(centres) == n_clusters or farthest.distance == 0:
            return replace(model, centres=centres)
        model = replace(model, centres=[*centres, farthest.at])
