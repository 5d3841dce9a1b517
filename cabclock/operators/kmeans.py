"""k-means with convergence verified on the full dataset.

MLlib's k-means|| finds initial centres from all points, deduplicated and weighted by count. Lloyd
iterations then run until each centre is at its cluster's mean and no cluster is empty. An iteration
is one scan that shuffles ``k`` rows per task; one or two are enough after a good initialization.
"""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.errors import NotConvergedError
from cabclock.sources.scratch import materialize_with_metrics

Point = tuple[float, ...]

_MAX_ITERATIONS = 200


def fit_centres(
    points: DataFrame, k: int, tolerance: float, starts: int = 1, seed: int = 0
) -> list[Point]:
    """Return sorted cluster centres for rows of finite doubles, one column per dimension.

    Returns ``k`` centres, or one per distinct point if there are fewer than ``k``. Each is within
    ``tolerance`` of the mean of the points assigned to it.
    """
    if points.isEmpty():
        return []
    centres = _init_centres(points, k, tolerance, range(seed, seed + starts))
    for _ in range(_MAX_ITERATIONS):
        centres = sorted(centres)
        means = _compute_cluster_means(points, centres)
        if len(means) < k and (outlier := _find_farthest_point(points, means)):
            means.append(outlier)
        elif (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= tolerance
        ):
            return centres
        centres = means
    raise NotConvergedError("The cluster centres did not settle")


def nearest_centre(feature_columns: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return the 1-based index of each row's nearest centre; ties go to the lowest index."""
    distances = _squared_distances(feature_columns, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _squared_distances(
    feature_columns: Sequence[str], centres: Sequence[Point]
) -> Column:
    """Return an array of squared distances to the centres.

    Uses SQL because building ``k * dimensions`` Column terms takes longer than an iteration.
    """

    def build_distance_sql(centre: Point) -> str:
        deltas = [
            f"(`{name}` - {value!r}D)" for name, value in zip(feature_columns, centre)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
        "array<double>"
    )


def _init_centres(
    points: DataFrame, k: int, tolerance: float, seeds: range
) -> list[Point]:
    distinct_points, (distinct_count,) = materialize_with_metrics(
        points.groupBy(points.columns).agg(F.count("*").alias("_copies")), F.count("*")
    )
    if k == 1 or distinct_count <= k:
        return [tuple(point) for point in distinct_points.drop("_copies").take(k)]
    features = distinct_points.withColumn(
        "features", array_to_vector(F.array(*points.columns))
    )
    estimator = KMeans(k=k, tol=tolerance / 2, maxIter=50, weightCol="_copies")
    models = [estimator.setSeed(seed).fit(features) for seed in seeds]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]


def _compute_cluster_means(points: DataFrame, centres: Sequence[Point]) -> list[Point]:
    """Return the mean of each non-empty cluster, in the order of ``centres``."""
    feature_columns = points.columns
    assigned = points.select(
        nearest_centre(feature_columns, centres).alias("_centre"), *feature_columns
    )
    means = assigned.groupBy("_centre").avg(*feature_columns)
    return [tuple(mean) for _, *mean in sorted(means.collect())]


def _find_farthest_point(points: DataFrame, centres: Sequence[Point]) -> Point | None:
    """Return the point farthest from its centre, among clusters with multiple distinct points."""
    feature_columns = points.columns
    point = F.struct(*feature_columns)
    distance = F.array_min(_squared_distances(feature_columns, centres))
    clusters = points.groupBy(
        nearest_centre(feature_columns, centres).alias("centre")
    ).agg(
        (F.min(point) != F.max(point)).alias("divisible"),
        F.max(F.struct(distance.alias("distance"), point.alias("point"))).alias(
            "farthest"
        ),
    )
    farthest = clusters.where("divisible").agg(F.max("farthest")).first()[0]
    return tuple(farthest.point) if farthest else None
