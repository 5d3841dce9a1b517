from collections import Counter

import numpy as np
import pytest

from cabclock.operators import kmeans
from cabclock.places import queries
from tests.support import (
    build_cell_sql,
    has_position,
    parametrize_data_dirs,
    fetch_sql_rows,
)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_each_distinct_point_is_a_centroid_when_there_are_at_most_k(spark, distinct):
    rare_points = [(0.1 * i, 0.3) for i in range(1, distinct)]
    points_df = spark.createDataFrame(
        [(-41.3047, 33.7153)] * 3000 + rare_points, "x double, y double"
    )

    centroids = kmeans.fit_centres(points_df, k=4, tolerance=1e-6)

    cluster_sizes = sorted(
        points_df.groupBy(kmeans.nearest_centre("xy", centroids)).count().collect()
    )
    assert [size for _, size in cluster_sizes] == [3000] + [1] * len(rare_points)
    assert np.allclose(centroids, [(-41.3047, 33.7153), *rare_points])


def test_single_cluster_centroid_is_the_mean(spark):
    points_df = spark.createDataFrame([(1.0,), (2.0,), (6.0,)], "x double")

    assert kmeans.fit_centres(points_df, k=1, tolerance=1e-6) == [(3.0,)]


@parametrize_data_dirs("sf0.1", "awkward")
def test_pickup_centroids_are_means_of_assigned_pickups(spark, data_dir):
    in_area = "pickup_longitude BETWEEN -41.8 AND -40.8 AND pickup_latitude BETWEEN 33.2 AND 34.2"
    pickups = np.array(
        fetch_sql_rows(
            data_dir,
            f"SELECT pickup_longitude, pickup_latitude FROM trips WHERE {in_area}",
        )
    )

    actual = sorted(
        queries.pickup_centres(spark, data_dir).collect(), key=lambda row: row[1:3]
    )

    assert [row.centre_no for row in actual] == list(range(1, 13))
    centroids = np.array([row[1:3] for row in actual])
    distances = squared_distances(pickups, centroids)
    for cluster, row in enumerate(actual):
        cluster_points = pickups[distances.argmin(axis=1) == cluster]
        assert row.trip_count == len(cluster_points) > 0
        assert np.linalg.norm(cluster_points.mean(axis=0) - centroids[cluster]) <= 0.001

    top_cells = Counter(map(tuple, np.floor(pickups * 100))).most_common(12)
    midpoints = (np.array([cell for cell, _ in top_cells]) + 0.5) / 100
    baseline_inertia = squared_distances(pickups, midpoints).min(axis=1).sum()
    assert distances.min(axis=1).sum() <= baseline_inertia / 2


@parametrize_data_dirs("sf0.001", "sf0.01", "sf0.1", "awkward")
def test_cell_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    cells = fetch_sql_rows(
        data_dir,
        f"""SELECT {build_cell_sql("pickup")}, list(hour(tpep_pickup_datetime)) FROM trips
        WHERE tpep_pickup_datetime IS NOT NULL AND {has_position("pickup")}
        GROUP BY 1, 2 HAVING count(*) >= 50 ORDER BY 1, 2""",
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, _, hours in cells]
    )

    actual = sorted(queries.cluster_cell_profiles(spark, data_dir).collect())

    assert [row[:3] for row in actual] == [(x, y, len(hours)) for x, y, hours in cells]
    labels = np.array([row.cluster_no - 1 for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = squared_distances(profiles, centroids)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (np.sqrt(assigned_distances) - np.sqrt(distances.min(axis=1))).max() <= 0.01
    assert (
        assigned_distances.sum()
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


@parametrize_data_dirs("empty")
def test_empty_input_produces_no_clusters(spark, data_dir):
    assert queries.pickup_centres(spark, data_dir).isEmpty()
    assert queries.cluster_cell_profiles(spark, data_dir).isEmpty()
