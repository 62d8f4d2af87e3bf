import itertools

import numpy as np
import pytest

from flowline.operators.clustering import k_means
from tests.support import create_df


def cluster(spark, points, k, num_partitions=2):
    df = create_df(spark, "x double, y double", points).repartition(num_partitions)
    cluster_id, centroids = k_means(df, ["x", "y"], k)
    labelled = np.array(sorted(df.withColumn("cluster", cluster_id).collect()))
    return labelled[:, :2], labelled[:, 2].astype(int), np.array(centroids)


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((members - members.mean(axis=0)) ** 2).sum() for members in clusters)


def test_finds_optimal_clustering_for_small_input(spark):
    points, labels, _ = cluster(
        spark, np.random.default_rng(2).uniform(0, 9, (8, 2)).tolist(), 3
    )
    all_assignments = map(np.array, itertools.product(range(3), repeat=len(points)))
    assert compute_inertia(points, labels) == pytest.approx(
        min(compute_inertia(points, a) for a in all_assignments)
    )


def test_finds_small_distant_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(3)
    sizes = {0: 600, 40: 3, 70: 2, 100: 30}
    blobs = np.vstack(
        [rng.normal(x, 1, (size, 2)) for x, size in sizes.items()]
    ).tolist()
    for num_partitions in (1, 5):
        points, labels, centroids = cluster(spark, blobs, 4, num_partitions)
        assert np.bincount(labels).tolist() == list(sizes.values())
        assert centroids == pytest.approx(
            np.array([points[labels == n].mean(0) for n in range(4)])
        )


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([(0.1, 0.3)] * 7, 1),
        ([(0.1, 0.3)] * 7 + [(0.7, 0.3)] * 3, 2),
        ([(0.0, 0.0), (1e-6, 0.0), (2e-6, 0.0), (3e-6, 0.0), (100.0, 50.0)], 4),
    ],
    ids=["one point", "two points", "closer than the grid"],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, points, clusters):
    _, labels, centroids = cluster(spark, points, 4)
    assert set(labels) == set(range(clusters))
    assert len(centroids) == clusters


@pytest.mark.parametrize(
    "groups",
    [
        {10.0: 100, 10.5: 100, 11.0: 100, 89.0: 1, 90.0: 100},
        {0.0: 50, 0.01: 200, 0.02: 200, 0.03: 10, 99.9: 1, 100.0: 1},
        {1.0: 300, 1.001: 300, 1.002: 300, 50.0: 2, 50.004: 1, 100.0: 5},
    ],
)
def test_inertia_is_near_optimal_for_groups_below_grid_resolution(spark, groups):
    collinear_points = [(x, 0.0) for x, size in groups.items() for _ in range(size)]
    points, labels, _ = cluster(spark, collinear_points, 4)
    splits = itertools.combinations(groups, 3)
    min_inertia = min(
        compute_inertia(points, np.searchsorted(split, points[:, 0]))
        for split in splits
    )
    assert compute_inertia(points, labels) <= 1.01 * min_inertia
