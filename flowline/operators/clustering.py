"""Deterministic k-means for points in two or three dimensions.

A single random initialisation, as in MLlib, depends on partitioning and can converge to a poor
local optimum. This module tries many initialisations on points aggregated into grid cells, which
are subdivided until the within-cell cost is negligible, then refines the best on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    create_map,
    floor,
    greatest,
    lit,
    struct,
    try_element_at,
    var_pop,
    when,
    xxhash64,
)

Centres = list[tuple[float, ...]]

_NEW_CELLS_PER_PASS = 64**2
_SPLITS_PER_PASS = 64
# Stop subdividing once the within-cell sum of squares is at most this fraction of the best cost.
_MAX_WITHIN_CELL_COST_FRACTION = 0.003
_NUM_STARTS = 24
# Refinement has converged when at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.001


def nearest_centre(columns: Sequence[str], centres: Centres) -> Column:
    """Return a struct with the squared `distance` to the nearest centre and its `index`."""
    candidates = []
    for index, centre in enumerate(centres):
        deltas = [col(name) - value for name, value in zip(columns, centre)]
        distance = sum((delta * delta for delta in deltas), lit(0.0))
        candidates.append(struct(distance.alias("distance"), lit(index).alias("index")))
    return array_min(array(*candidates))


def k_means(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 42
) -> tuple[Column, Centres]:
    """Group `points` into `k` non-empty clusters, or one per distinct point if there are fewer.

    Returns a cluster ID expression and the centroids in ascending order. Each iteration scans
    `points`, so cache or materialize it first.
    """
    centres = _init_centres(points, columns, k, seed)
    if not centres:
        return lit(None).cast("int"), []
    while True:
        assignment, centres = _refine_centres(points, columns, centres)
        if len(centres) == k:
            return assignment, centres
        # Fewer than k clusters: seed a new one with the point farthest from its nearest centre.
        distance = nearest_centre(columns, centres)["distance"].alias("_distance")
        farthest = points.agg(F.max(struct(distance, *columns))).first()[0]
        if farthest[0] == 0:
            return assignment, centres
        centres = [*centres, farthest[1:]]


def _refine_centres(
    points: DataFrame, columns: Sequence[str], centres: Centres
) -> tuple[Column, Centres]:
    """Run Lloyd's algorithm with one aggregation per iteration, dropping empty clusters."""
    assignment, history = lit(-1), []
    while centres not in history[:-1]:
        history.append(centres)
        nearest = nearest_centre(columns, centres)["index"]
        summary = points.groupBy(nearest.alias("cluster")).agg(
            _centroid(columns).alias("mean"),
            count("*").alias("members"),
            count_if(nearest != assignment).alias("moved"),
        )
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.mean)
        if sum(c.moved for c in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            c.members for c in clusters
        ):
            return assignment, centres
        cluster_ids = {
            cluster.cluster: new_id for new_id, cluster in enumerate(clusters)
        }
        assignment = lit([cluster_ids.get(index, -1) for index in range(len(centres))])[
            nearest
        ]
        centres = [tuple(cluster.mean) for cluster in clusters]
    raise ArithmeticError("the clusters alternate between divisions and do not settle")


def _centroid(columns: Sequence[str]) -> Column:
    # If all values are equal, use that value: averaging could introduce floating-point error.
    return array(
        *(when(F.min(c) < F.max(c), avg(c)).otherwise(F.min(c)) for c in columns)
    )


def _init_centres(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> Centres:
    """Choose initial centres from the best of several weighted k-means runs on grid cells.

    Cells are subdivided until the within-cell cost is small relative to the best run's cost.
    """
    points = points.withColumn("_cell", lit(0).cast("long"))
    while cells := _summarise_cells(points, columns):
        cell_means = np.array([cell.mean for cell in cells])
        weights = np.array([cell.members for cell in cells], dtype=float)
        rng = np.random.default_rng(seed)
        runs = [
            _run_weighted_k_means(cell_means, weights, k, rng)
            for _ in range(_NUM_STARTS)
        ]
        cost, best_centres = min(runs, key=lambda run: run[0])
        if sum(cell.spread for cell in cells) <= _MAX_WITHIN_CELL_COST_FRACTION * cost:
            return [tuple(centre) for centre in best_centres.tolist()]
        to_split = sorted(
            (cell for cell in cells if cell.spread), key=lambda cell: -cell.spread
        )
        points = points.withColumn(
            "_cell", _subdivide_cells(columns, to_split[:_SPLITS_PER_PASS])
        )
    return []


def _summarise_cells(points: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect each cell's mean, size, bounding cube and within-cell sum of squares (`spread`)."""
    width = greatest(lit(0.0), *(F.max(name) - F.min(name) for name in columns))
    sum_of_squares = count("*") * sum(map(var_pop, columns), lit(0.0))
    summary = points.groupBy("_cell").agg(
        _centroid(columns).alias("mean"),
        count("*").alias("members"),
        array(*map(F.min, columns), width).alias("cube"),
        when(width > 0, sum_of_squares).otherwise(0.0).alias("spread"),
    )
    return sorted(summary.collect(), key=lambda cell: cell.cube)


def _subdivide_cells(columns: Sequence[str], cells: Sequence[Row]) -> Column:
    """Return a point's new cell ID after splitting the bounding cubes of `cells` into grids."""
    bins_per_axis = max(
        2, round((_NEW_CELLS_PER_PASS / len(cells)) ** (1 / len(columns)))
    )
    cubes = create_map(
        *(lit(part) for cell in cells for part in (cell["_cell"], cell.cube))
    )
    cube = try_element_at(cubes, col("_cell"))
    bin_indices = (
        floor((col(name) - cube[axis]) / cube[len(columns)] * bins_per_axis)
        for axis, name in enumerate(columns)
    )
    return xxhash64("_cell", *bin_indices)


def _run_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    centres = points[:0]
    seed_weights = weights
    while len(centres) < k and seed_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(points, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * squared_distances(centres).min(axis=1)
    cost = np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centres)).min(axis=1)
    ) < cost:
        cost, best_centres, labels = new_cost, centres, distances.argmin(axis=1)
        masks = [labels == label for label in np.unique(labels)]
        centres = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
    return cost, best_centres
