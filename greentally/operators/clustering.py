"""Deterministic k-means on geographic coordinates, independent of partitioning.

MLlib initializes from a per-partition sample, so its centres depend on the file layout. This
implementation initializes from counts per grid cell and uses decimal sums, so the result does not
depend on row order.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from greentally.storage import materialize

SEED_CELLS_PER_CENTER = 200

# Seeding grid resolutions in cells per degree, from a few cells worldwide to sub-millimetre cells.
_GRIDS = [4.0**power for power in range(-4, 20)]
_SEED_ATTEMPTS = 4
_SEED_PASSES = 25
_EXACT = "decimal(38, 20)"


def k_means(
    locations: DataFrame, k: int, longitude_scale: float, tolerance: float = 0.005
) -> DataFrame:
    """Assign distinct (`latitude`, `longitude`) rows to `k` clusters, or one per row if fewer.

    Distance is Euclidean, in degrees, with longitude multiplied by `longitude_scale`. Iterates over
    all locations until no cluster is empty and updating the centres would reduce the cost by a
    fraction of at most `tolerance`. Each iteration collects one row per cluster to the driver.

    Adds `center_id` (numbered from 1, south to north), `center_latitude` and `center_longitude`.
    """
    locations = materialize(locations.select("latitude", "longitude"))
    scale = np.array([1.0, longitude_scale])
    centers = _seed_centers(locations, k, scale)
    while len(centers):
        centers = centers[np.lexsort(centers.T[::-1])]
        clusters = _collect_cluster_summaries(
            _assign_clusters(locations, centers, longitude_scale)
        )
        if len(clusters) < len(centers):
            reseeded = _reseed_empty_cluster(centers, clusters)
            if reseeded is None:
                break
            centers = reseeded
            continue
        sizes = np.array([[cluster.size] for cluster in clusters])
        shifts = (
            np.array(
                [[cluster.north, cluster.east] for cluster in clusters], dtype=float
            )
            / sizes
        )
        cost_reduction = (sizes * (shifts * scale) ** 2).sum()
        cost = float(sum(cluster.cost for cluster in clusters))
        if cost == 0 or cost_reduction <= tolerance * cost:
            break
        centers = centers + shifts
    return _assign_clusters(locations, centers, longitude_scale).drop("cost")


def _seed_centers(locations: DataFrame, k: int, scale: np.ndarray) -> np.ndarray:
    """Choose initial centres by binning all locations on the finest grid within the cell limit."""

    def cell_id(grid: float) -> Column:
        return F.xxhash64(*(F.floor(F.col(axis) * grid) for axis in locations.columns))

    estimates = (F.approx_count_distinct(cell_id(grid), 0.2) for grid in _GRIDS)
    n_locations, *cell_counts = locations.agg(F.count("*"), *estimates).first()
    if n_locations <= k:
        return np.array(locations.collect(), dtype=float).reshape(-1, 2)
    grid = max(
        grid
        for grid, n_cells in zip(_GRIDS, cell_counts)
        if n_cells <= k * SEED_CELLS_PER_CENTER
    )
    midpoints = (F.min(axis) / 2 + F.max(axis) / 2 for axis in locations.columns)
    cell_stats = (
        locations.groupBy(cell_id(grid)).agg(*midpoints, F.count("*")).collect()
    )
    cells = np.array(sorted(row[1:] for row in cell_stats))
    points = cells[:, :2] * scale
    weights = cells[:, 2]
    rng = np.random.default_rng(0)
    attempts = [
        _fit_initial_centers(points, weights, k, rng) for _ in range(_SEED_ATTEMPTS)
    ]
    return min(attempts, key=lambda attempt: attempt[0])[1] / scale


def _fit_initial_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialization, returning the cost and centres."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centers[:, 0]) ** 2 + (
            points[:, 1:] - centers[:, 1]
        ) ** 2

    centers = rng.choice(points, 1, p=weights / weights.sum())
    while len(centers) < k:
        sample_weights = (
            weights * squared_distances(centers).min(axis=1) + np.finfo(float).tiny
        )
        centers = np.vstack(
            [centers, rng.choice(points, p=sample_weights / sample_weights.sum())]
        )
    for _ in range(_SEED_PASSES):
        nearest = squared_distances(centers).argmin(axis=1)
        for cluster in np.unique(nearest):
            centers[cluster] = np.average(
                points, axis=0, weights=weights * (nearest == cluster)
            )
    return weights @ squared_distances(centers).min(axis=1), centers


def _assign_clusters(
    locations: DataFrame, centers: np.ndarray, longitude_scale: float
) -> DataFrame:
    """Add each location's nearest centre and its squared distance, `cost`."""

    def build_candidate(center_id: int, latitude: float, longitude: float) -> Column:
        dy = F.col("latitude") - latitude
        dx = (F.col("longitude") - longitude) * longitude_scale
        return F.struct(
            dy * dy + dx * dx, *map(F.lit, (center_id, latitude, longitude))
        )

    candidates = [
        build_candidate(center_id, *center)
        for center_id, center in enumerate(centers.tolist(), start=1)
    ]
    nearest = F.array_min(F.array(*candidates)).cast(
        "struct<cost: double, center_id: int, center_latitude: double, center_longitude: double>"
    )
    return locations.withColumn("nearest", nearest).select(
        "latitude", "longitude", "nearest.*"
    )


def _collect_cluster_summaries(assignments: DataFrame) -> list[Row]:
    summaries = assignments.groupBy("center_id").agg(
        F.count("*").alias("size"),
        F.sum(F.col("cost").cast(_EXACT)).alias("cost"),
        F.sum((F.col("latitude") - F.col("center_latitude")).cast(_EXACT)).alias(
            "north"
        ),
        F.sum((F.col("longitude") - F.col("center_longitude")).cast(_EXACT)).alias(
            "east"
        ),
        F.max(F.struct("cost", "latitude", "longitude")).alias("farthest"),
    )
    return sorted(summaries.collect(), key=lambda cluster: cluster.center_id)


def _reseed_empty_cluster(
    centers: np.ndarray, clusters: list[Row]
) -> np.ndarray | None:
    """Reseed one empty cluster at the highest-cost location, or return `None` if all costs are 0."""
    cost, latitude, longitude = max(cluster.farthest for cluster in clusters)
    if cost == 0:
        return None
    empty_index = min(
        set(range(len(centers))) - {cluster.center_id - 1 for cluster in clusters}
    )
    return np.vstack([np.delete(centers, empty_index, axis=0), [latitude, longitude]])
