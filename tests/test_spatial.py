"""Test proximity searches and clustering against brute-force pairwise distances."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from greentally.operators import clustering
from greentally.operators.proximity import (
    filter_outside_radius,
    located,
    find_nearest_within,
    assign_sites,
)
from greentally.plans.chargers.coverage import charger_siting_centers
from greentally.plans.chargers.sql import UNSERVED_BUILDING_LOCATIONS
from tests.comparing import assert_same_rows, run_sql

RADIUS_M = 100
# With the smaller leaf size, most grid cells exceed the limit and are split several levels deep.
LEAF_SIZES = [10_000, 3]


def generate_points(seed: int) -> list[tuple[float, float]]:
    """Sample a town, two dense clusters about a radius apart, the antimeridian and a pole."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal((40.7, -74.0), 0.004, (150, 2)),
        rng.normal((40.8, -74.0), 0.00002, (60, 2)),
        rng.normal((40.80096, -74.0), 0.00002, (60, 2)),
        rng.normal((10, 180), 0.001, (30, 2)),
        rng.uniform((89.998, -180), (90, 180), (30, 2)),
    ]
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in np.vstack(clusters).tolist()]


def metres(points, targets) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = (
        np.radians(points).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def table(spark, points):
    return located(spark.createDataFrame(points, "latitude double, longitude double"))


@pytest.mark.parametrize("leaf_size", LEAF_SIZES)
def test_find_nearest_within_matches_brute_force(spark, leaf_size):
    points = generate_points(1)
    targets = generate_points(2)
    expected = [
        (*point, 2 * int((row <= RADIUS_M).sum()), row.min(), targets[row.argmin()][0])
        for point, row in zip(points, metres(points, targets))
        if row.min() <= RADIUS_M
    ]
    targets_df = table(spark, targets).withColumns(
        {"weight": F.lit(2), "name": F.col("latitude")}
    )
    result_df = find_nearest_within(
        table(spark, points), targets_df, RADIUS_M, leaf_size
    )
    rows = result_df.select(
        "location.*", "weight", F.round("distance_m", 4), "name"
    ).collect()
    assert_same_rows(
        rows, [(*row[:3], round(float(row[3]), 4), row[4]) for row in expected]
    )


@pytest.mark.parametrize("leaf_size", LEAF_SIZES)
def test_filter_outside_radius_matches_brute_force(spark, leaf_size):
    points = generate_points(3)
    targets = generate_points(4)[:210]
    expected = [
        p for p, row in zip(points, metres(points, targets)) if row.min() > RADIUS_M
    ]
    result_df = filter_outside_radius(
        table(spark, points), table(spark, targets), RADIUS_M, leaf_size
    )
    assert_same_rows(result_df.select("location.*").collect(), expected)


@pytest.mark.parametrize("leaf_size", LEAF_SIZES)
def test_assign_sites_matches_connected_components(spark, leaf_size):
    points = generate_points(5)
    reachable = metres(points, points) <= RADIUS_M
    for _ in range(9):
        reachable = reachable @ reachable
    expected = {
        frozenset(points[idx] for idx in np.flatnonzero(row)) for row in reachable
    }
    sites = defaultdict(set)
    for row in assign_sites(table(spark, points), RADIUS_M, leaf_size).collect():
        sites[row.site].add(tuple(row.location))
    assert set(map(frozenset, sites.values())) == expected


def test_assign_sites_connects_across_regions_and_splits_at_gap(spark):
    points = [(10 + step * 0.0008, 20.0) for step in range(6000) if step != 1000]
    site_counts_df = (
        assign_sites(table(spark, points), RADIUS_M).groupBy("site").count()
    )
    assert sorted(row["count"] for row in site_counts_df.collect()) == [1000, 4999]


def test_assign_sites_merges_all_longitudes_at_pole(spark):
    pole_points = [(90.0, float(longitude)) for longitude in range(100)]
    assert (
        assign_sites(table(spark, pole_points), RADIUS_M)
        .select("site")
        .distinct()
        .count()
        == 1
    )


def assert_clustering_converged(rows, n_clusters):
    scale = np.array([1, 0.75])
    centers = sorted(
        {(r.center_latitude, r.center_longitude, r.center_id) for r in rows}
    )
    assert [center[2] for center in centers] == list(range(1, n_clusters + 1))
    points = np.array([(r.latitude, r.longitude) for r in rows]) * scale
    labels = np.array([r.center_id - 1 for r in rows])
    costs = ((points[:, None] - np.array(centers)[:, :2] * scale) ** 2).sum(axis=2)
    assigned_costs = costs[np.arange(len(rows)), labels]
    assert np.allclose(assigned_costs, costs.min(axis=1), rtol=1e-9, atol=0)
    clusters = [points[labels == label] for label in range(n_clusters)]
    centroid_cost = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert centroid_cost >= 0.99 * assigned_costs.sum()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_siting_centers_cover_exactly_the_unserved_locations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = charger_siting_centers(spark, data_dir).collect()
    _, unserved = run_sql(UNSERVED_BUILDING_LOCATIONS, data_dir)
    assert_same_rows([row[:2] for row in rows], unserved)
    if rows:
        assert_clustering_converged(rows, min(20, len(rows)))


def test_siting_centers_are_empty_without_buildings(spark, empty_dir):
    assert charger_siting_centers(spark, empty_dir).collect() == []


def test_k_means_converges_and_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SEED_CELLS_PER_CENTER", 2)
    points = np.random.default_rng(6).normal((40, -74), 0.1, (2000, 2)).tolist()
    coalesced = clustering.k_means(table(spark, points).coalesce(1), 5, 0.75).collect()
    repartitioned = clustering.k_means(
        table(spark, points[::-1]).repartition(7), 5, 0.75
    ).collect()
    assert sorted(coalesced) == sorted(repartitioned)
    assert_clustering_converged(coalesced, 5)


def test_k_means_finds_well_separated_clusters_of_unequal_size(spark):
    rng = np.random.default_rng(8)
    clusters = [rng.normal((10 + idx, 20), 0.01, (5 * 2**idx, 2)) for idx in range(8)]
    rows = clustering.k_means(
        table(spark, np.vstack(clusters).tolist()), 8, 0.75
    ).collect()
    assert all(row.center_id == int(row.latitude - 8.5) for row in rows)


def test_k_means_assigns_one_cluster_per_point_when_k_exceeds_point_count(spark):
    rows = clustering.k_means(
        table(spark, [(2.0, 1.0), (1.0, 5.0)]), 20, 0.75
    ).collect()
    assert_same_rows(rows, [(1.0, 5.0, 1, 1.0, 5.0), (2.0, 1.0, 2, 2.0, 1.0)])


def test_k_means_reseeds_empty_clusters(spark, monkeypatch):
    initial_centers = np.array([[40.0, -74.0], [0.0, 0.0], [1.0, 1.0]])
    monkeypatch.setattr(clustering, "_seed_centers", lambda *_: initial_centers)
    points = np.random.default_rng(7).normal((40, -74), 0.1, (50, 2)).tolist()
    assert_clustering_converged(
        clustering.k_means(table(spark, points), 3, 0.75).collect(), 3
    )
