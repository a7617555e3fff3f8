"""Exact radius and nearest-neighbor searches without a cross join.

A `location` is a struct of `latitude` and `longitude`. Locations are compared only with those in
nearby cubes. In dense areas, whole cubes are accepted or pruned by their distance bounds, and
individual locations are compared only where the bounds are inconclusive.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greentally.functions.geo import EARTH_RADIUS_M, distance_m, is_valid_location
from greentally.operators import cubes
from greentally.operators.cubes import AXES, LEAF_SIZE, TOLERANCE_M, SearchRadius
from greentally.operators.graph import label_connected_components, relabel
from greentally.operators.joins import join_null_safe
from greentally.operators.reshape import union_all
from greentally.session import run_concurrently
from greentally.storage import Scratch, materialize, materialize_table

# The nearest-neighbor search tries these radii in order; the last covers the whole globe.
_SEARCH_RADII_M = (500, 20_000, math.pi * EARTH_RADIUS_M)
# Sites are merged within regions 2**8 cubes wide, then 2**4 times wider at each further level.
_FIRST_REGION_BITS = 8
_REGION_STEP_BITS = 4


def located(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add a `location` struct."""
    valid_df = df.filter(is_valid_location(F.col("latitude"), F.col("longitude")))
    return valid_df.withColumn("location", F.struct("latitude", "longitude"))


def find_nearest_within(
    places: DataFrame, targets: DataFrame, radius_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find each place's nearest target and the total target `weight` within `radius_m`.

    Both inputs must be unique on `location`; `targets` also needs an integer `weight` and a
    `name`. Returns `location`, `weight`, `distance_m` and `name`, omitting places with no target
    in range. Distance ties are broken by name, nulls last.
    """
    reach = SearchRadius(radius_m)
    targets = targets.select("location", "weight", "name")

    def to_candidate(target: Column) -> Column:
        distance = distance_m(F.col("location"), target["location"]).alias("distance_m")
        name = target["name"]
        return F.struct(
            distance,
            name.isNull(),
            name.alias("name"),
            target["weight"].alias("weight"),
        )

    matches = F.filter(
        F.transform("there_members", to_candidate), lambda t: t.distance_m <= radius_m
    )
    total_weight = F.aggregate(
        "in_reach", F.lit(0).cast("long"), lambda acc, t: acc + t.weight
    )
    nearest_target = F.min(F.array_min("in_reach"))
    with _pairs(
        places, targets, reach, leaf_size, partial(_aggregate_contained_cubes, reach)
    ) as pairs:
        return materialize_table(
            pairs.withColumn("in_reach", matches)
            .groupBy("location")
            .agg(
                F.sum(F.coalesce(total_weight, "settled")).alias("weight"),
                nearest_target["distance_m"].alias("distance_m"),
                nearest_target["name"].alias("name"),
            )
            .dropna(subset="distance_m")
        )


def nearest(
    places: DataFrame, targets: DataFrame, tie_m: float = 0, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return each place's `location` with the `distance_m` and `name` of its nearest target.

    There is no distance limit. Both inputs must be unique on `location`. Targets at most `tie_m`
    farther than the nearest count as tied, and the smallest name is returned. The result is empty
    if there are no targets.
    """
    unmatched = materialize(places)
    targets = materialize(targets.withColumn("weight", F.lit(1)))
    matches = []
    for radius_m in _SEARCH_RADII_M:
        reach = SearchRadius(min(radius_m + tie_m, _SEARCH_RADII_M[-1]))
        candidates = _search_nearest_in_radius(
            unmatched, targets, reach, tie_m, leaf_size
        )
        matches.append(candidates.filter(F.col("distance_m") <= radius_m))
        unmatched = materialize(unmatched.join(matches[-1], "location", "anti"))
        if unmatched.isEmpty() or targets.isEmpty():
            break
    return union_all(matches)


def filter_outside_radius(
    places: DataFrame, targets: DataFrame, radius_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return `places` with no target within `radius_m`. Inputs must be unique on `location`."""
    reach = SearchRadius(radius_m)
    places = materialize(places)

    def collapse_covered_cubes(pairs: DataFrame) -> DataFrame:
        covered_cubes = (
            pairs.filter(_all_within_radius(reach)).select("here").distinct()
        )
        unresolved_pairs = join_null_safe(pairs, covered_cubes, ["here"], "anti")
        return unresolved_pairs.unionByName(covered_cubes, allowMissingColumns=True)

    has_match = F.col("there").isNull() | _any_member_within_radius(
        reach, F.col("location")
    )
    with _pairs(
        places, _with_unit_weight(targets), reach, leaf_size, collapse_covered_cubes
    ) as pairs:
        matched = materialize_table(
            pairs.filter(has_match).select("location").distinct()
        )
    return places.join(matched, "location", "anti")


def assign_sites(
    places: DataFrame, radius_m: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add `site`, a connected component ID linking distinct `location`s at most `radius_m` apart.

    Any two locations in a top-level cube are within the radius of each other, so a single edge
    between two such cubes is enough to connect all of their locations.
    """
    reach = SearchRadius(radius_m)
    places = materialize(places)
    source, target = F.col("source"), F.col("target")
    with Scratch(places.sparkSession) as scratch:
        tree = cubes.cube_tree(scratch, _with_unit_weight(places), reach, leaf_size)
        cube_edges = _find_cube_edges(scratch, tree, reach)
        edges = cube_edges.withColumn(
            "level", _lowest_common_level(source, target)
        ).select(
            cubes.cube_id(source).alias("source"),
            cubes.cube_id(target).alias("target"),
            "level",
            _region_id(source, F.col("level")).alias("region"),
        )
        sites = label_connected_components(edges)
    cube = cubes.cube_at(cubes.position(F.col("location")), reach.top_side)
    return relabel(places.withColumn("site", cubes.cube_id(cube)), "site", sites)


@contextmanager
def _pairs(
    places: DataFrame,
    targets: DataFrame,
    reach: SearchRadius,
    leaf_size: int,
    prune: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield candidate leaf pairs exploded by place `location`; delete scratch tables on exit."""
    with Scratch(places.sparkSession) as scratch:
        inputs = (_with_unit_weight(places), targets)
        builders = [
            partial(cubes.cube_tree, scratch, df, reach, leaf_size) for df in inputs
        ]
        pairs = cubes.find_candidate_leaf_pairs(
            scratch, *run_concurrently(scratch.spark, builders), reach, prune
        )
        yield pairs.withColumn("location", F.explode("here_members.location"))


def _search_nearest_in_radius(
    places: DataFrame,
    targets: DataFrame,
    reach: SearchRadius,
    tie_m: float,
    leaf_size: int,
) -> DataFrame:
    def prune_distant_cubes(pairs: DataFrame) -> DataFrame:
        pairs = pairs.withColumn("place", F.col("here.id"))
        bounds = pairs.groupBy("place").agg(
            F.min(cubes.max_cube_distance()).alias("at_most")
        )
        is_candidate = (
            cubes.min_cube_distance() <= F.col("at_most") + tie_m + TOLERANCE_M
        )
        return pairs.join(bounds, "place").filter(is_candidate).drop("place", "at_most")

    def to_candidate(target: Column) -> Column:
        distance = distance_m(F.col("location"), target["location"])
        return F.struct(distance.alias("metres"), target["name"].alias("name"))

    min_distance = F.col("distance_m")
    tied_targets = F.filter(
        "measured", lambda target: target.metres <= min_distance + tie_m
    )
    with _pairs(places, targets, reach, leaf_size, prune_distant_cubes) as pairs:
        return materialize_table(
            pairs.withColumn("measured", F.transform("there_members", to_candidate))
            .withColumn("distance_m", F.array_min("measured.metres"))
            .select("location", F.inline(tied_targets))
            .withColumn(
                "distance_m", F.min("metres").over(Window.partitionBy("location"))
            )
            .filter(F.col("metres") <= min_distance + tie_m)
            .groupBy("location", "distance_m")
            .agg(F.min("name").alias("name"))
        )


def _aggregate_contained_cubes(reach: SearchRadius, pairs: DataFrame) -> DataFrame:
    """Sum the weights of target cubes fully in range but too far to contain a nearest target."""
    pairs = pairs.withColumn("place", F.col("here.id"))
    bounds = pairs.groupBy("place").agg(
        F.min(cubes.max_cube_distance()).alias("nearest_at_most")
    )
    pairs_with_bounds = join_null_safe(pairs, bounds, ["place"])
    is_resolved = F.col("there").isNull() | (
        _all_within_radius(reach)
        & (cubes.min_cube_distance() > F.col("nearest_at_most") + TOLERANCE_M)
    )
    total_weight = F.sum(F.coalesce("there.weight", "settled")).alias("settled")
    resolved_weights = (
        pairs_with_bounds.filter(is_resolved).groupBy("here").agg(total_weight)
    )
    unresolved_pairs = pairs_with_bounds.filter(~is_resolved).select("here", "there")
    return unresolved_pairs.unionByName(resolved_weights, allowMissingColumns=True)


def _find_cube_edges(
    scratch: Scratch, tree: cubes.CubeTree, reach: SearchRadius
) -> DataFrame:
    """Find top-level cube pairs (`source`, `target`) with locations in range of each other."""
    endpoints = {
        "source": cubes.cube_at(F.col("here.low"), reach.top_side),
        "target": cubes.cube_at(F.col("there.low"), reach.top_side),
    }
    edges = []

    def filter_forward_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.withColumns(endpoints).filter(F.col("source") < F.col("target"))

    def extract_confirmed_edges(pairs: DataFrame) -> DataFrame:
        edges.append(
            filter_forward_pairs(pairs)
            .filter(_all_within_radius(reach))
            .select(*endpoints)
            .distinct()
        )
        return join_null_safe(
            filter_forward_pairs(pairs), edges[-1], list(endpoints), "anti"
        ).drop(*endpoints)

    leaf_pairs = filter_forward_pairs(
        cubes.find_candidate_leaf_pairs(
            scratch, tree, tree, reach, extract_confirmed_edges
        )
    )
    has_edge = F.exists(
        "here_members.location",
        lambda location: _any_member_within_radius(reach, location),
    )
    return union_all(
        [*edges, leaf_pairs.filter(has_edge).select(*endpoints)]
    ).distinct()


def _any_member_within_radius(reach: SearchRadius, location: Column) -> Column:
    return F.exists(
        "there_members.location",
        lambda member: distance_m(location, member) <= reach.radius_m,
    )


def _all_within_radius(reach: SearchRadius) -> Column:
    return cubes.max_cube_distance() <= reach.chord - TOLERANCE_M


def _with_unit_weight(places: DataFrame) -> DataFrame:
    return places.select("location", F.lit(1).alias("weight"))


def _region_id(cube: Column, level: Column) -> Column:
    cubes_per_side = F.pow(2, _FIRST_REGION_BITS + _REGION_STEP_BITS * level)
    return cubes.cube_id(cubes.cube_at(cube, cubes_per_side))


def _lowest_common_level(left: Column, right: Column) -> Column:
    """Return the lowest level at which two cubes fall in the same region."""
    differing_bits = F.length(
        F.bin(F.greatest(*(left[a].bitwiseXOR(right[a]) for a in AXES)))
    )
    return F.greatest(
        F.ceil((differing_bits - _FIRST_REGION_BITS) / _REGION_STEP_BITS), F.lit(0)
    )
