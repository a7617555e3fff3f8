"""A spatial index of nested cubes, so that searches can prune cubes before comparing points.

The index uses 3D Cartesian coordinates, which avoids discontinuities at the poles and the
antimeridian. Distances are Euclidean (chord) distances in metres.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greentally.functions.geo import EARTH_RADIUS_M
from greentally.operators.batches import repartition_by_keys
from greentally.operators.joins import join_null_safe, skew_aware_lookup
from greentally.operators.reshape import union_all
from greentally.storage import Scratch

AXES = ("x", "y", "z")
LEAF_SIZE = 32
# Floating-point tolerance, so that rounding never wrongly includes or excludes a cube.
TOLERANCE_M = 1e-6

_SPLIT_FACTOR = 4
_BLOCK_SIZE_IN_RADII = 3


@dataclass(frozen=True)
class SearchRadius:
    """A great-circle search radius and the cube sizes derived from it."""

    radius_m: float

    def __post_init__(self) -> None:
        if not 2 * TOLERANCE_M < self.radius_m <= math.pi * EARTH_RADIUS_M:
            raise ValueError(
                f"A radius of {self.radius_m} m cannot be searched on the globe"
            )

    @property
    def chord(self) -> float:
        """The chord length between two points that are `radius_m` apart on the surface."""
        return 2 * EARTH_RADIUS_M * math.sin(self.radius_m / (2 * EARTH_RADIUS_M))

    @property
    def top_side(self) -> float:
        """The side length of a top-level cube. Any two points in one are within the radius."""
        return (self.chord - TOLERANCE_M) / math.sqrt(3)


@dataclass(frozen=True)
class CubeTree:
    """A hierarchy of the non-empty cubes covering a set of locations.

    `levels` runs from coarse to fine and holds each `cube` (a struct of `id`, total `weight` and
    the bounding box corners `low` and `high`) with its `parent` id. Only overfull cubes are split,
    so typical data has a single level. `leaves` holds the `id` and `members` of each leaf cube.
    """

    levels: list[DataFrame]
    leaves: DataFrame


def cube_tree(
    scratch: Scratch, places: DataFrame, reach: SearchRadius, leaf_size: int
) -> CubeTree:
    """Index rows with distinct `location`s and a `weight` into leaves of up to `leaf_size` rows."""
    coords, side = F.col("position"), reach.top_side
    points = places.select(
        F.struct("*").alias("member"),
        position(F.col("location")).alias("position"),
        F.lit("").alias("parent"),
    )
    levels, leaf_points = [], []
    while True:
        points = scratch.table(
            points.withColumn("id", cube_id(cube_at(coords, side), len(levels)))
        )
        cube = F.struct(
            "id",
            F.sum("member.weight").alias("weight"),
            _build_vector(lambda axis: F.min(coords[axis])).alias("low"),
            _build_vector(lambda axis: F.max(coords[axis])).alias("high"),
        ).alias("cube")
        # Distinct locations can map to one 3D point (e.g. at a pole), which no split can separate.
        extent = F.greatest(
            *(F.max(coords[axis]) - F.min(coords[axis]) for axis in AXES)
        )
        needs_split = ((F.count("*") > leaf_size) & (extent > TOLERANCE_M)).alias(
            "is_crowded"
        )
        level = scratch.table(points.groupBy("parent", "id").agg(cube, needs_split))
        levels.append(level.select("parent", "cube"))
        overfull_ids = level.filter("is_crowded").select("id")
        if overfull_ids.isEmpty():
            members = union_all([*leaf_points, points]).groupBy("id")
            return CubeTree(
                levels, members.agg(F.collect_list("member").alias("members"))
            )
        leaf_points.append(points.join(overfull_ids, "id", "anti"))
        points = points.join(overfull_ids, "id", "semi").withColumn(
            "parent", F.col("id")
        )
        side /= _SPLIT_FACTOR


def find_candidate_leaf_pairs(
    scratch: Scratch,
    left: CubeTree,
    right: CubeTree,
    reach: SearchRadius,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the leaf pairs that may contain locations within the search radius of each other.

    Overfull cubes are expanded into their children, one side and one level at a time. After each
    step, `prune` removes the resolved pairs. It may replace them with a row that has a null
    `there`, which propagates to the leaves of its `here` cube with a running total, `settled`.
    Each result row has `here` (from `left`), `there` (from `right`), `here_members` and
    `there_members`.
    """
    is_candidate = F.col("there").isNull() | (
        min_cube_distance() <= reach.chord + TOLERANCE_M
    )
    pairs = _join_neighbouring_cubes(left.levels[0], right.levels[0], reach).filter(
        is_candidate
    )
    pairs = pairs.withColumn("settled", F.lit(None).cast("long"))
    trees = {"there": right, "here": left}
    depth = max(len(left.levels), len(right.levels))
    for level, (cube_col, tree) in product(range(1, depth), trees.items()):
        if level < len(tree.levels):
            parents = repartition_by_keys(pairs, "here.id", "there.id").withColumn(
                "parent", F.col(cube_col)["id"]
            )
            expanded = skew_aware_lookup(
                scratch.table(parents), tree.levels[level], ["parent"]
            )
            expanded = expanded.withColumn(
                cube_col, F.coalesce("cube", cube_col)
            ).select(*pairs.columns)
            pairs = prune(scratch.table(expanded.filter(is_candidate)))
    for cube_col, tree in trees.items():
        leaves = tree.leaves.toDF("leaf", f"{cube_col}_members")
        pairs = pairs.withColumn("leaf", F.col(cube_col)["id"])
        if depth > 1:
            pairs = skew_aware_lookup(scratch.table(pairs), leaves, ["leaf"])
        else:
            # With no overfull cubes, each has a bounded number of neighbours, so there is no skew.
            pairs = join_null_safe(pairs, leaves, ["leaf"], "left")
    # A leaf next to a dense region can appear in very many pairs; repartition to avoid task skew.
    return repartition_by_keys(pairs, "here.id", "there.id") if depth > 1 else pairs


def min_cube_distance() -> Column:
    """Return a lower bound on the distance between locations in the `here` and `there` cubes."""
    return _euclidean_norm(
        [F.greatest(-F.least(*_extents(axis)), F.lit(0.0)) for axis in AXES]
    )


def max_cube_distance() -> Column:
    """Return an upper bound on the distance between locations in the `here` and `there` cubes."""
    return _euclidean_norm([F.greatest(*_extents(axis)) for axis in AXES])


def position(location: Column) -> Column:
    """Return non-negative 3D coordinates, in metres from a corner of the Earth's bounding box."""
    lat = F.radians(location["latitude"])
    lon = F.radians(location["longitude"])
    unit = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return _build_vector(lambda axis: (unit[axis] + 1) * EARTH_RADIUS_M)


def cube_at(point: Column, side: float | Column) -> Column:
    """Return the grid coordinates of the cube with side length `side` that contains `point`."""
    return _build_vector(lambda axis: F.floor(point[axis] / side))


def cube_id(cube: Column, level: int = 0) -> Column:
    """Combine a cube's level and grid coordinates into a single key."""
    return F.concat_ws(":", F.lit(level), *(cube[axis] for axis in AXES))


def _join_neighbouring_cubes(
    left: DataFrame, right: DataFrame, reach: SearchRadius
) -> DataFrame:
    """Join top-level cubes on a coarse grid of blocks, each with a bounded number of cubes.

    A `left` cube is assigned to the block of its low corner. A `right` cube is replicated to every
    block that could contain a neighbour's low corner, so each pair in range matches exactly once.
    """
    side = _BLOCK_SIZE_IN_RADII * reach.chord
    left = left.select("cube").toDF("here")
    right = right.select("cube").toDF("there")
    for axis in AXES:
        lower_bound = F.col("there.low")[axis] - (
            reach.chord + reach.top_side + TOLERANCE_M
        )
        upper_bound = F.col("there.high")[axis] + (reach.chord + TOLERANCE_M)
        blocks = F.sequence(F.floor(lower_bound / side), F.floor(upper_bound / side))
        right = right.withColumn(axis, F.explode(blocks))
        left = left.withColumn(axis, F.floor(F.col("here.low")[axis] / side))
    return left.join(right, list(AXES)).select("here", "there")


def _extents(axis: str) -> tuple[Column, Column]:
    """Return each cube's `high` minus the other's `low`; one is negative if disjoint on `axis`."""
    left, right = F.col("here"), F.col("there")
    return (
        right["high"][axis] - left["low"][axis],
        left["high"][axis] - right["low"][axis],
    )


def _build_vector(component: Callable[[str], Column]) -> Column:
    return F.struct(*(component(axis).alias(axis) for axis in AXES))


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(F.pow(component, 2) for component in components))
