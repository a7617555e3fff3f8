"""Prepare building filings for maps: viewport filtering, tiling and sampling for low zoom."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.geo import (
    WORLD_BOUNDS,
    BoundingBox,
    to_geojson_point,
    within_box,
)
from greentally.operators.selection import top_n_per_key
from greentally.plans.buildings.filings import (
    read_latest_filings,
    get_property_locations,
    read_filings,
)
from greentally.sinks.folders import replace_table, replacing
from greentally.sinks.geojson import read_geojson, write_feature_collections
from greentally.storage import output_path

CITY_VIEWPORT = BoundingBox(south=40.51, west=-74.24, north=40.92, east=-73.70)


def buildings_within_box(
    spark: SparkSession, data_dir: str, *, box: BoundingBox = CITY_VIEWPORT
) -> DataFrame:
    """Return the filings from all years that fall inside a bounding box."""
    is_in_box = within_box(F.col("latitude"), F.col("longitude"), box)
    output_columns = ("property_id", "report_year", "energy_star_score", "address_1")
    return (
        read_filings(spark, data_dir)
        .filter(is_in_box)
        .select(*output_columns, "latitude", "longitude")
    )


def building_geojson_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tiles_per_degree: int = 4,
) -> DataFrame:
    """Publish the latest filings as one FeatureCollection per map tile, plus a tile index.

    The index is built from the written files, so it matches what a map will load.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    tile_columns = ["tile_x", "tile_y"]
    features = (
        read_latest_filings(spark, data_dir)
        .filter(within_box(latitude, longitude, WORLD_BOUNDS))
        .select(
            F.floor(longitude * tiles_per_degree).alias("tile_x"),
            F.floor(latitude * tiles_per_degree).alias("tile_y"),
            to_geojson_point(latitude, longitude).alias("geometry"),
            "property_id",
            "energy_star_score",
            "address_1",
        )
    )
    path = output_path(spark, out_dir, "building_tiles")
    with replacing(spark, path) as staging_path:
        write_feature_collections(features, staging_path, "tile.geojson", tile_columns)

    x, y = (F.col("geometry.coordinates")[i] for i in (0, 1))
    written_features = read_geojson(spark, path, features.schema, tile_columns)
    index = written_features.groupBy(*tile_columns).agg(
        F.count("*").alias("n_features"),
        F.count_distinct("property_id").alias("n_properties"),
        F.min(x).alias("west"),
        F.max(x).alias("east"),
        F.min(y).alias("south"),
        F.max(y).alias("north"),
    )
    return replace_table(index, f"{path}_index")


def building_map_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    per_cell: int = 5,
    cells_per_degree: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `per_cell` properties per grid cell, weighted by how many each represents.

    Sampling uses a hash of the property id, so the selected points are stable across refreshes.
    """
    cell_columns = ["cell_x", "cell_y"]
    properties = get_property_locations(read_latest_filings(spark, data_dir)).select(
        F.floor(F.col("location.longitude") * cells_per_degree).alias("cell_x"),
        F.floor(F.col("location.latitude") * cells_per_degree).alias("cell_y"),
        "property_id",
    )
    cell_counts = properties.groupBy(*cell_columns).agg(
        F.count("*").alias("cell_properties")
    )
    hash_order = [F.xxhash64(F.lit(seed), "property_id"), F.col("property_id")]
    sample = top_n_per_key(properties, cell_columns, hash_order, per_cell, "slot")
    weight = F.col("cell_properties") / F.least("cell_properties", F.lit(per_cell))
    return sample.join(cell_counts, cell_columns).select(
        *cell_columns, "slot", "property_id", "cell_properties", weight.alias("weight")
    )
