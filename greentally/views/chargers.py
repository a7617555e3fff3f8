"""Views of the chargers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.geo import BoundingBox, to_geojson_point, within_box
from greentally.operators.proximity import located
from greentally.operators.quality import check, not_empty
from greentally.operators.reshape import union_tagged
from greentally.plans.buildings.filings import read_latest_filings
from greentally.plans.buildings.maps import CITY_VIEWPORT
from greentally.plans.chargers.network import build_charger_features, read_chargers


def charger_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charger's name, address and owning agency."""
    return read_chargers(spark, data_dir).select(
        "station_name", "street", "borough", "agency"
    )


def geocoded_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chargers included in the map layer: those with a non-null latitude."""
    return read_chargers(spark, data_dir).filter(F.col("latitude").isNotNull())


def chargers_within_box(
    spark: SparkSession, data_dir: str, *, box: BoundingBox = CITY_VIEWPORT
) -> DataFrame:
    """Return the chargers within a bounding box."""
    in_bounds = within_box(F.col("latitude"), F.col("longitude"), box)
    return read_chargers(spark, data_dir).filter(in_bounds)


def charger_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charger's flattened GeoJSON geometry, null if either coordinate is null."""
    geometry = to_geojson_point(F.col("latitude"), F.col("longitude"))
    x, y = (
        geometry["coordinates"][index].alias(name) for index, name in enumerate("xy")
    )
    geometry_type = geometry["type"].alias("type")
    return read_chargers(spark, data_dir).select("station_name", geometry_type, x, y)


def charger_district_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chargers per raw district string and add the parsed district ID."""
    district_counts = (
        read_chargers(spark, data_dir).groupBy("community_district").count()
    )
    return district_counts.withColumn(
        "district_id", F.col("community_district").try_cast("bigint")
    )


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union chargers and latest-year building filings with valid coordinates, tagged by layer."""

    def select_points(df: DataFrame, label_column: str) -> DataFrame:
        return located(df).select(
            F.col(label_column).alias("label"), "latitude", "longitude"
        )

    layers = {
        "chargers": select_points(read_chargers(spark, data_dir), "station_name"),
        "buildings": select_points(read_latest_filings(spark, data_dir), "address_1"),
    }
    return union_tagged(layers, "layer")


def check_charger_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the charger layer is not empty, without publishing it."""
    return check(build_charger_features(read_chargers(spark, data_dir)), not_empty())
