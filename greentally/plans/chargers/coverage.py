"""Measure charger coverage of buildings and propose locations for new chargers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.clustering import k_means
from greentally.operators.joins import skew_aware_lookup
from greentally.operators.proximity import (
    filter_outside_radius,
    located,
    find_nearest_within,
)
from greentally.plans.buildings.filings import (
    read_latest_filings,
    get_property_locations,
)
from greentally.plans.chargers.network import read_chargers
from greentally.storage import materialize

WALKING_DISTANCE_M = 500


def building_nearest_charger(
    spark: SparkSession, data_dir: str, *, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return the charger count and the nearest charger within `radius_m` of each property.

    Locations are deduplicated first, so the search runs once per distinct location.
    """
    properties = materialize(
        get_property_locations(read_latest_filings(spark, data_dir))
    )
    chargers = (
        located(read_chargers(spark, data_dir))
        .groupBy("location")
        .agg(F.count("*").alias("weight"), F.min("station_name").alias("name"))
    )
    nearest_chargers = find_nearest_within(
        properties.select("location").distinct(), chargers, radius_m
    )
    return skew_aware_lookup(properties, nearest_chargers, ["location"]).select(
        "property_id",
        F.coalesce("weight", F.lit(0)).alias("n_chargers"),
        "distance_m",
        F.col("name").alias("station_name"),
    )


def charger_siting_centers(
    spark: SparkSession,
    data_dir: str,
    *,
    hubs: int = 20,
    radius_m: float = WALKING_DISTANCE_M,
    longitude_scale: float = 0.75,
) -> DataFrame:
    """Propose charging hubs at the k-means centroids of building locations with no nearby charger.

    `longitude_scale` is the length ratio of a degree of longitude to one of latitude in the city.
    """
    buildings = (
        located(read_latest_filings(spark, data_dir)).select("location").distinct()
    )
    chargers = located(read_chargers(spark, data_dir)).select("location").distinct()
    unserved_locations = filter_outside_radius(buildings, chargers, radius_m)
    return k_means(unserved_locations.select("location.*"), hubs, longitude_scale)
