"""Charger network jobs: the map layer, summary statistics and site clustering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.geo import to_geojson_point
from greentally.functions.metrics import share_of_total
from greentally.operators.proximity import located, assign_sites
from greentally.operators.quality import check, not_empty
from greentally.sinks.publish import Files, LayerOutput, publish_if_valid
from greentally.sources.tables import read_table
from greentally.storage import materialize, resolve_output_folder

LAYER_PROPERTIES = (
    "agency",
    "street",
    "station_name",
    "borough",
    "community_district",
    "type_of_charger",
)


def read_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `chargers` table."""
    return read_table(spark, data_dir, "chargers")


def charger_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files: Files = Files()
) -> DataFrame:
    """Publish chargers with a non-null latitude as a GeoJSON layer, and read the layer back.

    If there are none, the existing layer is left unchanged and an empty DataFrame is returned.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    features = materialize(build_charger_features(read_chargers(spark, data_dir)))
    layer = LayerOutput("charger_points", features)
    if publish_if_valid(check(features, not_empty()), [layer], out_dir, files):
        features = layer.read(files.path(spark, out_dir, layer.name), files)
    coordinates = F.col("geometry.coordinates")
    return features.select(
        *LAYER_PROPERTIES, coordinates[0].alias("x"), coordinates[1].alias("y")
    )


def charger_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chargers and plugs by borough and type, including those with missing coordinates."""
    is_missing_coordinates = F.col("latitude").isNull() | F.col("longitude").isNull()
    return (
        read_chargers(spark, data_dir)
        .groupBy("borough", "type_of_charger")
        .agg(
            F.count("*").alias("n_chargers"),
            F.count_if(is_missing_coordinates).alias("n_unmapped"),
            F.count_distinct("agency").alias("n_agencies"),
            _sum_plugs().alias("n_plugs"),
        )
        .withColumn("plug_share", share_of_total(F.col("n_plugs"), "borough"))
    )


def charger_site_clusters(
    spark: SparkSession, data_dir: str, *, link_m: float = 100
) -> DataFrame:
    """Group chargers into sites by single-linkage clustering with distance threshold `link_m`.

    Each site is identified by its southernmost location.
    """
    location_counts = (
        located(read_chargers(spark, data_dir))
        .groupBy("location")
        .agg(F.count("*").alias("n_chargers"), _sum_plugs().alias("n_plugs"))
    )
    by_site = assign_sites(location_counts, link_m).groupBy("site")
    return by_site.agg(
        F.min("location")["latitude"].alias("site_latitude"),
        F.min("location")["longitude"].alias("site_longitude"),
        F.count("*").alias("n_locations"),
        F.sum("n_chargers").alias("n_chargers"),
        F.sum("n_plugs").alias("n_plugs"),
    ).drop("site")


def build_charger_features(chargers: DataFrame) -> DataFrame:
    """Build features for chargers with a latitude. Geometry is null if the longitude is missing."""
    geometry = to_geojson_point(F.col("latitude"), F.col("longitude")).alias("geometry")
    return chargers.filter(F.col("latitude").isNotNull()).select(
        *LAYER_PROPERTIES, geometry
    )


def _sum_plugs() -> Column:
    return F.sum(F.coalesce("no_of_plugs", F.lit(0)))
