"""Group properties that file separately into campuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.graph import find_roots
from greentally.operators.joins import skew_aware_lookup
from greentally.operators.selection import ascending, first_row_per_key, descending
from greentally.plans.buildings.filings import (
    last_submitted,
    read_latest_filings,
    filter_metered_filings,
    read_filings,
)
from greentally.storage import materialize


def building_campus_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each property's root in the parent hierarchy and count properties per campus.

    Uses the parent from the latest report year that has one. A property whose ancestor chain
    reaches a cycle is flagged as `looped` and belongs to no campus.
    """
    filings = read_filings(spark, data_dir).withColumnsRenamed(
        {"property_id": "node", "parent_property_id": "parent"}
    )
    candidate_edges = filings.filter(F.col("parent") != F.col("node"))
    edges = first_row_per_key(
        candidate_edges, ["node"], descending("report_year") + ascending("parent")
    )
    node_roots = find_roots(edges).withColumn("looped", F.col("root").isNull())

    is_root = F.col("looped").isNull()
    properties = materialize(
        filings.select("node")
        .dropna()
        .distinct()
        .join(node_roots, "node", "left")
        .select(
            F.col("node").alias("property_id"),
            F.when(is_root, F.col("node")).otherwise(F.col("root")).alias("root_id"),
            F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
            F.coalesce("looped", F.lit(False)).alias("looped"),
        )
    )
    campus_size = F.nullif(F.count("root_id"), F.lit(0)).alias("campus_properties")
    with_campus_size = skew_aware_lookup(
        properties, properties.groupBy("root_id").agg(campus_size), ["root_id"]
    )
    return with_campus_size.select(
        "property_id", "root_id", "depth", "campus_properties", "looped"
    )


def campus_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate floor area, energy use and intensity per campus for the latest report year.

    Uses each property's latest filing with a positive intensity and floor area. Intensity is
    weighted by floor area, so a small plant room does not outweigh the buildings that it serves.
    """
    filings = last_submitted(
        filter_metered_filings(read_latest_filings(spark, data_dir))
    )
    area = F.sum("gross_floor_area")
    energy = F.sum(F.col("site_eui") * F.col("gross_floor_area"))
    return (
        filings.join(
            building_campus_roots(spark, data_dir).filter("NOT looped"), "property_id"
        )
        .groupBy("root_id")
        .agg(
            F.count("*").alias("n_properties"),
            area.alias("floor_area"),
            energy.alias("energy_use"),
            (energy / area).alias("site_eui"),
        )
    )
