"""Approximate distinct vehicle counts from stored HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.plans.vehicles.registrations import (
    read_registrations,
    filter_road_vehicles,
)
from greentally.session import default_settings
from greentally.sinks.folders import replace_table
from greentally.storage import output_path

# 2**13 registers: at most 8 KB per sketch, and a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13

_GROUP_KEY = ("fuel_type", "zip")
# By default Spark falls back to sort-based aggregation above 128 groups per task. At this higher
# threshold, a task's sketches take at most 128 MB.
_HASH_AGGREGATE_CONFIG = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}


def approx_vehicle_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a VIN sketch per fuel type and zip, then estimate counts from the stored sketches."""
    sketches = vehicle_sketches(read_registrations(spark, data_dir))
    with default_settings(spark, _HASH_AGGREGATE_CONFIG):
        stored_sketches = replace_table(
            sketches, output_path(spark, out_dir, "vehicle_sketches")
        )
    return roll_up_sketches(stored_sketches)


def vehicle_sketches(registrations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of road vehicle VINs and a row count per fuel type and zip."""
    # VINs are hashed first, because a sketch would ignore the empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("vin"), HLL_LG_CONFIG_K)
    rows_with_vin = filter_road_vehicles(registrations).filter(F.col("vin").isNotNull())
    return rows_with_vin.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate vehicle counts overall (`level` 0), by fuel type (1) and by fuel type and zip (2).

    The input may be a union of sketches from several loads; each vehicle is still counted once.
    """
    subtotals = sketches.rollup(*_GROUP_KEY).agg(
        (len(_GROUP_KEY) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_vehicles"),
    )
    return subtotals.select("level", *_GROUP_KEY, "n_rows", "approx_vehicles")
