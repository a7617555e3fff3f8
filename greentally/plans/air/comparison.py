"""Air quality comparisons across pollutants and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.metrics import relative_change
from greentally.plans.air.values import (
    POLLUTANTS,
    read_annual_pollutant_values,
    is_within_bounds,
)


def air_pollutants_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the in-range values per district and year, pivoted to one column per pollutant."""
    valid_value = F.when(is_within_bounds(), F.col("value"))
    means = [
        F.avg(F.when(F.col("pollutant") == name, valid_value)).alias(name.lower())
        for name in POLLUTANTS
    ]
    return (
        read_annual_pollutant_values(spark, data_dir)
        .groupBy("geo_id", "year")
        .agg(*means)
    )


def air_change_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change per district and pollutant from its first to its latest year."""
    change = relative_change(F.col("last_value"), F.col("first_value"))
    return (
        read_annual_pollutant_values(spark, data_dir)
        .filter(is_within_bounds())
        .groupBy("pollutant", "geo_id", "year")
        .agg(F.avg("value").alias("mean"))
        .groupBy("pollutant", "geo_id")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("mean", "year").alias("first_value"),
            F.max_by("mean", "year").alias("last_value"),
            F.count("*").alias("n_years"),
        )
        .withColumn("pct_change", F.when(F.col("n_years") > 1, change))
    )
