"""Shared constants, readers and filters for jobs on the `air_values` table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.sources.tables import broadcast_if_small, read_table

PollutantIds = Mapping[str, tuple[int, int]]

# The indicator id and measure id of each published pollutant.
POLLUTANTS = {
    "PM25": (2023, 1425),
    "BC": (2024, 1428),
    "NO": (2028, 1436),
    "NO2": (2025, 1431),
    "O3": (2027, 1435),
}
# Type codes for community districts and annual periods.
DISTRICT_GEO_TYPE = "CD"
ANNUAL_TIME_TYPE = "year"
VALUE_BOUNDS = (0, 100)


def read_air_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read air quality values for all measures, geography types and periods."""
    return read_table(spark, data_dir, "air_values")


def read_annual_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `time_period_id` and `year` of each annual period. Ids are not chronological."""
    periods = read_table(spark, data_dir, "air_periods")
    annual_periods = periods.filter(
        (F.col("time_type") == ANNUAL_TIME_TYPE) & F.col("time_period").isNotNull()
    )
    years = annual_periods.select("time_period_id", F.col("time_period").alias("year"))
    return broadcast_if_small(years, data_dir, "air_periods")


def filter_district_values(values: DataFrame) -> DataFrame:
    """Filter to district-level values; other geography types reuse the same ids."""
    return values.filter(F.col("geo_type") == DISTRICT_GEO_TYPE)


def filter_pollutant_values(
    values: DataFrame, pollutants: PollutantIds = POLLUTANTS
) -> DataFrame:
    """Filter to district-level values for `pollutants` and add a `pollutant` name column."""
    indicator = F.col("indicator_id")
    measure = F.col("measure_id")
    name_exprs = [
        F.when((indicator == indicator_id) & (measure == measure_id), name)
        for name, (indicator_id, measure_id) in pollutants.items()
    ]
    candidates = filter_district_values(values).filter(
        measure.isin([m for _, m in pollutants.values()])
    )
    return candidates.withColumn("pollutant", F.coalesce(*name_exprs)).dropna(
        subset="pollutant"
    )


def read_annual_pollutant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annual district-level pollutant values with a non-null `geo_id`, adding `year`."""
    values = filter_pollutant_values(read_air_values(spark, data_dir)).filter(
        F.col("geo_id").isNotNull()
    )
    return values.join(read_annual_periods(spark, data_dir), "time_period_id")


def is_within_bounds() -> Column:
    """Check that `value` is within `VALUE_BOUNDS`; the source encodes missing values as -999."""
    return F.col("value").between(*VALUE_BOUNDS)
