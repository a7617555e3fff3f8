"""Views of the air quality measurements."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.operators.quality import check, check_one_row_per_key, in_range
from greentally.plans.air.latest import read_latest_annual_values
from greentally.plans.air.values import (
    POLLUTANTS,
    VALUE_BOUNDS,
    read_annual_periods,
    filter_district_values,
    filter_pollutant_values,
    read_air_values,
)
from greentally.sources.metadata import read_measure_metadata, with_measure_names
from greentally.sources.tables import read_table


def air_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of indicator, measure and geography type in the data."""
    return (
        read_air_values(spark, data_dir)
        .select("indicator_id", "measure_id", "geo_type")
        .distinct()
    )


def listed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measure metadata entry with the measure's minimum and maximum values."""
    ranges = read_air_values(spark, data_dir).groupBy("measure_id")
    ranges = ranges.agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    return read_measure_metadata(spark, data_dir).join(ranges, "measure_id", "left")


def named_air_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join district values to measure names and units, with one row per matching metadata entry."""
    enriched = with_measure_names(
        filter_district_values(read_air_values(spark, data_dir)), data_dir
    )
    return enriched.select(
        "measure_id", "geo_id", "time_period_id", "value", "measure_name", "unit"
    )


def periods_with_district_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods with at least one district value."""
    period_ids = (
        filter_district_values(read_air_values(spark, data_dir))
        .select("time_period_id")
        .distinct()
    )
    return read_table(spark, data_dir, "air_periods").join(
        period_ids, "time_period_id", "semi"
    )


def newest_pollutant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values for each pollutant's latest annual period, before validation."""
    values = read_latest_annual_values(spark, data_dir, POLLUTANTS)
    return values.select("pollutant", "time_period_id", "year", "geo_id", "value")


def check_air_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-check district values per pollutant over all periods; pollutants with no data fail."""
    values = filter_pollutant_values(read_air_values(spark, data_dir))
    expected = spark.tvf.explode(F.lit(list(POLLUTANTS))).toDF("pollutant")
    rule = replace(
        in_range("value", VALUE_BOUNDS), scope=F.col("measure_id").isNotNull()
    )
    return check(
        values.unionByName(expected, allowMissingColumns=True), rule, by=["pollutant"]
    )


def check_newest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pollutant has exactly one period labelled with its latest year.

    A pollutant with no such period cannot be published. If it has several, only one is published.
    """
    period_keys = filter_pollutant_values(read_air_values(spark, data_dir)).select(
        "pollutant", "time_period_id"
    )
    periods = period_keys.distinct().join(
        read_annual_periods(spark, data_dir), "time_period_id"
    )
    with_latest_year = periods.withColumn(
        "newest", F.max("year").over(Window.partitionBy("pollutant"))
    )
    expected = spark.tvf.explode(F.lit(list(POLLUTANTS))).toDF("pollutant")
    return check_one_row_per_key(
        with_latest_year.filter(F.col("year") == F.col("newest")), expected
    )
