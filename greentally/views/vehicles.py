"""Views of the vehicle registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import recode
from greentally.functions.metrics import share_of_total
from greentally.plans.vehicles.registrations import (
    FUEL_GROUPS,
    filter_city_vehicles,
    read_registrations,
    filter_road_vehicles,
)


def city_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city registrations used to compute fuel shares."""
    return filter_city_vehicles(read_registrations(spark, data_dir)).select(
        "vin", "county", "fuel_type"
    )


def fuel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel code with its count and group; unmapped codes pass through unchanged."""
    code_counts = read_registrations(spark, data_dir).groupBy("fuel_type").count()
    return code_counts.withColumn("fuel_group", recode(F.col("fuel_type"), FUEL_GROUPS))


def vehicles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct road vehicles per county statewide."""
    by_county = filter_road_vehicles(read_registrations(spark, data_dir)).groupBy(
        "county"
    )
    return by_county.agg(F.count_distinct("vin").alias("vehicle_count"))


def county_fuel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of electric and fossil-fuel vehicles in each of the city's counties."""
    by_county_fuel = filter_city_vehicles(read_registrations(spark, data_dir)).groupBy(
        "county", "fuel_group"
    )
    counts = by_county_fuel.agg(F.count_distinct("vin").alias("vehicle_count"))
    return counts.withColumn("pct", share_of_total(F.col("vehicle_count"), "county"))


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registration terms that began in each calendar year."""
    year = F.year("reg_valid_date").alias("year")
    return read_registrations(spark, data_dir).groupBy(year).count()
