"""Shared helpers for the `vehicles` table, which has one row per vehicle and registration term."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import recode
from greentally.plans.counties import CITY_COUNTIES
from greentally.sources.tables import read_table

# Codes used in the source data for the road vehicle record type and the compared fuel types.
ROAD_VEHICLE_RECORD_TYPE = "VEH"
ELECTRIC = "ELECTRIC"
FUEL_GROUPS = {ELECTRIC: (ELECTRIC,), "GAS_AND_DIESEL": ("GAS", "DIESEL")}
REGISTER_COUNTIES = tuple(county.upper() for county in CITY_COUNTIES)

FuelGroups = Mapping[str, Sequence[str]]


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all registrations, including boats and trailers."""
    return read_table(spark, data_dir, "vehicles")


def is_electric() -> Column:
    """Check whether `fuel_type` exactly matches the electric fuel code."""
    return F.col("fuel_type") == ELECTRIC


def filter_road_vehicles(registrations: DataFrame) -> DataFrame:
    """Filter registrations to road vehicles."""
    return registrations.filter(F.col("record_type") == ROAD_VEHICLE_RECORD_TYPE)


def filter_by_fuel_group(
    registrations: DataFrame, fuel_groups: FuelGroups = FUEL_GROUPS
) -> DataFrame:
    """Filter to road vehicles in one of `fuel_groups` and add a `fuel_group` column."""
    fuel_type = F.col("fuel_type")
    is_in_fuel_group = fuel_type.isin(
        [code for codes in fuel_groups.values() for code in codes]
    )
    filtered = filter_road_vehicles(registrations).filter(is_in_fuel_group)
    return filtered.withColumn("fuel_group", recode(fuel_type, fuel_groups))


def filter_city_vehicles(
    registrations: DataFrame,
    counties: Sequence[str] = REGISTER_COUNTIES,
    fuel_groups: FuelGroups = FUEL_GROUPS,
) -> DataFrame:
    """Filter to registrations in `counties`, then apply `filter_by_fuel_group`."""
    return filter_by_fuel_group(
        registrations.filter(F.col("county").isin(*counties)), fuel_groups
    )
