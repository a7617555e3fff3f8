"""Shared constants, readers and aggregations for the `agency_indicators` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.numbers import to_number
from greentally.functions.periods import FISCAL_YEAR
from greentally.sources.metadata import get_last_complete_year
from greentally.sources.tables import read_table

# IDs of the indicators that are published as named outputs.
LANE_MILES_IDS = (2851, 12319)
PARKING_SPACES_ID = 12393
ELECTRIC_FLEET_ID = 10956

SERIES_KEYS = ("id", "district_id")
SERIES_YEAR_KEYS = (*SERIES_KEYS, "fiscalyear")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly indicator readings."""
    return read_table(spark, data_dir, "agency_indicators")


def read_complete_year_readings(
    spark: SparkSession, data_dir: str, year_end: str = FISCAL_YEAR
) -> DataFrame:
    """Load the readings for years that were complete when the table was last updated."""
    cutoff = get_last_complete_year(spark, data_dir, "agency_indicators", year_end)
    return read_readings(spark, data_dir).filter(F.col("fiscalyear") <= cutoff)


def year_to_date() -> Column:
    """Parse the year-to-date value as a number, returning null for invalid input such as `NA`."""
    return to_number(F.col("acceptedvalueytd"))


def aggregate_yearly_values(
    readings: DataFrame, *keys: str, name: str = "value"
) -> DataFrame:
    """Return the maximum year-to-date value per `keys` and fiscal year, or null if there is none.

    The maximum is used because the last reading of a year is often blank or reset.
    """
    return readings.groupBy(*keys, "fiscalyear").agg(F.max(year_to_date()).alias(name))
