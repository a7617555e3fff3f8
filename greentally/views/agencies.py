"""Views of the agencies' monthly readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.periods import fiscal_year
from greentally.operators.selection import ascending, sort_skew_safe
from greentally.plans.agencies.readings import (
    LANE_MILES_IDS,
    PARKING_SPACES_ID,
    SERIES_KEYS,
    read_complete_year_readings,
    read_readings,
    year_to_date,
    aggregate_yearly_values,
)
from greentally.plans.agencies.yearly import (
    PARKING_SPACES_BOUNDS,
    check_recent_years,
    read_indicator_series,
)


def indicator_readings(
    spark: SparkSession, data_dir: str, *, indicator_id: int = PARKING_SPACES_ID
) -> DataFrame:
    """Return all readings for one indicator."""
    return read_readings(spark, data_dir).filter(F.col("id") == indicator_id)


def closed_year_readings(
    spark: SparkSession, data_dir: str, *, first_year: int = 2019
) -> DataFrame:
    """Return readings from `first_year` through the last complete fiscal year."""
    return read_complete_year_readings(spark, data_dir).filter(
        F.col("fiscalyear") >= first_year
    )


def ytd_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw year-to-date string with its parsed numeric value."""
    readings = read_readings(spark, data_dir)
    return readings.select(
        *SERIES_KEYS, "valuedate", "acceptedvalueytd", year_to_date().alias("ytd")
    )


def readings_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings sorted by series, then by ascending date."""
    return sort_skew_safe(
        read_readings(spark, data_dir), ascending(*SERIES_KEYS, "valuedate")
    )


def indicator_year_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's value per fiscal year, including the year in progress."""
    return aggregate_yearly_values(
        read_readings(spark, data_dir).dropna(subset=["id", "fiscalyear"]), "id"
    )


def lane_miles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum lane miles per fiscal year and label to find miles excluded due to misspelt labels."""
    lane_readings = read_readings(spark, data_dir).filter(
        F.col("id").isin(*LANE_MILES_IDS)
    )
    return lane_readings.groupBy("fiscalyear", "indicator").agg(
        F.sum("acceptedvalue").alias("miles")
    )


def reading_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by reported fiscal year and the fiscal year derived from `valuedate`."""
    derived_year = fiscal_year(F.col("valuedate")).alias("fiscal_year_of_date")
    return read_readings(spark, data_dir).groupBy("fiscalyear", derived_year).count()


def check_recent_parking_years(
    spark: SparkSession, data_dir: str, *, years: int = 3
) -> DataFrame:
    """Validate the latest complete years of bicycle parking data without publishing."""
    series = read_indicator_series(spark, data_dir, PARKING_SPACES_ID, "spaces")
    return check_recent_years(series, PARKING_SPACES_BOUNDS, years)
