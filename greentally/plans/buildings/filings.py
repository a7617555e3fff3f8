"""Shared constants, readers and transformations for jobs on the `building_scores` table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import bucketize
from greentally.functions.numbers import to_number
from greentally.operators.proximity import located
from greentally.operators.selection import (
    ascending,
    first_row_per_key,
    descending,
    latest_snapshot,
)
from greentally.sources.tables import read_table

# Sentinel score for buildings that the scoring scheme does not cover.
NOT_AVAILABLE = "Not Available"
# The minimum score for each energy grade, and the label for ungraded scores.
GRADE_THRESHOLDS = {"A": 85, "B": 70, "C": 55, "D": 0}
UNGRADED = "na"
SCORE_RANGE = (0, 100)

PROPERTY_YEAR_KEY = ("property_id", "report_year")
USE_TYPE_COLUMN = "largest_property_use_type"


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all filings. A property can have multiple filings per report year."""
    return read_table(spark, data_dir, "building_scores")


def read_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filings for the latest report year in the table."""
    return latest_snapshot(read_filings(spark, data_dir), "report_year")


def filter_scored_filings(filings: DataFrame) -> DataFrame:
    """Filter to filings that report a score and add a numeric `score` (null if unparseable)."""
    raw_score = F.col("energy_star_score")
    return filings.filter(raw_score != NOT_AVAILABLE).withColumn(
        "score", to_number(raw_score)
    )


def filter_scored_property_years(filings: DataFrame) -> DataFrame:
    """Apply `filter_scored_filings` and drop rows with a null property id or report year."""
    return filter_scored_filings(filings).dropna(subset=PROPERTY_YEAR_KEY)


def parse_valid_score() -> Column:
    """Parse a filing's score, returning null if it is non-numeric or outside `SCORE_RANGE`."""
    score = to_number(F.col("energy_star_score"))
    return F.when(score.between(*SCORE_RANGE), score)


def score_to_grade(
    score: Column, thresholds: Mapping[str, float] = GRADE_THRESHOLDS
) -> Column:
    """Map `score` to its energy grade."""
    return bucketize(score, thresholds, UNGRADED)


def filter_metered_filings(filings: DataFrame) -> DataFrame:
    """Filter to filings with a property id and a positive energy intensity and floor area."""
    has_measurements = (F.col("site_eui") > 0) & (F.col("gross_floor_area") > 0)
    return filings.filter(F.col("property_id").isNotNull() & has_measurements)


def last_submitted(filings: DataFrame) -> DataFrame:
    """Deduplicate to the latest filing per property, breaking ties by the lowest column values."""
    tiebreakers = ascending(
        "site_eui", "gross_floor_area", "district_id", USE_TYPE_COLUMN
    )
    return first_row_per_key(
        filings, ["property_id"], descending("submitted_at") + tiebreakers
    )


def get_property_locations(filings: DataFrame) -> DataFrame:
    """Return one `location` per property, choosing the southernmost and then the westernmost."""
    by_property = located(filings).dropna(subset="property_id").groupBy("property_id")
    return by_property.agg(F.min("location").alias("location"))
