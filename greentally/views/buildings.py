"""Views of the building filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import format_year_range
from greentally.operators.selection import (
    ascending,
    descending,
    global_max,
    sort_skew_safe,
)
from greentally.plans.buildings.filings import (
    GRADE_THRESHOLDS,
    PROPERTY_YEAR_KEY,
    UNGRADED,
    USE_TYPE_COLUMN,
    score_to_grade,
    read_latest_filings,
    read_filings,
    filter_scored_filings,
)
from greentally.plans.buildings.grades import get_top_scoring_filings
from greentally.sources.tables import read_table

# Display names for filing columns in the map pop-up.
DISPLAY_NAMES = {
    "energy_star_score": "ENERGY_STAR_Score",
    "address_1": "Address",
    "city": "City",
    USE_TYPE_COLUMN: "Largest_Property_Use_Type",
}


def filings_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings with columns renamed for display on the map."""
    filings = read_filings(spark, data_dir).select(*PROPERTY_YEAR_KEY, *DISPLAY_NAMES)
    return filings.withColumnsRenamed(DISPLAY_NAMES)


def filings_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings without the free-text notes, which can be long and contain personal data."""
    return read_filings(spark, data_dir).drop("notes")


def latest_year_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all filings for the latest report year, before deduplication by property."""
    return read_latest_filings(spark, data_dir).select(
        *PROPERTY_YEAR_KEY, "energy_star_score", "address_1"
    )


def stated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw score string of each filing that reports one, including invalid values."""
    return filter_scored_filings(read_filings(spark, data_dir)).select(
        *PROPERTY_YEAR_KEY, "energy_star_score"
    )


def graded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and grade of each filing that reports a score."""
    filings = filter_scored_filings(read_filings(spark, data_dir))
    return filings.select(
        *PROPERTY_YEAR_KEY,
        "score",
        score_to_grade(F.col("score")).alias("energy_rating"),
    )


def filings_best_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return graded filings sorted by property, then by descending score and report year."""
    sort_order = ascending("property_id") + descending("score", "report_year")
    return sort_skew_safe(graded_filings(spark, data_dir), sort_order)


def best_filing_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's highest-scoring filing across all years."""
    return get_top_scoring_filings(read_filings(spark, data_dir))


def filed_grades_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per report year, pivoted by grade."""
    by_year = graded_filings(spark, data_dir).groupBy("report_year")
    return by_year.pivot("energy_rating", [*GRADE_THRESHOLDS, UNGRADED]).count()


def newest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report year and submission time across all filings."""
    return read_filings(spark, data_dir).agg(
        F.max("report_year").alias("report_year"),
        F.max("submitted_at").alias("submitted_at"),
    )


def building_use_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per non-null building use type."""
    return (
        read_filings(spark, data_dir)
        .dropna(subset=USE_TYPE_COLUMN)
        .groupBy(USE_TYPE_COLUMN)
        .count()
    )


def property_filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in years between each property's last filing and the latest report year."""
    filings = read_filings(spark, data_dir)
    last_years = filings.groupBy("property_id").agg(
        F.max("report_year").alias("last_year")
    )
    return last_years.withColumn(
        "years_behind", global_max(filings, "report_year") - F.col("last_year")
    )


def property_filing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's report year range and latest submission time as strings."""
    filings = read_filings(spark, data_dir).dropna(subset="report_year")
    last_submitted = F.max("submitted_at").cast("string")
    return filings.groupBy("property_id").agg(
        format_year_range(F.min("report_year"), F.max("report_year")).alias("years"),
        F.replace(last_submitted, F.lit(" "), F.lit("T")).alias("last_submitted"),
    )


def district_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare filing and tonnage row counts per district to find IDs missing from either table."""

    def count_by_district(table: str) -> DataFrame:
        district_rows = read_table(spark, data_dir, table).dropna(subset="district_id")
        return district_rows.groupBy("district_id").agg(
            F.count("*").alias(f"{table}_rows")
        )

    return count_by_district("building_scores").join(
        count_by_district("tonnage"), "district_id", "full"
    )
