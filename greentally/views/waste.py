"""Views of the tonnage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.periods import to_month
from greentally.operators.quality import Rule, check
from greentally.operators.reshape import find_columns_containing
from greentally.operators.selection import top_n_by_keys
from greentally.plans.waste.tonnage import (
    WASTE_STREAM_COLUMNS,
    read_district_reports,
    diversion_rate,
    read_reports,
)
from greentally.sources.tables import read_table

_REPORT = ("month", "borough", "district_id")


def report_diversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diverted tons, collected tons and diversion rate for each report."""
    reports = read_reports(spark, data_dir).select(*_REPORT, "diverted", "collected")
    return reports.withColumn("diversion_rate", F.try_divide("diverted", "collected"))


def organics_tonnage(
    spark: SparkSession, data_dir: str, *, like: str = "organic"
) -> DataFrame:
    """Select the report keys and the waste stream columns whose names contain `like`."""
    tonnage = read_table(spark, data_dir, "tonnage")
    return tonnage.select(
        *_REPORT, *find_columns_containing(tonnage.select(*WASTE_STREAM_COLUMNS), like)
    )


def zero_filled_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with null (out-of-season) waste streams filled with zero, as in the totals."""
    return read_table(spark, data_dir, "tonnage").fillna(
        0.0, subset=WASTE_STREAM_COLUMNS
    )


def tonnage_by_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per report and waste stream for charting, keeping null values."""
    return read_table(spark, data_dir, "tonnage").unpivot(
        _REPORT, WASTE_STREAM_COLUMNS, "stream", "tons"
    )


def last_tonnage_reports(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the latest `count` reports by `reported_at`."""
    reports = read_table(spark, data_dir, "tonnage").select(
        "reported_at", *_REPORT, *WASTE_STREAM_COLUMNS
    )
    return top_n_by_keys(reports, reports.columns, count)


def month_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw month string with its count and parsed month."""
    month_counts = read_table(spark, data_dir, "tonnage").groupBy("month").count()
    return month_counts.withColumn("month_start", to_month(F.col("month")))


def monthly_borough_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each waste stream per month and borough."""
    by_month_borough = read_reports(spark, data_dir).groupBy("month_start", "borough")
    return by_month_borough.agg(
        *(F.sum(stream).alias(stream) for stream in WASTE_STREAM_COLUMNS)
    )


def yearly_borough_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum diverted and collected tons (the diversion rate inputs) per fiscal year and borough."""
    by_year_borough = read_reports(spark, data_dir).groupBy("fy", "borough")
    return by_year_borough.agg(
        F.sum("diverted").alias("diverted"), F.sum("collected").alias("collected")
    )


def citywide_diversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citywide diversion rate per fiscal year, including the year in progress."""
    return (
        read_reports(spark, data_dir)
        .groupBy("fy")
        .agg(diversion_rate().alias("diversion_rate"))
    )


def check_district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every district's monthly diversion rate is strictly between 0 and 1."""
    by_district_month = read_district_reports(spark, data_dir).groupBy(
        "district_id", "month_start"
    )
    rates = by_district_month.agg(diversion_rate().alias("rate"))
    rate = F.col("rate")
    return check(
        rates, Rule("rate_above_zero", rate > 0), Rule("rate_below_one", rate < 1)
    )
