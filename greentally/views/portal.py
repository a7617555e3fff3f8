"""Views of the fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.periods import (
    CALENDAR_YEAR,
    FISCAL_YEAR,
    previous_period_end,
    utc_to_local_date,
    to_timestamp,
)
from greentally.plans.portal.records import read_dataset_responses, read_responses
from greentally.sources.responses import (
    get_declared_schema,
    parse_declared_types,
    parse_raw_records,
    is_successful,
    parse_typed_records,
)
from greentally.sources.tables import read_table


def dataset_as_declared(
    spark: SparkSession, data_dir: str, *, dataset: str = "agency_indicators"
) -> DataFrame:
    """Parse a dataset's fetched records using the latest schema declared by the portal."""
    responses = read_dataset_responses(spark, data_dir, dataset)
    records = parse_typed_records(responses, get_declared_schema(responses))
    return records.drop("n_junk", "response_id", "fetched_at")


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each dataset as stale if the portal has updated it since its last successful fetch.

    A dataset whose fetches have all failed is also stale.
    """
    by_dataset = read_responses(spark, data_dir).groupBy("dataset")
    updated_at = to_timestamp(F.col("data_updated_at"))
    is_stale = F.isnull("fetched_at") | (F.col("updated_at") > F.col("fetched_at"))
    return (
        by_dataset.agg(
            F.max(F.when(is_successful(), F.col("fetched_at"))).alias("fetched_at")
        )
        .join(read_table(spark, data_dir, "dataset_metadata"), "dataset", "left")
        .select("dataset", "collection", "fetched_at", updated_at.alias("updated_at"))
        .withColumn("is_stale", is_stale)
    )


def declared_field_type(
    spark: SparkSession, data_dir: str, *, field: str = "zip"
) -> DataFrame:
    """Return the type each response declares for `field`, or null if it is undeclared."""
    field_type = F.try_element_at(parse_declared_types(), F.lit(field)).alias(
        "declared_type"
    )
    return read_responses(spark, data_dir).select("response_id", "dataset", field_type)


def solar_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each solar record's raw update time with its parsed UTC timestamp."""
    records = parse_raw_records(
        read_dataset_responses(spark, data_dir, "solar_projects"), ["updated_at"]
    )
    return records.withColumn("updated_at_utc", to_timestamp(F.col("updated_at")))


def fetches_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and failed requests per day in the city's time zone."""
    by_day = read_responses(spark, data_dir).groupBy(
        utc_to_local_date(F.col("fetched_at")).alias("day")
    )
    return by_day.agg(
        F.count("*").alias("n_requests"), F.count_if(~is_successful()).alias("n_failed")
    )


def extract_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last calendar and fiscal year-end dates before each extract started."""
    start_date = utc_to_local_date(F.min("fetched_at"))
    by_extract = read_responses(spark, data_dir).groupBy("extract_id", "dataset")
    return by_extract.agg(
        previous_period_end(start_date, CALENDAR_YEAR).alias("calendar_year_end"),
        previous_period_end(start_date, FISCAL_YEAR).alias("fiscal_year_end"),
    )
