"""Audit the fetch log for schema drift, suspicious extract sizes and missing pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.json_text import parse_string_array, zip_to_map
from greentally.operators.batches import replicate_rows
from greentally.plans.portal.records import is_air_document, read_responses
from greentally.sources.responses import (
    HTTP_OK,
    bare_records,
    is_complete,
    is_untyped,
    is_successful,
)
from greentally.sources.tables import read_table

# Row counts at which a portal truncates results: its default limit and a common explicit limit.
ROW_CAPS = (1_000, 1_000_000)

_EXTRACT_KEY = ("extract_id", "dataset")


def portal_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each dataset declared each field and type, to detect new columns and type changes.

    Responses are first aggregated by distinct header pair, so each pair is parsed only once.
    """
    headers = (
        read_responses(spark, data_dir)
        .filter(is_successful())
        .groupBy("dataset", "fields_header", "types_header")
        .agg(
            F.count("*").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max(F.struct("fetched_at", "response_id")).alias("last"),
        )
    )
    fields, types = F.col("fields"), F.col("types")
    type_by_field = zip_to_map(F.slice(fields, 1, F.array_size(types)), types)
    # Keep a response that declares no fields as a null-field row, because it may be the latest.
    grouped_fields = (
        headers.withColumn("fields", parse_string_array(F.col("fields_header")))
        .withColumn("types", parse_string_array(F.col("types_header")))
        .dropna(subset=["fields", "types"])
        .select("*", F.explode_outer(type_by_field).alias("field", "declared_type"))
        .groupBy("dataset", "field", "declared_type")
    )
    latest_response = F.max("last")
    field_window = Window.partitionBy("dataset", "field")
    return grouped_fields.agg(
        F.sum("n_responses").alias("n_responses"),
        F.min("first_seen").alias("first_seen"),
        latest_response["fetched_at"].alias("last_seen"),
        (
            latest_response
            == F.max(latest_response).over(Window.partitionBy("dataset"))
        ).alias("is_current"),
        (F.count("declared_type").over(field_window) > 1).alias("type_changed"),
    ).dropna(subset="field")


def extract_size_warnings(
    spark: SparkSession, data_dir: str, *, row_caps: Sequence[int] = ROW_CAPS
) -> DataFrame:
    """Flag extracts that failed, are empty or untyped, or whose row count equals a row cap."""
    n_records = F.col("n_records")
    usable_response_id = F.when(n_records.isNotNull(), F.col("response_id"))
    warning = (
        F.when(F.col("n_pages") == 0, "failed")
        .when(n_records == 0, "empty")
        .when(n_records.isin(*row_caps), "truncated")
        .otherwise("none")
    )
    extracts = (
        read_responses(spark, data_dir)
        .filter(~is_air_document())
        .withColumn(
            "n_records",
            F.when(is_successful(), F.array_size(bare_records(F.col("body")))),
        )
        .groupBy(*_EXTRACT_KEY, "page_no")
        .agg(
            F.max_by(n_records, usable_response_id).alias("n_records"),
            F.max_by(is_untyped(), usable_response_id).alias("untyped"),
        )
        .groupBy(*_EXTRACT_KEY)
        .agg(
            F.count(n_records).alias("n_pages"),
            F.coalesce(F.sum(n_records), F.lit(0)).alias("n_records"),
            (F.count_if("untyped") > 0).alias("untyped"),
        )
        .select(
            *_EXTRACT_KEY, "n_pages", "n_records", warning.alias("warning"), "untyped"
        )
    )
    with_metadata = extracts.join(
        read_table(spark, data_dir, "dataset_metadata"), "dataset", "left"
    )
    return with_metadata.select(*extracts.columns, "collection", "data_updated_at")


def portal_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected pages that still need to be fetched, with the reason for each."""
    return find_pages_to_refetch(read_responses(spark, data_dir))


def find_pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Return the expected pages that have no complete, successful response."""
    page_counts = responses.groupBy(*_EXTRACT_KEY).agg(
        F.max("page_count").alias("planned")
    )
    expected_pages = replicate_rows(page_counts, F.col("planned"), "page_no")
    is_done = is_complete().alias("done")
    attempts = responses.select(
        *_EXTRACT_KEY, "page_no", "response_id", "status", is_done
    )
    reason = (
        F.when(F.col("attempts") == 0, "missing")
        .when(F.col("last_status") == HTTP_OK, "bad_body")
        .otherwise("http_error")
    )
    return (
        expected_pages.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*_EXTRACT_KEY, "page_no")
        .agg(
            F.count("response_id").alias("attempts"),
            F.max_by("status", "response_id").alias("last_status"),
            ((F.count("planned") > 0) & (F.count_if("done") == 0)).alias("is_due"),
        )
        .filter("is_due")
        .select(
            *_EXTRACT_KEY, "page_no", "attempts", "last_status", reason.alias("reason")
        )
    )
