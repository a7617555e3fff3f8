"""Parse records from stored portal responses."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from greentally.functions.json_text import json_integer, json_number, json_string
from greentally.session import run_concurrently
from greentally.sinks.folders import set_aside
from greentally.sources.json_documents import parse_table_document
from greentally.sources.responses import (
    RECORD_KEY,
    is_untyped,
    latest_usable,
    explode_records,
    parse_raw_records,
    is_successful,
    typed_values,
    unusable,
)
from greentally.sources.tables import read_table
from greentally.storage import output_path

log = logging.getLogger(__name__)

# Air quality datasets are named `air_<indicator id>`. Each is a single, unpaginated JSON document.
AIR_PREFIX = "air_"
# JSON key and parser for each column of an air quality document.
AIR_FIELDS = {
    "measure_id": ("MeasureID", json_integer),
    "geo_type": ("GeoType", json_string),
    "geo_id": ("GeoID", json_integer),
    "time_period_id": ("TimePeriodID", json_integer),
    "value": ("Value", json_number),
}
CHARGER_FIELDS = (
    "station_name",
    "no_of_plugs",
    "latitude",
    "longitude",
    "is_public",
    "location",
)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch log, which has one row per response."""
    return read_table(spark, data_dir, "portal_pages")


def read_dataset_responses(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    """Read the logged responses for one dataset."""
    return read_responses(spark, data_dir).filter(F.col("dataset") == dataset)


def is_air_document() -> Column:
    """Return whether a response belongs to an air quality dataset."""
    return F.col("dataset").startswith(AIR_PREFIX)


def portal_typed_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Parse all paginated datasets into field values, cast to the types each response declares.

    Uses `responses` if given (e.g. newly fetched pages), otherwise the stored fetch log. Failed
    and malformed responses are quarantined, and a warning is logged if any pages declare no types.
    """
    responses = read_responses(spark, data_dir) if responses is None else responses
    paginated = responses.filter(~is_air_document())
    observation = Observation()
    observed = paginated.observe(
        observation, F.count_if(is_successful() & is_untyped()).alias("untyped")
    )
    quarantine_path = output_path(spark, out_dir, "rejected_responses")
    tasks = [
        partial(typed_values, paginated),
        partial(set_aside, unusable(observed), quarantine_path),
    ]
    values, _ = run_concurrently(spark, tasks)
    if n_untyped := observation.get["untyped"]:
        log.warning(
            "%d responses declare no types, so their values stay text", n_untyped
        )
    return values


def portal_raw_records(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "chargers",
    fields: Sequence[str] = CHARGER_FIELDS,
) -> DataFrame:
    """Read a dataset's records without casting, preserving the raw values."""
    return parse_raw_records(read_dataset_responses(spark, data_dir, dataset), fields)


def air_json_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse row- or column-oriented air quality documents into one table tagged by dataset.

    Failed and malformed documents are quarantined.
    """
    documents = read_responses(spark, data_dir).filter(is_air_document())
    rejected = unusable(documents, lambda body: parse_table_document(body, {}))
    set_aside(rejected, output_path(spark, out_dir, "rejected_air_documents"))
    return parse_air_records(documents)


def parse_air_records(documents: DataFrame) -> DataFrame:
    """Return one row per record from the latest usable response for each air quality document."""
    parsed = latest_usable(
        documents, lambda body: parse_table_document(body, AIR_FIELDS)
    )
    return explode_records(parsed).select(*RECORD_KEY, "dataset", "record.*")
