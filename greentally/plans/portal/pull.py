"""Ingest portal data into the data directory. These are the only jobs that use the network.

A table is replaced only after it has been fetched in full. If the portal requires a token, set it
with the Spark config key `spark.greentally.portal.token`.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greentally import storage
from greentally.functions.json_text import json_integer, json_string, parse_records
from greentally.operators.reshape import create_literal_df, union_all
from greentally.plans.air.values import POLLUTANTS
from greentally.plans.buildings.grades import FILING_DETAIL_COLUMNS
from greentally.plans.chargers.network import LAYER_PROPERTIES
from greentally.plans.portal.records import AIR_FIELDS, read_responses
from greentally.plans.solar.projects import SIZE_KW_COLUMN
from greentally.plans.waste.organics import (
    LARGE_BUILDINGS_COLUMN,
    MEASURES,
    SCHOOLS_COLUMN,
    SMALL_BUILDINGS_COLUMN,
)
from greentally.plans.waste.tonnage import WASTE_STREAM_COLUMNS
from greentally.sinks.folders import replacing
from greentally.sources.json_documents import DocumentFields, parse_table_document
from greentally.sources.portal import (
    Extract,
    IncompleteExtractError,
    count_rows,
    fetch_document,
    fetch_pages,
    fetch_update_time,
    build_table_from_pages,
)
from greentally.sources.responses import get_declared_schema
from greentally.sources.tables import SCHEMAS, read_table, get_table_path
from greentally.sources.web import HttpClient

log = logging.getLogger(__name__)

TOKEN_CONFIG_KEY = "spark.greentally.portal.token"

# Source portal and portal table ID for each raw table.
PORTAL_TABLES = {
    "agency_indicators": ("city", "rbed-zzin"),
    "building_scores": ("city", "5zyy-y8am"),
    "chargers": ("city", "fc53-9hrv"),
    "ghg_inventory": ("city", "wq7q-htne"),
    "organics": ("city", "tiyn-ajjm"),
    "solar_projects": ("state", "wgsj-jt5f"),
    "tonnage": ("city", "ebb7-mvp5"),
    "vehicles": ("state", "w4pv-hbkt"),
}
# SELECT lists for tables with a column that is named differently on the portal.
ALIASED_SELECTS = {
    "organics": f"fiscal_year, {SMALL_BUILDINGS_COLUMN}, {LARGE_BUILDINGS_COLUMN}, {SCHOOLS_COLUMN} AS number_of_schools"
}
# Columns required by published metrics. A table missing any of them is not written.
PUBLISHED_COLUMNS = {
    "agency_indicators": (
        "id",
        "indicator",
        "fiscalyear",
        "acceptedvalue",
        "acceptedvalueytd",
    ),
    "building_scores": (
        "property_id",
        "report_year",
        "energy_star_score",
        *FILING_DETAIL_COLUMNS,
    ),
    "chargers": (*LAYER_PROPERTIES, "latitude", "longitude"),
    "organics": ("fiscal_year", *MEASURES.values()),
    "solar_projects": ("interconnection_date", "county", SIZE_KW_COLUMN),
    "tonnage": ("month", "borough", *WASTE_STREAM_COLUMNS),
    "vehicles": ("vin", "record_type", "county", "fuel_type"),
}

AIR_INDICATOR_IDS = tuple(indicator_id for indicator_id, _ in POLLUTANTS.values())
# JSON keys of the air quality documents that list time periods and measures.
AIR_PERIOD_FIELDS = {
    "time_period_id": ("TimePeriodID", json_integer),
    "time_type": ("TimeType", json_string),
    "time_period": ("TimePeriod", lambda label: label.try_cast("string")),
}
AIR_INDICATOR_SCHEMA = "struct<Measures: array<struct<MeasureID: bigint, MeasureName: string, DisplayType: string>>>"


def pull_all_tables(
    spark: SparkSession,
    data_dir: str,
    client: HttpClient | None = None,
    *,
    city_url: str,
    state_url: str,
    air_url: str,
) -> DataFrame:
    """Fetch all raw tables and return their row counts.

    If a fetch fails, that table keeps its existing rows and gets a null count, and the remaining
    tables are still fetched. Fetches run sequentially because they share the fetch log and the
    portals' rate limits.
    """
    urls = {"city": city_url, "state": state_url}
    pull_fns = {
        dataset: partial(
            pull_table,
            dataset=dataset,
            portal_url=urls[collection],
            table_id=table_id,
            collection=collection,
            select=ALIASED_SELECTS.get(dataset, "*"),
        )
        for dataset, (collection, table_id) in PORTAL_TABLES.items()
    } | {"air_values": partial(pull_air_tables, base_url=air_url)}

    def try_pull(
        dataset: str, pull_fn: Callable[..., DataFrame]
    ) -> tuple[str, int | None]:
        try:
            return dataset, pull_fn(spark, data_dir, client).count()
        except Exception:
            log.exception("%s could not be fetched", dataset)
            return dataset, None

    return create_literal_df(
        spark, map(try_pull, pull_fns, pull_fns.values()), "dataset string, n_rows long"
    )


def pull_table(
    spark: SparkSession,
    data_dir: str,
    client: HttpClient | None = None,
    *,
    dataset: str,
    portal_url: str,
    table_id: str,
    collection: str = "city",
    select: str = "*",
    where: str = "",
    page_size: int = 20_000,
) -> DataFrame:
    """Fetch a portal table into the raw table `dataset`, upsert its metadata and return the table.

    Every response is appended to the fetch log. The update time is fetched before the rows and
    written after them, so the last complete year may be underestimated but never overestimated.
    """
    client = client or HttpClient(spark.conf.get(TOKEN_CONFIG_KEY, None))
    extract = Extract(portal_url, table_id, select, where, page_size)
    updated_at = fetch_update_time(spark, extract, client)
    n_rows = count_rows(spark, extract, client)
    responses = fetch_pages(
        spark, extract, client, n_rows, *_get_next_ids(spark, data_dir)
    )
    _append_to_log(responses.withColumn("dataset", F.lit(dataset)), data_dir)

    schema = _resolve_schema(dataset, get_declared_schema(responses))
    table = _replace_raw_table(
        build_table_from_pages(responses, n_rows, schema), data_dir, dataset
    )
    metadata = spark.range(1).select(
        F.lit(updated_at).cast("string").alias("data_updated_at")
    )
    _upsert_metadata(data_dir, dataset, collection, metadata)
    return table


def pull_air_tables(
    spark: SparkSession,
    data_dir: str,
    client: HttpClient | None = None,
    *,
    base_url: str,
    indicator_ids: Sequence[int] = AIR_INDICATOR_IDS,
) -> DataFrame:
    """Fetch the air quality documents into `air_values`, `air_periods` and `dataset_metadata`.

    Reads `data/<indicator id>.json`, `metadata/TimePeriods.json` and `metadata/metadata.json`
    under `base_url`. Returns the `air_values` table.
    """

    def fetch_air_document(path: str) -> DataFrame:
        return fetch_document(
            spark, F.lit(f"{base_url.rstrip('/')}/{path}"), client or HttpClient()
        )

    def fetch_air_table(path: str, fields: DocumentFields) -> DataFrame:
        records = _require_parsed(parse_table_document(F.col("body"), fields), path)
        return fetch_air_document(path).select(F.inline(records))

    values = union_all(
        fetch_air_table(f"data/{indicator_id}.json", AIR_FIELDS).withColumn(
            "indicator_id", F.lit(indicator_id)
        )
        for indicator_id in indicator_ids
    ).to(StructType.fromDDL(SCHEMAS["air_values"]))
    periods = fetch_air_table("metadata/TimePeriods.json", AIR_PERIOD_FIELDS)
    indicators = _require_parsed(
        parse_records(F.col("body"), AIR_INDICATOR_SCHEMA), "metadata.json"
    )
    measures_type = StructType.fromDDL(SCHEMAS["dataset_metadata"])["measures"].dataType
    measures = F.flatten(F.array_compact(indicators["Measures"])).cast(measures_type)
    metadata = fetch_air_document("metadata/metadata.json").select(
        measures.alias("measures")
    )

    # Materialize all three before writing, so a malformed document leaves every table unchanged.
    values, periods, metadata = map(storage.materialize, (values, periods, metadata))
    _upsert_metadata(data_dir, "air_values", "air", metadata)
    _replace_raw_table(periods, data_dir, "air_periods")
    return _replace_raw_table(values, data_dir, "air_values")


def _resolve_schema(dataset: str, portal_schema: StructType) -> StructType:
    """Return the registered schema of `dataset`, checking `portal_schema` for missing columns.

    Falls back to `portal_schema` if the dataset has no registered schema.
    """
    if dataset not in SCHEMAS:
        return portal_schema
    schema = StructType.fromDDL(SCHEMAS[dataset])
    missing_columns = [name for name in schema.names if name not in portal_schema.names]
    missing_required = [
        name for name in missing_columns if name in PUBLISHED_COLUMNS.get(dataset, ())
    ]
    if missing_required:
        raise IncompleteExtractError(
            f"The portal's {dataset} lacks {', '.join(missing_required)}"
        )
    if missing_columns:
        log.warning(
            "The portal's %s lacks %s, stored as null",
            dataset,
            ", ".join(missing_columns),
        )
    return schema


def _replace_raw_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Overwrite a raw table with a new version, so streams do not treat `df` as appended rows."""
    spark = df.sparkSession
    with replacing(spark, get_table_path(data_dir, table_name)) as staging_path:
        df.write.parquet(staging_path)
        storage.write_version_marker(
            spark, staging_path, storage.generate_unique_name()
        )
    return read_table(spark, data_dir, table_name)


def _append_to_log(responses: DataFrame, data_dir: str) -> None:
    spark = responses.sparkSession
    path = get_table_path(data_dir, "portal_pages")
    if storage.exists(spark, path) and storage.is_file(spark, path):
        _replace_raw_table(read_responses(spark, data_dir), data_dir, "portal_pages")
    responses.write.parquet(path, mode="append")


def _require_parsed(parsed: Column, document_name: str) -> Column:
    return F.coalesce(
        parsed, F.raise_error(f"{document_name} does not have the expected layout")
    )


def _get_next_ids(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Return the next available extract ID and response ID in the fetch log."""
    if not storage.exists(spark, get_table_path(data_dir, "portal_pages")):
        return 1, 1
    responses = read_responses(spark, data_dir)
    extract_id, response_id = responses.agg(
        F.max("extract_id"), F.max("response_id")
    ).first()
    return (extract_id or 0) + 1, (response_id or 0) + 1


def _upsert_metadata(
    data_dir: str, dataset: str, collection: str, metadata: DataFrame
) -> None:
    """Upsert the single row in `metadata` into `dataset_metadata`, keyed by `dataset`."""
    spark = metadata.sparkSession
    path = get_table_path(data_dir, "dataset_metadata")
    keyed_metadata = metadata.withColumns(
        {"dataset": F.lit(dataset), "collection": F.lit(collection)}
    )
    updated_metadata = keyed_metadata.to(
        StructType.fromDDL(SCHEMAS["dataset_metadata"])
    )
    if storage.exists(spark, path):
        other_datasets = read_table(spark, data_dir, "dataset_metadata").filter(
            F.col("dataset") != dataset
        )
        updated_metadata = other_datasets.unionByName(updated_metadata)
    _replace_raw_table(updated_metadata, data_dir, "dataset_metadata")
