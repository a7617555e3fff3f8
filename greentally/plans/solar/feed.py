"""Ingest solar projects from repeated portal extracts, which may contain revised records."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greentally.operators.batches import split_into_range_batches
from greentally.operators.history import versions
from greentally.operators.quality import Bounds, in_range
from greentally.operators.selection import first_row_per_key, descending
from greentally.plans.portal.records import read_dataset_responses
from greentally.plans.solar.projects import (
    SIZE_KW_COLUMN,
    YEARLY_MW_BOUNDS,
    filter_connected_projects,
    megawatts,
    get_solar_cutoff_year,
)
from greentally.session import run_concurrently
from greentally.sinks.folders import append_to_quarantine, replace_table, set_aside
from greentally.sinks.merged_table import MergedTable
from greentally.sinks.publish import CsvOutput, Files, publish_table
from greentally.sources.responses import parse_typed_records, unusable
from greentally.storage import materialize, resolve_output_folder, output_path

PROJECT_SCHEMA = (
    StructType()
    .add("project_id", "long")
    .add("interconnection_date", "timestamp_ntz")
    .add("county", "string")
    .add(SIZE_KW_COLUMN, "double")
    .add("updated_at", "timestamp_ntz")
)


def portal_solar_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the solar extracts to a single landing table with a fixed schema.

    Failed and malformed responses are quarantined.
    """
    landing_dir = output_path(spark, out_dir, "solar_landing")
    responses = read_dataset_responses(spark, data_dir, "solar_projects")
    records = parse_typed_records(responses, PROJECT_SCHEMA).drop(
        "response_id", "fetched_at"
    )
    landing_table, _ = run_concurrently(
        spark,
        [
            partial(replace_table, records, posixpath.join(landing_dir, "table")),
            partial(
                set_aside, unusable(responses), posixpath.join(landing_dir, "rejected")
            ),
        ],
    )
    return landing_table


def solar_projects_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Upsert records from solar responses into the current projects table and return the table.

    `data_dir` may contain the full fetch log or only new responses. Stale and duplicate records
    have no effect, so an interrupted job is safe to rerun. Records without an ID are quarantined.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    records = materialize(_read_all_records(spark, data_dir))
    table = open_projects_table(spark, out_dir)
    has_id = F.col("project_id").isNotNull()
    append_to_quarantine(
        records.filter(~has_id), output_path(spark, out_dir, "solar_projects/rejected")
    )
    for batch in split_into_range_batches(
        records.filter(has_id), "response_id", batches
    ):
        table.merge(batch.select(*PROJECT_SCHEMA.names, "response_id", "record_no"))
    return table.read().drop("record_no")


def solar_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each project's county and size history, for auditing previously published metrics."""
    records = _read_all_records(spark, data_dir).filter(F.col("project_id").isNotNull())
    ingestion_order = ["fetched_at", "response_id", "record_no"]
    history = versions(
        records, "project_id", ["county", SIZE_KW_COLUMN], ingestion_order
    )
    return replace_table(history, output_path(spark, out_dir, "solar_revision_history"))


def portal_solar_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bounds: Bounds = YEARLY_MW_BOUNDS,
    files: Files = Files(),
) -> DataFrame:
    """Publish yearly solar capacity directly from raw responses, deduplicating by project ID."""
    records = _read_all_records(spark, data_dir).filter(F.col("project_id").isNotNull())
    yearly_capacity = (
        filter_connected_projects(current_projects(records))
        .filter(F.col("year") <= get_solar_cutoff_year(spark, data_dir))
        .groupBy("year")
        .agg(F.count("*").alias("n_projects"), megawatts().alias("total_installed_mw"))
    )
    output = CsvOutput("portal_solar_refresh", yearly_capacity, ["year"])
    return publish_table(
        output, [in_range("total_installed_mw", bounds)], out_dir, files
    )


def open_projects_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Open the current projects table in `out_dir`, so it can be read without running a merge."""
    return MergedTable(
        spark, output_path(spark, out_dir, "solar_projects/table"), current_projects
    )


def current_projects(records: DataFrame) -> DataFrame:
    """Return each project's latest record by `updated_at`, breaking ties by latest ingestion."""
    newest_first = descending("updated_at", "response_id", "record_no")
    return first_row_per_key(records, ["project_id"], newest_first)


def _read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_dataset_responses(spark, data_dir, "solar_projects")
    return parse_typed_records(responses, PROJECT_SCHEMA, every_try=True)
