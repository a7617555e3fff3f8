"""Streaming jobs whose output grows with the input. Each micro-batch upserts only affected keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.plans.agencies.readings import SERIES_YEAR_KEYS, year_to_date
from greentally.plans.buildings.filings import (
    PROPERTY_YEAR_KEY,
    score_to_grade,
    filter_scored_property_years,
)
from greentally.plans.portal.records import is_air_document
from greentally.sources.responses import (
    PAGE_KEY,
    bare_records,
    latest_pages,
    unusable,
    usable,
)
from greentally.streaming.follow import AVAILABLE_NOW, Pace, StreamJob


def stream_portal_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest portal responses, keeping only the latest valid response for each page.

    The stored table also includes the raw records in `body`. Failed and unparseable
    responses are quarantined.
    """

    def filter_paginated(responses: DataFrame) -> DataFrame:
        return responses.filter(~is_air_document())

    def build_updates(responses: DataFrame) -> DataFrame:
        n_records = F.size("records").cast("long").alias("n_records")
        pages = usable(responses, bare_records)
        return pages.select(
            *PAGE_KEY, "response_id", "dataset", "fetched_at", n_records, "body"
        )

    job = StreamJob(
        "stream_portal_landing",
        "portal_pages",
        build_updates,
        latest_pages,
        filter_paginated,
        unusable,
    )
    return job.run(spark, data_dir, out_dir, pace).drop("body")


def stream_building_best_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the highest score and its grade for each property and report year."""

    def build_updates(filings: DataFrame) -> DataFrame:
        return filter_scored_property_years(filings).select(
            *PROPERTY_YEAR_KEY,
            "score",
            F.lit(1).cast("long").alias("n_filings"),
            F.col("submitted_at").alias("last_submitted_at"),
        )

    def merge_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*PROPERTY_YEAR_KEY).agg(
            F.max("score").alias("score"),
            score_to_grade(F.max("score")).alias("energy_rating"),
            F.sum("n_filings").alias("n_filings"),
            F.max("last_submitted_at").alias("last_submitted_at"),
        )

    job = StreamJob(
        "stream_building_best_score", "building_scores", build_updates, merge_by_key
    )
    return job.run(spark, data_dir, out_dir, pace)


def stream_indicator_ytd(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the maximum and latest year-to-date values for each series and fiscal year."""

    def build_updates(readings: DataFrame) -> DataFrame:
        parsed = readings.withColumn("ytd", year_to_date())
        return parsed.dropna(subset=["id", "fiscalyear", "valuedate", "ytd"]).select(
            *SERIES_YEAR_KEYS,
            F.col("ytd").alias("max_ytd"),
            F.col("valuedate").alias("latest_date"),
            F.col("ytd").alias("latest_ytd"),
        )

    def merge_by_key(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("latest_date", "latest_ytd")).alias("latest")
        aggregated = df.groupBy(*SERIES_YEAR_KEYS).agg(
            F.max("max_ytd").alias("max_ytd"), latest
        )
        return aggregated.select(*SERIES_YEAR_KEYS, "max_ytd", "latest.*")

    job = StreamJob(
        "stream_indicator_ytd", "agency_indicators", build_updates, merge_by_key
    )
    return job.run(spark, data_dir, out_dir, pace)
