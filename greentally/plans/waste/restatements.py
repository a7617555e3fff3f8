"""Restatements of published diversion rates caused by late-arriving tonnage reports."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.plans.waste.tonnage import (
    diversion_rate,
    read_reports,
    sum_tonnage_columns,
)
from greentally.sinks.folders import replace_table
from greentally.storage import exists, materialize, output_path

# A fiscal year is first published from the reports submitted before 1 August.
DEADLINE_MONTH = 8


def diversion_restatements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batch: str = ""
) -> DataFrame:
    """Merge late reports into stored yearly totals and compare first and final diversion rates.

    `data_dir` holds either the full history or an incremental load, which needs a unique `batch`
    name. Reusing a name replaces that batch's on-time and late reports independently.
    """
    path = posixpath.join(
        output_path(spark, out_dir, "diversion_restatements"), "totals"
    )
    reports_df = read_reports(spark, data_dir)
    merge_reports(
        reports_df.filter(_is_on_time()), path, posixpath.join(batch, "on_time")
    )
    totals_df = merge_reports(
        reports_df.filter(~_is_on_time()), path, posixpath.join(batch, "late")
    )
    return compute_restatements(totals_df)


def merge_reports(reports_df: DataFrame, path: str, batch: str) -> DataFrame:
    """Merge a batch of reports into the yearly totals at `path` and return the stored totals.

    Totals are stored per batch name, so earlier reports are never reread. The merge is idempotent:
    reapplying a batch replaces its previous totals. An empty batch is a no-op.
    """
    spark = reports_df.sparkSession
    totals_df = (
        reports_df.dropna(subset="fy")
        .groupBy("fy", "borough", _is_on_time().alias("on_time"))
        .agg(
            F.lit(batch).alias("batch"),
            F.count("*").alias("n_rows"),
            *sum_tonnage_columns()
        )
    )
    if not exists(spark, path):
        return replace_table(totals_df, path)
    totals_df, stored_df = materialize(totals_df), spark.read.schema(
        totals_df.schema
    ).parquet(path)
    if totals_df.isEmpty():
        return stored_df
    return replace_table(
        stored_df.filter(F.col("batch") != batch).unionByName(totals_df), path
    )


def compute_restatements(totals_df: DataFrame) -> DataFrame:
    """Compute first-published and current rates per fiscal year and borough from stored totals."""
    is_on_time = F.col("on_time")
    return totals_df.groupBy("fy", "borough").agg(
        diversion_rate(is_on_time).alias("first_rate"),
        diversion_rate().alias("final_rate"),
        F.sum(F.when(is_on_time, 0).otherwise(F.col("n_rows"))).alias("late_rows"),
        F.sum(F.when(is_on_time, 0.0).otherwise(F.col("collected"))).alias("late_tons"),
    )


def _is_on_time() -> Column:
    deadline = F.make_date("fy", F.lit(DEADLINE_MONTH), F.lit(1)).cast("timestamp_ntz")
    return F.coalesce(F.col("reported_at") < deadline, F.lit(False))
