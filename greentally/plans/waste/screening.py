"""Data quality checks for tonnage reports: invalid rows, reporting gaps and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.metrics import zero_filled_sum
from greentally.functions.periods import to_month_index, to_month
from greentally.operators.batches import replicate_rows
from greentally.operators.quality import Bounds
from greentally.operators.selection import global_max
from greentally.plans.waste.tonnage import (
    WASTE_STREAM_COLUMNS,
    read_district_reports,
    compute_monthly_refuse,
)
from greentally.sinks.folders import replace_table
from greentally.sources.tables import read_table
from greentally.storage import output_path


def tonnage_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split tonnage into clean and quarantined rows, and summarize both by verdict and borough.

    The `table=clean` and `table=quarantine` partitions of `screened_tonnage` are written in one
    pass and replaced together, so every input row is always in exactly one of them.
    """
    target_table = F.when(F.col("verdict") == "clean", "clean").otherwise("quarantine")
    screened_df = with_quality_verdict(
        read_table(spark, data_dir, "tonnage")
    ).withColumn("table", target_table)
    stored_df = replace_table(
        screened_df, output_path(spark, out_dir, "screened_tonnage"), ["table"]
    )
    return stored_df.groupBy("verdict", "borough").agg(
        F.count("*").alias("n_rows"),
        F.sum(zero_filled_sum(WASTE_STREAM_COLUMNS)).alias("tons"),
    )


def with_quality_verdict(tonnage_df: DataFrame) -> DataFrame:
    """Add `verdict`: the first failed check, else `repeat` for extra duplicates, else `clean`."""
    verdict = (
        F.when(to_month(F.col("month")).isNull(), "bad_month")
        .when(F.col("borough").isNull() | F.col("district_id").isNull(), "no_place")
        .when(F.coalesce(*WASTE_STREAM_COLUMNS).isNull(), "no_tons")
        .when(F.least(*WASTE_STREAM_COLUMNS) < 0, "negative_tons")
        .when(F.col("copy") > 0, "repeat")
        .otherwise("clean")
    )
    # Number duplicates by counting and replicating them, to avoid shuffling them all to one task.
    numbered_df = replicate_rows(
        tonnage_df.groupBy(*tonnage_df.columns).count(), F.col("count"), "copy"
    )
    return numbered_df.select(*tonnage_df.columns, verdict.alias("verdict"))


def tonnage_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's ranges of consecutive missing months since its first report.

    A gap is `still_open` if it extends to the latest month reported by any district.
    """
    reported_df = read_district_reports(spark, data_dir).select(
        "district_id", "month_start"
    )
    next_reported_month = F.lead("month_start").over(
        Window.partitionBy("district_id").orderBy("month_start")
    )
    intervals_df = reported_df.distinct().withColumn("following", next_reported_month)
    gap_start = F.add_months("month_start", 1)
    gap_end = F.coalesce(
        F.add_months("following", -1), global_max(reported_df, "month_start")
    )
    return intervals_df.select(
        "district_id",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (to_month_index(gap_end) - to_month_index(gap_start) + 1).alias("n_months"),
        F.col("following").isNull().alias("still_open"),
    ).filter(F.col("n_months") > 0)


def tonnage_outliers(
    spark: SparkSession, data_dir: str, *, usual_ratio: Bounds = (0.5, 2)
) -> DataFrame:
    """Return the months whose ratio of refuse tons to the district median is outside `usual_ratio`.

    These outliers distort the diversion rate without violating its fixed bounds.
    """
    return (
        compute_monthly_refuse(read_district_reports(spark, data_dir))
        .withColumn(
            "median_tons", F.median("tons").over(Window.partitionBy("district_id"))
        )
        .withColumn("ratio", F.try_divide("tons", "median_tons"))
        .filter((F.col("median_tons") > 0) & ~F.round("ratio", 9).between(*usual_ratio))
    )
