"""Diversion rates (the share of waste recycled or composted) by borough and by district."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.periods import FISCAL_YEAR, to_month_index
from greentally.operators.ordered import with_rank
from greentally.operators.quality import Bounds, Rule, check
from greentally.operators.reshape import to_long
from greentally.operators.selection import first_row_per_key
from greentally.plans.waste.tonnage import (
    FIRST_PUBLISHED_YEAR,
    WASTE_STREAM_COLUMNS,
    TONNAGE_COLUMNS,
    read_district_reports,
    diversion_rate,
    read_reports,
    compute_tonnage_share,
    sum_tonnage_columns,
)
from greentally.sinks.publish import CsvOutput, Files, publish_if_valid
from greentally.sources.metadata import get_last_complete_year
from greentally.storage import materialize, materialize_summary

RATE_BOUNDS = (0, 1)


def waste_diversion_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_PUBLISHED_YEAR,
    open_bounds: Bounds = RATE_BOUNDS,
    files: Files = Files(),
) -> DataFrame:
    """Publish each borough's diversion rate per complete fiscal year.

    Any unparseable month blocks publication, because its tonnage is missing from an unknown year.
    """
    cutoff = get_last_complete_year(spark, data_dir, "tonnage", FISCAL_YEAR)
    by_year = read_reports(spark, data_dir).groupBy("fy", "borough")
    yearly_rates = materialize_summary(
        by_year.agg(diversion_rate().alias("diversion_rate"))
    )

    is_complete_year = F.col("fy").between(first_year, cutoff)
    quality_report = check(
        yearly_rates, *build_diversion_rules(is_complete_year, open_bounds)
    )
    output = CsvOutput(
        "waste_diversion_rate", yearly_rates.filter(is_complete_year), ["fy", "borough"]
    )
    published = publish_if_valid(quality_report, [output], out_dir, files)
    return output.rows.withColumn("published", F.lit(published))


def waste_stream_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each waste stream's tonnage and share by borough and fiscal year."""
    totals = (
        read_reports(spark, data_dir)
        .dropna(subset="fy")
        .fillna(0.0, subset=WASTE_STREAM_COLUMNS)
        .groupBy("fy", "borough")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*WASTE_STREAM_COLUMNS, "collected", "gross")
            )
        )
    )
    value_columns = {stream: stream for stream in WASTE_STREAM_COLUMNS}
    streams = to_long(
        totals, ["fy", "borough", "collected", "gross"], value_columns, "stream", "tons"
    )
    share = compute_tonnage_share(F.col("tons"), F.col("collected"), F.col("gross"))
    return streams.withColumn("share", share).drop("collected", "gross")


def district_diversion_rolling(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Compute each district's monthly and rolling diversion rates.

    The window is a range of calendar months, so a missing month does not extend it further back.
    """
    monthly = (
        read_district_reports(spark, data_dir)
        .groupBy("district_id", "month_start")
        .agg(*sum_tonnage_columns())
    )
    rolling_window = (
        Window.partitionBy("district_id")
        .orderBy(to_month_index(F.col("month_start")))
        .rangeBetween(1 - months, 0)
    )
    return monthly.select(
        "district_id",
        "month_start",
        compute_tonnage_share(*map(F.col, TONNAGE_COLUMNS)).alias("month_rate"),
        compute_tonnage_share(
            *(F.sum(name).over(rolling_window) for name in TONNAGE_COLUMNS)
        ).alias("rolling_rate"),
        F.count("*").over(rolling_window).cast("int").alias("months_present"),
    )


def district_diversion_change(
    spark: SparkSession, data_dir: str, *, baseline_year: int = FIRST_PUBLISHED_YEAR
) -> DataFrame:
    """Rank districts by the change in their diversion rate up to the last complete fiscal year.

    Changes are compared to nine decimal places, so that floating-point noise does not break ties.
    """
    cutoff = get_last_complete_year(spark, data_dir, "tonnage", FISCAL_YEAR)
    is_baseline = F.col("fy") == baseline_year
    is_latest = F.col("fy") == cutoff
    changes = (
        read_reports(spark, data_dir)
        .filter(F.col("district_id").isNotNull() & cutoff.isNotNull())
        .filter(F.col("fy").isin(F.lit(baseline_year), cutoff))
        .groupBy("district_id")
        .agg(
            diversion_rate(is_baseline).alias("baseline_rate"),
            diversion_rate(is_latest).alias("latest_rate"),
        )
        .withColumn("change", F.col("latest_rate") - F.col("baseline_rate"))
    )
    return with_rank(changes, F.round("change", 9), "change_rank")


def home_borough_diversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly borough diversion rates after correcting misspelt and missing borough names.

    Each report is assigned to its district's most frequent borough. `n_reassigned` counts the
    reports whose borough changed, which indicates how reliable the published rate is.
    """
    totals = materialize(
        read_reports(spark, data_dir)
        .groupBy("district_id", "borough", "fy")
        .agg(F.count("*").alias("n"), *sum_tonnage_columns())
    )
    by_district_borough = totals.dropna(subset="borough").groupBy(
        "district_id", F.col("borough").alias("home")
    )
    frequency_order = [F.desc("votes"), F.asc("home")]
    borough_lookup = first_row_per_key(
        by_district_borough.agg(F.sum("n").alias("votes")),
        ["district_id"],
        frequency_order,
    )
    resolved_borough = F.coalesce("home", "borough")
    n_reassigned = F.when(resolved_borough.eqNullSafe(F.col("borough")), 0).otherwise(
        F.col("n")
    )
    return (
        totals.dropna(subset="fy")
        .join(borough_lookup, "district_id", "left")
        .groupBy("fy", resolved_borough.alias("borough"))
        .agg(
            diversion_rate().alias("diversion_rate"),
            F.sum(n_reassigned).alias("n_reassigned"),
        )
    )


def build_diversion_rules(
    is_complete_year: Column, open_bounds: Bounds = RATE_BOUNDS
) -> list[Rule]:
    """Build quality rules requiring parseable months and, for complete years, in-bounds rates."""
    rate, (low, high) = F.col("diversion_rate"), open_bounds
    return [
        Rule("month_readable", F.col("fy").isNotNull()),
        Rule(
            "rate_inside_bounds", (rate > low) & (rate < high), scope=is_complete_year
        ),
    ]
