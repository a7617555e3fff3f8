"""Year-over-year change and year-to-date reconciliation for agency indicators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.metrics import relative_change
from greentally.operators.joins import (
    MAX_GROUP_ROWS,
    skew_aware_lookup,
    split_skewed_groups,
)
from greentally.plans.agencies.readings import (
    SERIES_KEYS,
    SERIES_YEAR_KEYS,
    read_complete_year_readings,
    read_readings,
    year_to_date,
    aggregate_yearly_values,
)
from greentally.storage import materialize


def indicator_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' yearly value with its change from the prior year and the baseline.

    The baseline is the series' first year with a non-null value.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    year_window = series_window.orderBy("fiscalyear")
    year, value = F.col("fiscalyear"), F.col("value")
    prior_value = F.when(
        F.lag(year).over(year_window) + 1 == year, F.lag(value).over(year_window)
    )
    year_with_value = F.when(value.isNotNull(), year)
    readings = read_complete_year_readings(spark, data_dir).filter(
        F.col("id").isNotNull()
    )
    return aggregate_yearly_values(readings, *SERIES_KEYS).withColumns(
        {
            "yearly_change": relative_change(value, prior_value),
            "baseline_year": F.min(year_with_value).over(series_window),
            "baseline_change": relative_change(
                value, F.min_by(value, year_with_value).over(series_window)
            ),
        }
    )


def indicator_ytd_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.005,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Count the year-to-date readings that differ from the running total of the monthly values.

    `max_ytd` is the published value; a different `last_ytd` means the year was revised downwards.
    Skewed series-year groups, such as those with more than `max_group_rows` readings, are
    pre-aggregated by date so that their rows are not all shuffled to one task.
    """
    readings = read_readings(spark, data_dir).dropna(
        subset=["id", "fiscalyear", "valuedate"]
    )
    regular_df, skewed_df = split_skewed_groups(
        readings, SERIES_YEAR_KEYS, max_group_rows
    )
    with_totals = _with_running_total(
        regular_df.repartition(*SERIES_YEAR_KEYS).distinct()
    )
    if skewed_df is not None:
        skewed_df = materialize(skewed_df.distinct())
        date_keys = [*SERIES_YEAR_KEYS, "valuedate"]
        date_sums = skewed_df.groupBy(*date_keys).agg(
            F.sum("acceptedvalue").alias("acceptedvalue")
        )
        totals = _with_running_total(date_sums).drop("acceptedvalue")
        with_totals = with_totals.unionByName(
            skew_aware_lookup(skewed_df, totals, date_keys)
        )

    ytd = F.col("ytd")
    dated_ytd = F.when(ytd.isNotNull(), F.struct("valuedate", "ytd"))
    return (
        with_totals.withColumn("ytd", year_to_date())
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.abs(ytd - F.col("running_total")) > tolerance).alias(
                "n_mismatches"
            ),
            F.max(ytd).alias("max_ytd"),
            F.max(dated_ytd)["ytd"].alias("last_ytd"),
        )
    )


def _with_running_total(readings: DataFrame) -> DataFrame:
    ytd_window = Window.partitionBy(*SERIES_YEAR_KEYS).orderBy("valuedate")
    running_total = F.coalesce(F.sum("acceptedvalue").over(ytd_window), F.lit(0.0))
    return readings.withColumn("running_total", running_total)
