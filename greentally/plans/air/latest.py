"""Jobs that select and publish the latest air quality values.

The latest period is selected per measure rather than per district, so a map shows a single period.
Only the distinct periods are ranked; joining them back to the values avoids sorting the values.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.joins import broadcast_if_small
from greentally.operators.quality import Bounds, in_range
from greentally.operators.reshape import union_all
from greentally.operators.selection import descending, top_n_per_key
from greentally.plans.air.values import (
    POLLUTANTS,
    VALUE_BOUNDS,
    PollutantIds,
    read_annual_periods,
    filter_district_values,
    filter_pollutant_values,
    read_air_values,
)
from greentally.sinks.publish import CsvOutput, Files, publish_valid_groups
from greentally.sources.metadata import with_measure_names
from greentally.sources.tables import read_table
from greentally.storage import exists, materialize, resolve_output_folder


def air_quality_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pollutants: PollutantIds = POLLUTANTS,
    bounds: Bounds = VALUE_BOUNDS,
    files: Files = Files(),
) -> DataFrame:
    """Publish the latest annual district values, validating each pollutant independently."""
    enriched_df = with_measure_names(
        read_latest_annual_values(spark, data_dir, pollutants), data_dir
    )
    df = materialize(
        enriched_df.select(
            "pollutant", "geo_id", "year", "value", "unit", "measure_name"
        )
    )
    output = CsvOutput("air_quality_latest", df, df.columns, is_summary=False)
    return publish_valid_groups(
        output, in_range("value", bounds), out_dir, files, pollutants
    )


def air_csv_republish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    periods: int = 2,
    bounds: Bounds = VALUE_BOUNDS,
    files: Files = Files(),
) -> DataFrame:
    """Publish each measure's latest annual `periods`, oldest first, and read back the output.

    A period that fails validation leaves the measure's previous output in place. If output already
    exists, only the latest period is processed, so a rerun never reverts a measure to older data.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    output_names = [
        "air_measures",
        *(name for name in files.names if name.startswith("air_measures/")),
    ]
    paths = {
        name.partition("/")[2]: files.path(spark, out_dir, name)
        for name in output_names
    }
    periods = 1 if any(exists(spark, path) for path in paths.values()) else periods
    values = filter_district_values(read_air_values(spark, data_dir))
    recent_periods = select_recent_periods(
        values, read_annual_periods(spark, data_dir), ["measure_id"], periods
    )
    join_keys = ["measure_id", "time_period_id"]
    output_cols = [*join_keys, "year", "geo_id", "value"]
    df = materialize(
        values.join(broadcast_if_small(recent_periods), join_keys).select(
            *output_cols, "recency"
        )
    )
    output_keys = ["measure_id", "geo_id", "value"]
    empty_output = CsvOutput(
        "air_measures", df.select(*output_cols).limit(0), output_keys, is_summary=False
    )
    for recency in range(periods, 0, -1):
        period_output = replace(
            empty_output,
            rows=df.filter(F.col("recency") == recency).select(*output_cols),
        )
        publish_valid_groups(period_output, in_range("value", bounds), out_dir, files)

    def read_published(measure_id: str, path: str) -> DataFrame:
        if not measure_id:
            return empty_output.read(path, files)
        measure_output = replace(
            empty_output, rows=empty_output.rows.drop("measure_id")
        )
        return measure_output.read(path, files).withColumn(
            "measure_id", F.lit(measure_id).cast("long")
        )

    published_dfs = (
        read_published(measure_id, path)
        for measure_id, path in paths.items()
        if exists(spark, path)
    )
    return union_all([empty_output.rows, *published_dfs])


def air_latest_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest values per measure, area type and period type, with names and units."""
    values = read_air_values(spark, data_dir)
    periods = read_table(spark, data_dir, "air_periods").dropna()
    series_keys = ["measure_id", "geo_type", "time_type"]
    latest_periods = select_recent_periods(
        values, periods, series_keys, label="time_period"
    )
    latest_values = values.join(
        broadcast_if_small(latest_periods), ["measure_id", "geo_type", "time_period_id"]
    )
    enriched_df = with_measure_names(latest_values, data_dir)
    return enriched_df.select(
        *series_keys, "time_period", "geo_id", "value", "unit", "measure_name"
    )


def read_latest_annual_values(
    spark: SparkSession, data_dir: str, pollutants: PollutantIds
) -> DataFrame:
    """Read each pollutant's district values for its latest annual period, including `year`."""
    values = filter_pollutant_values(read_air_values(spark, data_dir), pollutants)
    latest_periods = select_recent_periods(
        values, read_annual_periods(spark, data_dir), ["pollutant"]
    )
    # Safe to broadcast: there is at most one row per pollutant.
    return values.join(F.broadcast(latest_periods), ["pollutant", "time_period_id"])


def select_recent_periods(
    values: DataFrame,
    periods: DataFrame,
    series_keys: Sequence[str],
    n: int = 1,
    label: str = "year",
) -> DataFrame:
    """Return the latest `n` periods with values per series, ranked by `recency` (1 is latest)."""
    available_keys = [key for key in series_keys if key in values.columns]
    observed_periods = (
        values.select(*available_keys, "time_period_id")
        .distinct()
        .join(periods, "time_period_id")
    )
    latest_first = descending(label, "time_period_id")
    return top_n_per_key(observed_periods, series_keys, latest_first, n, "recency")
