"""Jobs that publish yearly time series of agency indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.periods import CALENDAR_YEAR
from greentally.operators.quality import Bounds, is_violated, check, in_range
from greentally.operators.reshape import to_long
from greentally.operators.selection import top_n_by_keys
from greentally.plans.agencies.readings import (
    ELECTRIC_FLEET_ID,
    LANE_MILES_IDS,
    PARKING_SPACES_ID,
    read_complete_year_readings,
    aggregate_yearly_values,
)
from greentally.sinks.publish import (
    CsvOutput,
    Files,
    publish_if_valid,
    publish_table,
    publish_valid_series,
)
from greentally.storage import materialize, materialize_summary

# Labels of the two lane indicators; the second contains an em dash.
ALL_LANES_LABEL = "Bicycle lane miles installed"
PROTECTED_LANES_LABEL = "Bicycle lane miles installed — Protected"

PARKING_SPACES_BOUNDS = (0, 20_000)


def lane_miles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ids: Sequence[int] = LANE_MILES_IDS,
    all_lanes_label: str = ALL_LANES_LABEL,
    protected_label: str = PROTECTED_LANES_LABEL,
    bounds: Bounds = (0, 300),
    files: Files = Files(),
) -> DataFrame:
    """Publish the protected and unprotected bicycle lane miles built per complete fiscal year.

    Unprotected miles are total miles minus protected miles. A year missing either value yields
    null rather than zero, which fails validation and blocks publishing.
    """

    def sum_miles(label: str) -> Column:
        return F.sum(F.when(F.col("indicator") == label, F.col("acceptedvalue")))

    yearly_miles = (
        read_complete_year_readings(spark, data_dir)
        .filter(F.col("id").isin(*ids))
        .groupBy("fiscalyear")
        .agg(
            sum_miles(all_lanes_label).alias("total"),
            sum_miles(protected_label).alias("protected"),
        )
    )
    miles_by_type = {
        "protected": F.col("protected"),
        "unprotected": F.col("total") - F.col("protected"),
    }
    long_df = to_long(yearly_miles, ["fiscalyear"], miles_by_type, "indicator", "miles")
    output = CsvOutput("lane_miles", long_df, ["fiscalyear", "indicator"])
    return publish_table(output, [in_range("miles", bounds)], out_dir, files)


def parking_spaces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    indicator_id: int = PARKING_SPACES_ID,
    bounds: Bounds = PARKING_SPACES_BOUNDS,
    files: Files = Files(),
) -> DataFrame:
    """Publish the number of bicycle parking spaces added per complete fiscal year."""
    series = read_indicator_series(spark, data_dir, indicator_id, "bike_parking_spaces")
    return _publish_if_last_year_valid("parking_spaces", series, bounds, out_dir, files)


def fleet_size(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    indicator_id: int = ELECTRIC_FLEET_ID,
    bounds: Bounds = (0, 50_000),
    files: Files = Files(),
) -> DataFrame:
    """Publish the number of electric vehicles in the city's fleet per complete fiscal year."""
    series = read_indicator_series(spark, data_dir, indicator_id, "electric_vehicles")
    return _publish_if_last_year_valid("fleet_size", series, bounds, out_dir, files)


def yearly_indicator(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ids: Sequence[int] | None = None,
    first_year: int = 2019,
    year_end: str = CALENDAR_YEAR,
    at_least: float = 0,
    below: float = 100_000,
    files: Files = Files(),
) -> DataFrame:
    """Publish a yearly series for each of `ids`, or for every indicator if `ids` is None.

    Each indicator is validated on its latest year only. A failing indicator keeps its previously
    published series and does not block the others.
    """
    id_filter = F.col("id").isNotNull() if ids is None else F.col("id").isin(list(ids))
    readings = read_complete_year_readings(spark, data_dir, year_end)
    series = aggregate_yearly_values(
        readings.filter(id_filter & (F.col("fiscalyear") >= first_year)), "id"
    )
    latest_value = F.max_by("value", "fiscalyear").over(Window.partitionBy("id"))
    is_valid = ~is_violated((latest_value >= at_least) & (latest_value < below))
    flagged_series = materialize(series.withColumn("published", is_valid))
    output = CsvOutput(
        "yearly_indicator", flagged_series, ["id", "fiscalyear"], is_summary=False
    )
    publish_valid_series(output, out_dir, files)
    return flagged_series


def read_indicator_series(
    spark: SparkSession, data_dir: str, indicator_id: int, value_col: str
) -> DataFrame:
    """Return one indicator's value per complete `fiscalyear`, in `value_col`."""
    readings = read_complete_year_readings(spark, data_dir).filter(
        F.col("id") == indicator_id
    )
    return aggregate_yearly_values(readings, name=value_col)


def check_recent_years(
    series: DataFrame, bounds: Bounds, n_years: int = 1
) -> DataFrame:
    """Return a range check report for the latest `n_years` of a `read_indicator_series` result.

    Earlier years are skipped because they are often blank.
    """
    return check(
        top_n_by_keys(series, ["fiscalyear"], n_years),
        in_range(series.columns[-1], bounds),
    )


def _publish_if_last_year_valid(
    output_name: str,
    series: DataFrame,
    bounds: Bounds,
    out_dir: str | None,
    files: Files,
) -> DataFrame:
    series = materialize_summary(series)
    output = CsvOutput(output_name, series, ["fiscalyear"])
    published = publish_if_valid(
        check_recent_years(series, bounds), [output], out_dir, files
    )
    return series.withColumn("published", F.lit(published))
