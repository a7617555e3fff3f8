"""Streaming jobs that maintain a small aggregate table, fully rewritten after each batch."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.operators.quality import Bounds, is_violated, check, in_range
from greentally.operators.selection import descending
from greentally.plans.air.values import (
    VALUE_BOUNDS,
    read_annual_periods,
    filter_pollutant_values,
)
from greentally.plans.solar.projects import filter_connected_projects, megawatts
from greentally.plans.vehicles.registrations import filter_city_vehicles
from greentally.plans.waste.tonnage import (
    FIRST_PUBLISHED_YEAR,
    TONNAGE_COLUMNS,
    diversion_rate,
    with_period_and_tons,
)
from greentally.streaming.follow import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    deduplicate_stream,
)


def stream_diversion_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_PUBLISHED_YEAR,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update diversion rates per borough, including the current fiscal year.

    Reports with an unparseable month are quarantined.
    """

    def compute_updates(tonnage: DataFrame) -> DataFrame:
        reports = with_period_and_tons(tonnage).filter(F.col("fy") >= first_year)
        n_rows = F.lit(1).cast("long").alias("n_rows")
        return reports.select("fy", "borough", n_rows, *TONNAGE_COLUMNS)

    def merge_totals(df: DataFrame) -> DataFrame:
        rate = diversion_rate()
        return df.groupBy("fy", "borough").agg(
            *_sum_columns("n_rows", *TONNAGE_COLUMNS),
            rate.alias("diversion_rate"),
            (~is_violated((rate > 0) & (rate < 1))).alias("in_range"),
        )

    def get_invalid_reports(tonnage: DataFrame) -> DataFrame:
        return (
            with_period_and_tons(tonnage)
            .filter(F.col("fy").isNull())
            .select(*tonnage.columns)
        )

    job = StreamJob(
        "stream_diversion_rate",
        "tonnage",
        compute_updates,
        merge_totals,
        rejects=get_invalid_reports,
        is_small=True,
    )
    return job.run(spark, data_dir, out_dir, pace).drop(*TONNAGE_COLUMNS)


def stream_air_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bounds: Bounds = VALUE_BOUNDS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update annual range check results per pollutant and flag its latest period.

    Totals are stored for every period, so values that arrive before their period is in the lookup
    table are included once it is added.
    """
    keys = ["pollutant", "time_period_id"]

    def compute_updates(values: DataFrame) -> DataFrame:
        report = check(
            filter_pollutant_values(values), in_range("value", bounds), by=keys
        )
        return report.drop("rule", "passed")

    def merge_totals(df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy("pollutant").orderBy(
            *descending("year", "time_period_id")
        )
        totals = df.groupBy(*keys).agg(*_sum_columns("n_rows", "n_violations"))
        periods = read_annual_periods(spark, data_dir)
        return totals.join(periods, "time_period_id", "left").select(
            *keys,
            "year",
            "n_rows",
            "n_violations",
            (F.col("n_violations") == 0).alias("passed"),
            (F.row_number().over(recency_window) == 1).alias("is_newest"),
        )

    job = StreamJob(
        "stream_air_latest", "air_values", compute_updates, merge_totals, is_small=True
    )
    return job.run(spark, data_dir, out_dir, pace).dropna(subset="year")


def stream_vehicle_fuel_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update exact distinct counts of electric and fossil-fuel vehicles per county.

    Exact counts require keeping every vehicle in the state store, distributed by VIN.
    """
    keys = ["county", "fuel_group"]

    def deduplicate_vehicles(registrations: DataFrame) -> DataFrame:
        vehicles_with_vin = filter_city_vehicles(registrations).filter(
            F.col("vin").isNotNull()
        )
        return deduplicate_stream(vehicles_with_vin, [*keys, "vin"])

    def compute_updates(vehicles: DataFrame) -> DataFrame:
        return vehicles.select(*keys, F.lit(1).cast("long").alias("vehicle_count"))

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*_sum_columns("vehicle_count"))

    job = StreamJob(
        "stream_vehicle_fuel_counts",
        "vehicles",
        compute_updates,
        merge_totals,
        deduplicate_vehicles,
        is_small=True,
    )
    return job.run(spark, data_dir, out_dir, pace)


def stream_solar_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the city's monthly installed solar capacity, ignoring duplicate rows."""

    def deduplicate_projects(projects: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_connected_projects(projects), projects.columns)

    def compute_updates(projects: DataFrame) -> DataFrame:
        month = F.trunc(F.col("interconnection_date").cast("date"), "month").alias(
            "month_start"
        )
        return projects.groupBy(month).agg(
            F.count("*").alias("n_projects"), megawatts().alias("installed_mw")
        )

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("month_start").agg(
            *_sum_columns("n_projects", "installed_mw")
        )

    job = StreamJob(
        "stream_solar_by_month",
        "solar_projects",
        compute_updates,
        merge_totals,
        deduplicate_projects,
        is_small=True,
    )
    return job.run(spark, data_dir, out_dir, pace)


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
