"""Refresh all published indicators in a single run."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.reshape import create_literal_df, union_all
from greentally.plans.agencies.yearly import fleet_size, lane_miles, parking_spaces
from greentally.plans.air.latest import air_quality_latest
from greentally.plans.buildings.grades import building_score_points
from greentally.plans.emissions.results import emissions_publish
from greentally.plans.solar.capacity import solar_goal_progress
from greentally.plans.vehicles.fuel import vehicle_fuel_shares
from greentally.plans.waste.diversion import waste_diversion_rate
from greentally.plans.waste.organics import organics_participation
from greentally.session import run_concurrently
from greentally.storage import resolve_output_folder

log = logging.getLogger(__name__)

INDICATOR_JOBS = (
    air_quality_latest,
    building_score_points,
    emissions_publish,
    fleet_size,
    lane_miles,
    organics_participation,
    parking_spaces,
    solar_goal_progress,
    vehicle_fuel_shares,
    waste_diversion_rate,
)


def refresh_all_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: dict[str, dict] | None = None,
) -> DataFrame:
    """Run all indicator jobs concurrently and return each job's status.

    `status` is `published`, `partial`, `rejected` (validation failed) or `error` (the job raised
    an exception). The last two leave the job's existing outputs unchanged; jobs are independent.
    `settings` maps job names to keyword arguments, such as wider bounds.
    """
    jobs = {job.__name__: job for job in INDICATOR_JOBS}
    return run_jobs(
        spark, data_dir, resolve_output_folder(spark, out_dir), jobs, settings or {}
    )


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    settings: Mapping[str, dict],
) -> DataFrame:
    """Run publishing `jobs` concurrently with their `settings` and return their outcomes."""
    unknown_jobs = settings.keys() - jobs.keys()
    if unknown_jobs:
        raise ValueError(
            f"Settings for unknown jobs: {', '.join(sorted(unknown_jobs))}"
        )
    runs = {
        name: partial(job, spark, data_dir, out_dir, **settings.get(name, {}))
        for name, job in jobs.items()
    }
    results = run_concurrently(
        spark, [partial(_attempt, name, run) for name, run in runs.items()]
    )
    attempts = [(name, df is not None, None) for name, df in zip(runs, results)]
    attempts_df = create_literal_df(
        spark, attempts, "job string, ran boolean, published boolean"
    )
    return _summarize_outcomes(
        union_all([attempts_df, *(df for df in results if df is not None)])
    )


def _attempt(name: str, run: Callable[[], DataFrame]) -> DataFrame | None:
    """Run a job and return a `published` flag per output row, or None if the job raises."""
    try:
        df = run()
    except Exception:
        log.exception("%s could not run", name)
        return None
    # Jobs that return only published rows omit the `published` column.
    published = F.col("published") if "published" in df.columns else F.lit(True)
    return df.select(F.lit(name), F.lit(True), published).toDF(
        "job", "ran", "published"
    )


def _summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the status and row counts of all jobs in a single pass."""
    ran = F.bool_and("ran")
    n_rows = F.count("published")
    n_published = F.count_if("published")
    status = (
        F.when(~ran, "error")
        .when(n_published == 0, "rejected")
        .when(n_published == n_rows, "published")
        .otherwise("partial")
    )
    return outcomes.groupBy("job").agg(
        status.alias("status"),
        F.when(ran, n_rows).alias("n_rows"),
        F.when(ran, n_published).alias("n_published"),
    )
