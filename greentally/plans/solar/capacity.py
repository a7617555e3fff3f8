"""Solar capacity by year, and progress towards the goal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.labels import recode, format_year_range
from greentally.functions.metrics import required_run_rate
from greentally.functions.periods import year_end
from greentally.operators.quality import Bounds, check, in_range
from greentally.plans.counties import CITY_COUNTIES
from greentally.plans.solar.projects import (
    CITY_GOAL,
    KW_PER_MW,
    SIZE_KW_COLUMN,
    YEARLY_MW_BOUNDS,
    CapacityGoal,
    filter_connected_projects,
    is_in_goal_period,
    megawatts,
    read_projects,
    get_solar_cutoff_year,
)
from greentally.sinks.publish import CsvOutput, Files, publish_if_valid
from greentally.storage import materialize_summary

ANNUAL_NEEDED_COLUMN = "annual_needed_to_meet_goal"


def solar_goal_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    goal: CapacityGoal = CITY_GOAL,
    counties: Sequence[str] = CITY_COUNTIES,
    yearly_bounds: Bounds = YEARLY_MW_BOUNDS,
    installed_bounds: Bounds | None = None,
    files: Files = Files(),
) -> DataFrame:
    """Publish the goal's installed capacity, remaining capacity and required annual run rate.

    Three tables are published together: yearly capacity, goal progress and the required run rate.
    A total that exceeds the goal fails validation unless `installed_bounds` allows it.
    """
    cutoff_year = get_solar_cutoff_year(spark, data_dir)
    projects = filter_connected_projects(read_projects(spark, data_dir), counties)
    yearly_capacity = materialize_summary(
        compute_yearly_capacity(projects, cutoff_year, goal)
    )
    progress = compute_goal_progress(yearly_capacity, cutoff_year, goal)
    report = check(
        yearly_capacity, in_range("total_installed_mw", yearly_bounds)
    ).unionByName(
        check(progress, in_range("installed", installed_bounds or (0, goal.megawatts)))
    )
    outputs = [
        CsvOutput("solar_by_year", yearly_capacity.drop("goal_kw"), ["year"]),
        CsvOutput("solar_goal_progress", progress.drop("period"), ["as_of"]),
        CsvOutput(
            "solar_goal_run_rate",
            progress.select("period", ANNUAL_NEEDED_COLUMN),
            ["period"],
        ),
    ]
    published = publish_if_valid(report, outputs, out_dir, files)
    return progress.withColumn("published", F.lit(published))


def solar_by_year(
    spark: SparkSession, data_dir: str, *, counties: Sequence[str] = CITY_COUNTIES
) -> DataFrame:
    """Sum the megawatts connected in the city per complete calendar year."""
    projects = filter_connected_projects(read_projects(spark, data_dir), counties)
    return compute_yearly_capacity(
        projects, get_solar_cutoff_year(spark, data_dir), CITY_GOAL
    ).drop("goal_kw")


def solar_goal_run_rate(
    spark: SparkSession, data_dir: str, *, goal: CapacityGoal = CITY_GOAL
) -> DataFrame:
    """Return the megawatts needed per year to meet the goal, labelled with the remaining years."""
    cutoff_year = get_solar_cutoff_year(spark, data_dir)
    yearly_capacity = compute_yearly_capacity(
        filter_connected_projects(read_projects(spark, data_dir)), cutoff_year, goal
    )
    return compute_goal_progress(yearly_capacity, cutoff_year, goal).select(
        "period", ANNUAL_NEEDED_COLUMN
    )


def solar_cumulative_by_county(
    spark: SparkSession,
    data_dir: str,
    *,
    goal: CapacityGoal = CITY_GOAL,
    counties: Sequence[str] = CITY_COUNTIES,
) -> DataFrame:
    """Return each county's yearly and cumulative contribution to the goal.

    Years with no installations are included with an `installed_mw` of zero.
    """
    cutoff_year = get_solar_cutoff_year(spark, data_dir)
    first_year = F.lit(goal.first_year)
    county_year_spine = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(counties))).alias("county"))
        .withColumn(
            "year",
            F.explode(
                F.when(first_year <= cutoff_year, F.sequence(first_year, cutoff_year))
            ),
        )
    )
    normalized_county = recode(
        F.lower("county"), {county: [county.lower()] for county in counties}
    )
    cumulative_window = Window.partitionBy("county").orderBy("year")
    return (
        filter_connected_projects(read_projects(spark, data_dir), counties)
        .filter(F.col("year").between(first_year, cutoff_year))
        .withColumn("county", normalized_county)
        .unionByName(county_year_spine, allowMissingColumns=True)
        .groupBy("county", "year")
        .agg(F.coalesce(megawatts(), F.lit(0.0)).alias("installed_mw"))
        .withColumn("cumulative_mw", F.sum("installed_mw").over(cumulative_window))
        .withColumn("goal_share", F.col("cumulative_mw") / goal.megawatts)
    )


def compute_yearly_capacity(
    connected_projects: DataFrame, cutoff_year: Column, goal: CapacityGoal
) -> DataFrame:
    """Aggregate installed capacity by `year`, up to and including `cutoff_year`.

    `total_installed_mw` is the yearly total; `goal_kw` is the portion that counts towards the goal.
    """
    projects_through_cutoff = connected_projects.filter(F.col("year") <= cutoff_year)
    return projects_through_cutoff.groupBy("year").agg(
        megawatts().alias("total_installed_mw"),
        F.sum(
            F.when(is_in_goal_period(goal, cutoff_year), F.col(SIZE_KW_COLUMN))
        ).alias("goal_kw"),
    )


def compute_goal_progress(
    yearly_capacity: DataFrame, cutoff_year: Column, goal: CapacityGoal
) -> DataFrame:
    """Aggregate the output of `compute_yearly_capacity` into a single row of goal progress.

    Returns no rows if `cutoff_year` is null.
    """
    remaining_mw = goal.megawatts - F.col("installed")
    total_installed = yearly_capacity.agg(
        (F.sum("goal_kw") / KW_PER_MW).alias("installed")
    )
    return total_installed.filter(cutoff_year.isNotNull()).select(
        "installed",
        remaining_mw.alias("remaining"),
        required_run_rate(remaining_mw, goal.last_year - cutoff_year).alias(
            ANNUAL_NEEDED_COLUMN
        ),
        year_end(cutoff_year).alias("as_of"),
        format_year_range(cutoff_year + 1, F.lit(goal.last_year)).alias("period"),
    )
