"""Views of the solar installations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.metrics import required_run_rate
from greentally.functions.periods import year_end
from greentally.operators.quality import check, max_below
from greentally.operators.selection import ascending, descending
from greentally.plans.solar.capacity import ANNUAL_NEEDED_COLUMN
from greentally.plans.solar.projects import (
    CITY_GOAL,
    KW_PER_MW,
    MAX_PLAUSIBLE_KW,
    SIZE_KW_COLUMN,
    CapacityGoal,
    filter_connected_projects,
    is_in_goal_period,
    megawatts,
    read_projects,
    get_solar_cutoff_year,
)

_PROJECT = ("project_id", "interconnection_date", "county", SIZE_KW_COLUMN)


def city_solar_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected projects in the city's counties, matching county case-insensitively."""
    return filter_connected_projects(read_projects(spark, data_dir)).select(*_PROJECT)


def goal_projects(
    spark: SparkSession, data_dir: str, *, goal: CapacityGoal = CITY_GOAL
) -> DataFrame:
    """Return the projects included in the published progress towards the goal."""
    in_goal_period = is_in_goal_period(goal, get_solar_cutoff_year(spark, data_dir))
    return city_solar_projects(spark, data_dir).filter(in_goal_period)


def project_goal_shares(
    spark: SparkSession, data_dir: str, *, goal: CapacityGoal = CITY_GOAL
) -> DataFrame:
    """Return each city project's size in megawatts and as a fraction of the goal."""
    size_mw = F.col(SIZE_KW_COLUMN) / KW_PER_MW
    return city_solar_projects(spark, data_dir).select(
        "project_id",
        size_mw.alias("mw"),
        (size_mw / goal.megawatts).alias("goal_share"),
    )


def suspect_solar_projects(
    spark: SparkSession, data_dir: str, *, max_kw: float = MAX_PLAUSIBLE_KW
) -> DataFrame:
    """Return connected projects whose size is zero, negative or implausibly large."""
    size_kw = F.col(SIZE_KW_COLUMN)
    is_connected = F.col("interconnection_date").isNotNull()
    return read_projects(spark, data_dir).filter(
        is_connected & ((size_kw <= 0) | (size_kw >= max_kw))
    )


def largest_solar_projects(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the `count` largest projects in the state."""
    projects = read_projects(spark, data_dir).select(*_PROJECT)
    return projects.orderBy(*descending(SIZE_KW_COLUMN), *ascending(*_PROJECT)).limit(
        count
    )


def statewide_solar_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the megawatts connected statewide per calendar year."""
    by_year = read_projects(spark, data_dir).groupBy(
        F.year("interconnection_date").alias("year")
    )
    return by_year.agg(megawatts().alias("installed_mw"))


def solar_installed_to_date(
    spark: SparkSession, data_dir: str, *, goal: CapacityGoal = CITY_GOAL
) -> DataFrame:
    """Return installed and remaining capacity for the goal, including the year in progress."""
    eligible_projects = filter_connected_projects(
        read_projects(spark, data_dir)
    ).filter(F.col("year") >= goal.first_year)
    return eligible_projects.agg(
        megawatts().alias("installed"),
        (goal.megawatts - megawatts()).alias("remaining"),
    )


def run_rate_history(
    spark: SparkSession, data_dir: str, *, goal: CapacityGoal = CITY_GOAL
) -> DataFrame:
    """Return the required annual run rate at each past year end, including years with no installs.

    As in the published rate, the year-end cutoff is 00:00 on 31 December.
    """
    cutoff_year = get_solar_cutoff_year(spark, data_dir)
    first_year = F.lit(goal.first_year)
    year = F.col("year")
    year_spine = F.explode(
        F.when(first_year <= cutoff_year, F.sequence(first_year, cutoff_year))
    ).alias("year")
    is_after_year_end = F.col("interconnection_date") > year_end(year).cast(
        "timestamp_ntz"
    )
    cumulative_mw = (
        F.sum(F.sum(SIZE_KW_COLUMN)).over(Window.orderBy("year")) / KW_PER_MW
    )
    remaining_mw = goal.megawatts - F.coalesce(cumulative_mw, F.lit(0.0))
    return (
        filter_connected_projects(read_projects(spark, data_dir))
        .filter(is_in_goal_period(goal, cutoff_year))
        .withColumn("year", year + is_after_year_end.cast("int"))
        .unionByName(
            spark.range(1, numPartitions=1).select(year_spine), allowMissingColumns=True
        )
        .groupBy("year")
        .agg(
            required_run_rate(remaining_mw, goal.last_year - year).alias(
                ANNUAL_NEEDED_COLUMN
            )
        )
    )


def check_solar_sizes(
    spark: SparkSession, data_dir: str, *, max_kw: float = MAX_PLAUSIBLE_KW
) -> DataFrame:
    """Check that the largest project size is below `max_kw`."""
    rule = max_below("largest_size_plausible", F.col(SIZE_KW_COLUMN), max_kw)
    return check(read_projects(spark, data_dir), rule)
