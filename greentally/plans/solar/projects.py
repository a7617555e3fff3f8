"""Constants, readers and column expressions shared by the solar jobs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import is_in_ignore_case
from greentally.functions.periods import CALENDAR_YEAR, year_end
from greentally.plans.counties import CITY_COUNTIES
from greentally.sources.metadata import get_last_complete_year
from greentally.sources.tables import read_table

SIZE_KW_COLUMN = "estimated_pv_system_size"
KW_PER_MW = 1000
YEARLY_MW_BOUNDS = (0, 500)
MAX_PLAUSIBLE_KW = 5_000


class CapacityGoal(NamedTuple):
    """Target `megawatts` to connect from the start of `first_year` to the end of `last_year`."""

    megawatts: float = 1000
    first_year: int = 2014
    last_year: int = 2030


CITY_GOAL = CapacityGoal()


def read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all solar installations in the state."""
    return read_table(spark, data_dir, "solar_projects")


def get_solar_cutoff_year(spark: SparkSession, data_dir: str) -> Column:
    """Return the last calendar year with complete installation data."""
    return get_last_complete_year(spark, data_dir, "solar_projects", CALENDAR_YEAR)


def filter_connected_projects(
    projects: DataFrame, counties: Sequence[str] = CITY_COUNTIES
) -> DataFrame:
    """Filter to connected projects in `counties` and add their interconnection `year`."""
    connection_date = F.col("interconnection_date")
    connected_projects = projects.filter(
        is_in_ignore_case(F.col("county"), counties) & connection_date.isNotNull()
    )
    return connected_projects.withColumn("year", F.year(connection_date))


def megawatts(condition: Column | None = None) -> Column:
    """Sum the capacity in MW of projects matching `condition`; null if none has a size."""
    size_kw = F.col(SIZE_KW_COLUMN)
    return (
        F.sum(size_kw if condition is None else F.when(condition, size_kw)) / KW_PER_MW
    )


def is_in_goal_period(goal: CapacityGoal, cutoff: Column) -> Column:
    """Check whether a project was connected between the goal's start and the as-of date.

    The as-of date is 00:00 on 31 December of `cutoff`, so a connection later that day is included
    in the yearly series but not yet in the goal progress.
    """
    start = F.make_date(F.lit(goal.first_year), F.lit(1), F.lit(1)).cast(
        "timestamp_ntz"
    )
    return F.col("interconnection_date").between(
        start, year_end(cutoff).cast("timestamp_ntz")
    )
