"""Data quality and freshness reports for the raw tables, before any processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.periods import (
    CITY_TIMEZONE,
    previous_period_end,
    to_local_date,
)
from greentally.operators.quality import Rule, check
from greentally.operators.reshape import to_long, union_tagged
from greentally.plans.agencies.readings import year_to_date
from greentally.plans.air.values import is_within_bounds
from greentally.plans.buildings.filings import NOT_AVAILABLE, parse_valid_score
from greentally.plans.solar.projects import SIZE_KW_COLUMN
from greentally.plans.waste.tonnage import REFUSE_COLUMN
from greentally.sources.tables import read_table

FREQUENCIES = ("YE", "YE-JUN", "QE", "ME", "W", "D")
VIN_PATTERN = r"\A[A-Z0-9]{17}\z"


def raw_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a row-level quality check on each large raw table and return a combined report."""
    is_valid_score = (
        F.col("energy_star_score") == NOT_AVAILABLE
    ) | parse_valid_score().isNotNull()
    rules = {
        "tonnage": Rule("refuse_not_negative", F.col(REFUSE_COLUMN) >= 0),
        "air_values": Rule("value_in_range", is_within_bounds()),
        "solar_projects": Rule("size_positive", F.col(SIZE_KW_COLUMN) > 0),
        "agency_indicators": Rule("ytd_numeric", year_to_date().isNotNull()),
        "building_scores": Rule("score_valid", is_valid_score),
        "vehicles": Rule("vin_form", F.col("vin").rlike(VIN_PATTERN)),
        "chargers": Rule(
            "located", F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        ),
    }
    reports = {
        name: check(read_table(spark, data_dir, name), rule)
        for name, rule in rules.items()
    }
    report = union_tagged(reports, "table_name")
    return report.select("rule", "table_name", "n_rows", "n_violations", "passed")


def last_complete_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    frequencies: Sequence[str] = FREQUENCIES,
    zone: str = CITY_TIMEZONE,
) -> DataFrame:
    """Return the last complete period's end date per dataset and frequency, as of its update."""
    updates = read_table(spark, data_dir, "dataset_metadata").select(
        "dataset", to_local_date(F.col("data_updated_at"), zone).alias("update_date")
    )
    period_ends = {
        freq: previous_period_end(F.col("update_date"), freq) for freq in frequencies
    }
    periods = to_long(updates, updates.columns, period_ends, "freq", "period_end")
    return periods.select("dataset", "freq", "update_date", "period_end")
