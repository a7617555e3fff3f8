"""Shared constants and helpers for the `ghg_inventory` table, which has one column per year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.metrics import relative_change
from greentally.operators.reshape import find_year_columns
from greentally.sources.tables import read_table

# Matches year column names. If a year has both variants, the longer name takes precedence.
YEAR_COLUMN_PATTERN = r"cy_([0-9]{4})_tco2e(?:_100_yr_gwp)?"
BASELINE_YEAR = 2005

# Label values used in the inventory.
BUILDINGS_SECTOR = "Stationary Energy"
TRANSPORT_SECTOR = "Transportation"
WASTE_SECTOR = "Waste"
TOTAL_LABEL = "Total"
CITYWIDE_INVENTORY = "GPC"

LABEL_COLUMNS = ("sectors_sector", "inventory_type", "category_label", "source_label")


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full emissions inventory."""
    return read_table(spark, data_dir, "ghg_inventory")


def get_year_columns(inventory: DataFrame) -> dict[int, str]:
    """Map years to column names using the schema, so new years need no code change."""
    return find_year_columns(inventory.columns, YEAR_COLUMN_PATTERN)


def sum_year_columns(inventory: DataFrame) -> list[Column]:
    """Return a sum expression for each year column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in get_year_columns(inventory).values()]


def filter_sector_rows(inventory: DataFrame) -> DataFrame:
    """Return rows that have a `sector`, excluding total rows to avoid double counting."""
    df = inventory.withColumnRenamed("sectors_sector", "sector")
    return df.filter(F.col("sector") != TOTAL_LABEL)


def citywide(inventory: DataFrame) -> DataFrame:
    """Filter to the citywide inventory, as opposed to the government-only inventory."""
    return inventory.filter(F.col("inventory_type") == CITYWIDE_INVENTORY)


def build_change_aggregates(inventory: DataFrame, baseline_year: int) -> list[Column]:
    """Build aggregates for the baseline total, the latest year's total and the relative change."""
    year_columns = get_year_columns(inventory)
    if baseline_year not in year_columns:
        raise ValueError(
            f"The inventory has no column for the baseline year {baseline_year}"
        )
    baseline = F.sum(year_columns[baseline_year])
    latest = F.sum(year_columns[max(year_columns)])
    return [
        F.lit(max(year_columns)).alias("latest_year"),
        baseline.alias(f"total_{baseline_year}"),
        latest.alias("total_latest"),
        relative_change(latest, baseline).alias("pct_change"),
    ]
