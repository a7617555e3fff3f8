"""Views of the emissions inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import year_in
from greentally.operators.quality import check
from greentally.operators.reshape import find_columns_containing, to_long
from greentally.plans.emissions.inventory import (
    BASELINE_YEAR,
    LABEL_COLUMNS,
    build_change_aggregates,
    citywide,
    read_inventory,
    filter_sector_rows,
    sum_year_columns,
    get_year_columns,
)
from greentally.plans.emissions.results import (
    SECTOR_BOUNDS,
    build_sector_rules,
    compute_sector_totals,
)


def latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's emissions from the latest year column."""
    inventory = read_inventory(spark, data_dir)
    year, column = max(get_year_columns(inventory).items())
    return inventory.select(
        *LABEL_COLUMNS,
        "district_id",
        F.lit(year).alias("year"),
        F.col(column).alias("tco2e")
    )


def inventory_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each calendar-year column: its year, non-null count and whether jobs use it."""
    inventory = read_inventory(spark, data_dir)
    counts = inventory.agg(
        *(
            F.count(name).alias(name)
            for name in find_columns_containing(inventory, "cy_")
        )
    )
    name = F.col("name")
    return counts.unpivot([], None, "name", "n_values").withColumns(
        {
            "year": year_in(name),
            "is_used": name.isin(*get_year_columns(inventory).values()),
        }
    )


def district_emissions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emissions in the citywide inventory per district and year."""
    inventory = read_inventory(spark, data_dir)
    wide_totals = (
        citywide(filter_sector_rows(inventory))
        .groupBy("district_id")
        .agg(*sum_year_columns(inventory))
    )
    return to_long(
        wide_totals, ["district_id"], get_year_columns(inventory), "year", "total"
    )


def sector_emissions_change(
    spark: SparkSession, data_dir: str, *, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return each sector's change in emissions since the baseline year."""
    inventory = read_inventory(spark, data_dir)
    return (
        filter_sector_rows(inventory)
        .groupBy("sector")
        .agg(*build_change_aggregates(inventory, baseline_year))
    )


def check_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sector's yearly totals against its bounds without publishing."""
    return check(
        compute_sector_totals(read_inventory(spark, data_dir)),
        *build_sector_rules(SECTOR_BOUNDS)
    )
