"""Additional inventory analyses: a long-format table, a drill-down and trend projections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.metrics import relative_change
from greentally.operators.reshape import to_long
from greentally.plans.emissions.inventory import (
    BASELINE_YEAR,
    LABEL_COLUMNS,
    TOTAL_LABEL,
    build_change_aggregates,
    citywide,
    read_inventory,
    filter_sector_rows,
    sum_year_columns,
    get_year_columns,
)
from greentally.sinks.folders import replace_table
from greentally.storage import output_path


def emissions_tidy_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the inventory's year columns, write it partitioned by year, and read it back."""
    inventory = read_inventory(spark, data_dir)
    id_columns = [*LABEL_COLUMNS, "district_id"]
    long_df = to_long(
        inventory, id_columns, get_year_columns(inventory), "year", "tco2e"
    )
    path = output_path(spark, out_dir, "emissions_tidy_table")
    return replace_table(long_df.select("year", *id_columns, "tco2e"), path, ["year"])


def emissions_drilldown(
    spark: SparkSession, data_dir: str, *, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Roll up citywide emissions and their change by sector, category and source.

    `level` is the number of grouping columns for a row (0 for the grand total). It distinguishes
    a subtotal from a group with a null label.
    """
    inventory = read_inventory(spark, data_dir)
    dimensions = ("sector", "category_label", "source_label")
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("level")
    grouped = citywide(filter_sector_rows(inventory)).rollup(*dimensions)
    totals = grouped.agg(level, *build_change_aggregates(inventory, baseline_year))
    return totals.select("level", *totals.drop("level").columns)


def emissions_trend_projection(
    spark: SparkSession, data_dir: str, *, target_year: int = 2030
) -> DataFrame:
    """Project annual emissions per district and sector to `target_year` by linear regression."""
    inventory = read_inventory(spark, data_dir)
    keys = ["district_id", "sector"]
    sector_rows = citywide(filter_sector_rows(inventory)).dropna(subset="district_id")
    wide_df = sector_rows.groupBy(*keys).agg(*sum_year_columns(inventory))
    long_df = to_long(wide_df, keys, get_year_columns(inventory), "year", "total")
    # Center on the target year so that the intercept is the projected value.
    year_offset = F.col("year") - target_year
    return long_df.groupBy(*keys).agg(
        F.count("total").cast("int").alias("n_years"),
        F.regr_slope("total", year_offset).alias("slope"),
        F.regr_intercept("total", year_offset).alias(f"projected_{target_year}"),
    )


def emissions_total_gaps(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Return the districts and years whose stated total differs from the sum of their sectors.

    Published totals are summed from the sectors, so they will not match the stated total in these
    cases. `gap` is the relative difference of the stated total from that sum.
    """
    inventory = read_inventory(spark, data_dir)
    keys = ["inventory_type", "district_id"]
    year_columns = get_year_columns(inventory)
    is_total = F.col("sectors_sector") == TOTAL_LABEL

    def build_totals_struct(name: str) -> Column:
        stated_total, sector_sum = (
            F.sum(F.when(cond, F.col(name))) for cond in (is_total, ~is_total)
        )
        return F.struct(
            stated_total.alias("stated_total"), sector_sum.alias("sector_sum")
        ).alias(name)

    wide_df = inventory.groupBy(*keys).agg(
        *map(build_totals_struct, year_columns.values())
    )
    stated_total = F.col("stated_total")
    sector_sum = F.col("sector_sum")
    return (
        to_long(wide_df, keys, year_columns, "year", "totals")
        .select(*keys, "year", "totals.*")
        .filter(F.abs(stated_total - sector_sum) > tolerance * F.abs(sector_sum))
        .withColumn("gap", relative_change(stated_total, sector_sum))
    )
