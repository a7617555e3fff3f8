"""The four published emissions outputs and the job that publishes them together."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.labels import recode
from greentally.operators.quality import Bounds, Rule, check
from greentally.operators.reshape import to_long, union_all
from greentally.plans.emissions.inventory import (
    BASELINE_YEAR,
    BUILDINGS_SECTOR,
    LABEL_COLUMNS,
    TRANSPORT_SECTOR,
    WASTE_SECTOR,
    build_change_aggregates,
    citywide,
    read_inventory,
    filter_sector_rows,
    sum_year_columns,
    get_year_columns,
)
from greentally.sinks.publish import CsvOutput, Files, publish_if_valid
from greentally.storage import materialize_summary

# Source labels that are reported as a single fuel.
FUEL_GROUPS = {"Fuel oil": ("#2 fuel oil", "#4 fuel oil", "#6 fuel oil")}
# Expected range of annual emissions per sector, in tonnes.
SECTOR_BOUNDS = {
    TRANSPORT_SECTOR: (5_000_000, 25_000_000),
    BUILDINGS_SECTOR: (20_000_000, 80_000_000),
    WASTE_SECTOR: (500_000, 4_000_000),
}


def emissions_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    baseline_year: int = BASELINE_YEAR,
    sector_bounds: Mapping[str, Bounds] = SECTOR_BOUNDS,
    min_fuel_total: float = 10_000,
    change_bounds: Bounds = (-3, 3),
    files: Files = Files(),
) -> DataFrame:
    """Validate the four emissions outputs, publish only if all pass, and return the report.

    The inventory is scanned once and pre-aggregated by its label columns for all four outputs.
    """
    inventory = read_inventory(spark, data_dir)
    totals = materialize_summary(
        inventory.groupBy(*LABEL_COLUMNS).agg(*sum_year_columns(inventory))
    )
    sectors = compute_sector_totals(totals)
    fuels = compute_building_fuel_totals(totals)
    buildings = compute_building_changes(totals, baseline_year)
    transport = compute_transport_changes(totals, baseline_year)
    is_valid_change = F.col("pct_change").between(*change_bounds)
    reports = [
        check(sectors, *build_sector_rules(sector_bounds)),
        check(fuels, Rule("building_fuel", F.col("total") >= min_fuel_total)),
        check(buildings, Rule("building_change", is_valid_change)),
        check(transport, Rule("transport_change", is_valid_change)),
    ]
    report = materialize_summary(union_all(reports))

    def with_year_in_header(changes: DataFrame) -> DataFrame:
        header = f"total_{max(get_year_columns(inventory))}"
        return changes.drop("latest_year", header).withColumnRenamed(
            "total_latest", header
        )

    category = "category_label"
    outputs = [
        CsvOutput("emissions_by_sector", sectors, ["year", "sector"]),
        CsvOutput("building_emissions_by_fuel", fuels, [category, "source_group"]),
        CsvOutput(
            "building_emissions_change",
            with_year_in_header(buildings),
            [category, "source_label"],
        ),
        CsvOutput(
            "transport_emissions_change", with_year_in_header(transport), [category]
        ),
    ]
    return report.withColumn(
        "published", F.lit(publish_if_valid(report, outputs, out_dir, files))
    )


def emissions_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emissions by sector and year."""
    return compute_sector_totals(read_inventory(spark, data_dir))


def building_emissions_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the latest year's building emissions by category and fuel, combining fuel oils."""
    return compute_building_fuel_totals(read_inventory(spark, data_dir))


def building_emissions_change(
    spark: SparkSession, data_dir: str, *, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return the change in building emissions since the baseline year, by category and fuel."""
    return compute_building_changes(read_inventory(spark, data_dir), baseline_year)


def transport_emissions_change(
    spark: SparkSession, data_dir: str, *, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Return the change in transport emissions since the baseline year, by category."""
    return compute_transport_changes(read_inventory(spark, data_dir), baseline_year)


def compute_sector_totals(inventory: DataFrame) -> DataFrame:
    """Compute `total` by `year` and `sector`, aggregating first so fewer rows are unpivoted."""
    wide_df = (
        filter_sector_rows(inventory)
        .groupBy("sector")
        .agg(*sum_year_columns(inventory))
    )
    long_df = to_long(wide_df, ["sector"], get_year_columns(inventory), "year", "total")
    return long_df.select("year", "sector", "total")


def compute_building_fuel_totals(inventory: DataFrame) -> DataFrame:
    """Sum the latest year's building emissions by `category_label` and `source_group`."""
    year_columns = get_year_columns(inventory)
    source_group = recode(F.col("source_label"), FUEL_GROUPS).alias("source_group")
    by_fuel = filter_building_rows(inventory).groupBy("category_label", source_group)
    return by_fuel.agg(F.sum(year_columns[max(year_columns)]).alias("total"))


def compute_building_changes(inventory: DataFrame, baseline_year: int) -> DataFrame:
    """Compute the change in building emissions since `baseline_year` by category and source."""
    by_source = filter_building_rows(inventory).groupBy(
        "category_label", "source_label"
    )
    return by_source.agg(*build_change_aggregates(inventory, baseline_year))


def compute_transport_changes(inventory: DataFrame, baseline_year: int) -> DataFrame:
    """Compute the change in transport emissions since `baseline_year` by category."""
    df = inventory.filter(F.col("sectors_sector") == TRANSPORT_SECTOR)
    return df.groupBy("category_label").agg(
        *build_change_aggregates(inventory, baseline_year)
    )


def filter_building_rows(inventory: DataFrame) -> DataFrame:
    """Filter to citywide building energy rows, excluding fugitive emissions and biofuel."""
    return citywide(inventory).filter(
        (F.col("sectors_sector") == BUILDINGS_SECTOR)
        & (F.col("category_label") != "Fugitive")
        & (F.col("source_label") != "Biofuel")
    )


def build_sector_rules(sector_bounds: Mapping[str, Bounds]) -> list[Rule]:
    """Build a range rule per sector for `compute_sector_totals`; a missing sector fails its rule."""
    return [
        Rule(sector, F.col("total").between(*bounds), scope=F.col("sector") == sector)
        for sector, bounds in sector_bounds.items()
    ]
