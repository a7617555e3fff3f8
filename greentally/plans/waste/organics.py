"""Counts of buildings and schools with organics collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.quality import Rule, max_below
from greentally.operators.reshape import to_long
from greentally.sinks.publish import CsvOutput, Files, publish_table
from greentally.sources.tables import read_table

SMALL_BUILDINGS_COLUMN = "number_of_1_9_unit_buildings"
LARGE_BUILDINGS_COLUMN = "number_of_10_unit_buildings"
SCHOOLS_COLUMN = "total_number_of_schools_receiving_curbside_organics_collection"

# Maps each published measure to its source column.
MEASURES = {
    SMALL_BUILDINGS_COLUMN: SMALL_BUILDINGS_COLUMN,
    LARGE_BUILDINGS_COLUMN: LARGE_BUILDINGS_COLUMN,
    SCHOOLS_COLUMN: "number_of_schools",
}


def organics_participation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schools_cap: int = 10_000,
    small_buildings_cap: int = 5_000_000,
    files: Files = Files(),
) -> DataFrame:
    """Publish yearly organics participation counts, one row per fiscal year and measure."""

    def get_measure_count(measure: str) -> Column:
        return F.when(F.col("measure") == measure, F.col("count"))

    organics_df = read_table(spark, data_dir, "organics")
    counts_df = to_long(organics_df, ["fiscal_year"], MEASURES, "measure", "count")
    rules = [
        Rule("count_not_negative", F.col("count") >= 0),
        max_below("schools_below_cap", get_measure_count(SCHOOLS_COLUMN), schools_cap),
        max_below(
            "small_buildings_below_cap",
            get_measure_count(SMALL_BUILDINGS_COLUMN),
            small_buildings_cap,
        ),
    ]
    output = CsvOutput(
        "organics_participation", counts_df, ["fiscal_year", "measure", "count"]
    )
    return publish_table(output, rules, out_dir, files)
