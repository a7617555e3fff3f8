"""Export building filings as CSV for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from greentally.operators.selection import ascending
from greentally.plans.buildings.filings import USE_TYPE_COLUMN, read_filings
from greentally.sinks.csv_files import read_csv, write_csv
from greentally.sinks.folders import replacing
from greentally.storage import output_path

EXPORTED_COLUMNS = (
    "property_id",
    "report_year",
    "energy_star_score",
    "address_1",
    "city",
    USE_TYPE_COLUMN,
    "latitude",
    "longitude",
    "notes",
)
# Multiline CSV files are not splittable, so this limits how much a single task reads.
ROWS_PER_FILE = 1_000_000


def building_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all filings unchanged as CSV, partitioned by report year, and read them back.

    Each task sorts and writes its own rows, which avoids a shuffle and skew from large years.
    """
    filings = read_filings(spark, data_dir).select(*EXPORTED_COLUMNS)
    sorted_filings = filings.sortWithinPartitions(
        "report_year", *ascending("property_id")
    )
    path = output_path(spark, out_dir, "building_filings")
    with replacing(spark, path) as staging_path:
        write_csv(sorted_filings, staging_path, ["report_year"], ROWS_PER_FILE)
    return read_csv(spark, path, filings.schema)
