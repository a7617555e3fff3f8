"""Portal dataset metadata: update times and measure definitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.periods import previous_period_end, to_local_date
from greentally.sources.tables import broadcast_if_small, read_table


def get_last_complete_year(
    spark: SparkSession, data_dir: str, dataset: str, year_end: str
) -> Column:
    """Return the last complete year as of the latest update to `dataset`, as a literal.

    Later rows belong to a partial year and would show a misleading drop. If the update time is
    missing or unparseable, the literal is null, so comparisons against it match no rows.
    """
    updated_date = to_local_date(F.col("data_updated_at"))
    row = (
        read_table(spark, data_dir, "dataset_metadata")
        .filter(F.col("dataset") == dataset)
        .select(F.year(previous_period_end(updated_date, year_end)))
        .first()
    )
    return F.lit(row[0] if row else None).cast("int")


def read_measure_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `measure_id`, `measure_name` and `unit` for each air measure in the metadata."""
    metadata = read_table(spark, data_dir, "dataset_metadata")
    return metadata.select(F.inline("measures")).withColumnRenamed(
        "display_type", "unit"
    )


def with_measure_names(df: DataFrame, data_dir: str) -> DataFrame:
    """Add `measure_name` and `unit` with an inner join on `measure_id`.

    Returns one row per matching metadata entry, so unmatched measures are dropped.
    """
    measures = read_measure_metadata(df.sparkSession, data_dir)
    return df.join(
        broadcast_if_small(measures, data_dir, "dataset_metadata"), "measure_id"
    )
