"""Audits of air quality values that fail validation, or are dropped or duplicated by joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.joins import join_null_safe
from greentally.operators.quality import Bounds, is_violated, check, in_range
from greentally.operators.selection import descending, top_n_per_key
from greentally.plans.air.values import (
    VALUE_BOUNDS,
    filter_district_values,
    read_air_values,
)
from greentally.sources.metadata import read_measure_metadata
from greentally.sources.tables import read_table


def air_failure_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    bounds: Bounds = VALUE_BOUNDS,
    per_group: int = 20
) -> DataFrame:
    """Return violation counts and sample invalid district values per measure and period.

    Each sample holds up to `per_group` rows, in descending order of `geo_id` and `value`.
    """
    keys = ["measure_id", "time_period_id"]
    rule = in_range("value", bounds)
    values = filter_district_values(read_air_values(spark, data_dir))
    violations = values.filter(is_violated(rule.holds))
    samples = top_n_per_key(
        violations, keys, descending("geo_id", "value"), per_group, "position"
    )
    return join_null_safe(samples, check(values, rule, by=keys), keys).select(
        *keys, "position", "geo_id", "value", "n_rows", "n_violations"
    )


def air_measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's values with its metadata.

    Values are dropped from published output if the measure has no metadata row or their period is
    unknown (`n_orphans`). They are duplicated if the measure has multiple metadata rows.
    """
    metadata_counts = (
        read_measure_metadata(spark, data_dir)
        .groupBy("measure_id")
        .agg(
            F.count("*").alias("n_listings"),
            F.min("measure_name").alias("measure_name"),
        )
    )
    periods = read_table(spark, data_dir, "air_periods").withColumn(
        "known", F.lit(True)
    )
    value_counts = (
        read_air_values(spark, data_dir)
        .groupBy("measure_id", "time_period_id")
        .count()
        .join(periods, "time_period_id", "left")
        .groupBy("measure_id")
        .agg(
            F.sum("count").alias("n_values"),
            F.count("known").alias("n_periods"),
            F.sum(F.when(F.col("known").isNull(), F.col("count"))).alias("n_orphans"),
        )
    )
    coverage = metadata_counts.join(value_counts, "measure_id", "full").filter(
        F.col("measure_id").isNotNull()
    )
    return coverage.fillna(
        0, subset=["n_listings", "n_values", "n_periods", "n_orphans"]
    )
