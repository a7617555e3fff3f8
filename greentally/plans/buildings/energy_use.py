"""Benchmark building energy use intensity (EUI) against peers of the same use type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.joins import broadcast_if_small
from greentally.operators.ordered import exact_median
from greentally.operators.selection import top_n_per_key
from greentally.plans.buildings.filings import (
    USE_TYPE_COLUMN,
    last_submitted,
    read_latest_filings,
    filter_metered_filings,
    read_filings,
)
from greentally.storage import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def building_retrofit_targets(
    spark: SparkSession, data_dir: str, *, per_district: int = 10
) -> DataFrame:
    """Return the top `per_district` properties in each district by excess energy use.

    Uses each property's latest complete filing in the latest report year. Excess energy is what it
    would save at the median EUI for its use type, so large buildings rank above small ones.
    """
    complete_filings = filter_metered_filings(
        read_latest_filings(spark, data_dir)
    ).dropna(subset=["district_id", USE_TYPE_COLUMN])
    property_columns = (
        "site_eui",
        "gross_floor_area",
        "district_id",
        F.col(USE_TYPE_COLUMN).alias("use_type"),
    )
    properties = materialize(
        last_submitted(complete_filings).select("property_id", *property_columns)
    )
    peer_medians = exact_median(
        properties, ["use_type"], F.col("site_eui"), "peer_median"
    )
    excess_energy = (F.col("site_eui") - F.col("peer_median")) * F.col(
        "gross_floor_area"
    )
    above_median = (
        properties.join(broadcast_if_small(peer_medians), "use_type")
        .withColumn("excess_energy", excess_energy)
        .filter(F.col("excess_energy") > 0)
    )
    sort_order = [F.round("excess_energy", 2).desc(), F.asc("property_id")]
    targets = top_n_per_key(
        above_median, ["district_id"], sort_order, per_district, "position"
    )
    output_columns = (
        "property_id",
        "use_type",
        "site_eui",
        "peer_median",
        "excess_energy",
    )
    return targets.select("district_id", "position", *output_columns)


def approx_building_eui_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate EUI percentiles per report year and use type.

    Each task shuffles a bounded-size sketch per group instead of the raw values. Each estimate is
    an observed value with a relative rank error of at most `rank_error`.
    """
    estimates = F.percentile_approx(
        "site_eui", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        read_filings(spark, data_dir)
        .filter(F.col("report_year").isNotNull() & (F.col("site_eui") > 0))
        .groupBy("report_year", F.col(USE_TYPE_COLUMN).alias("use_type"))
        .agg(
            F.count("*").alias("n_filings"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
