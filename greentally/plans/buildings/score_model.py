"""Impute missing energy scores for building filings.

A score mostly reflects a building's energy use intensity (EUI) relative to buildings of the same
use type. The model therefore consists of two lookup tables: the median EUI per use type, and the
median score at each ratio to that EUI. Both are computed from one histogram of the filings.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.evaluation import (
    evaluate_regression,
    log_excluded_rows,
    log_model_metrics,
)
from greentally.operators.joins import broadcast_if_small
from greentally.plans.buildings.filings import (
    USE_TYPE_COLUMN,
    read_filings,
    parse_valid_score,
)
from greentally.storage import materialize

# EUI is binned on a log scale, with a bin width of about 2.5%.
BINS_PER_LOG_UNIT = 40
# An EUI more than about 20x above or below the median is treated as a filing error.
MAX_BIN_OFFSET = 120


@dataclass(frozen=True)
class ScoreModel:
    """Model fitted by `fit_score_model`. `curve` has a score per bin offset from the median EUI."""

    typical_by_use: DataFrame
    typical_step: float | None
    curve: np.ndarray
    median_score: float | None

    def estimate(self, filings: DataFrame) -> DataFrame:
        """Add `estimated_score`, falling back to the median score for a missing or outlier EUI."""
        binned = filings.withColumn("step", _bin_intensity())
        max_steps = len(self.curve) // 2
        with_offsets = _with_offset(
            binned, self.typical_by_use, self.typical_step, max_steps
        )
        curve_score = F.get(F.lit(self.curve), F.col("offset") + max_steps)
        score = F.coalesce(curve_score, F.lit(self.median_score).cast("double"))
        return with_offsets.select(*filings.columns, score.alias("estimated_score"))


def building_score_estimates(
    spark: SparkSession, data_dir: str, *, max_steps: int = MAX_BIN_OFFSET
) -> DataFrame:
    """Estimate a score for every filing in the latest report year, training only on earlier years.

    Logs the error against that year's actual scores alongside a median baseline. Also logs how
    many training filings were excluded for an EUI missing or over `max_steps` bins (2.5% each)
    from the median.
    """
    filings = read_filings(spark, data_dir).withColumn(
        "actual_score", parse_valid_score()
    )
    year = F.col("report_year")
    latest_year = filings.agg(F.max("report_year")).first()[0]
    model = fit_score_model(filings.filter(year < latest_year), max_steps)
    output_columns = ("property_id", "site_eui", "actual_score", "estimated_score")
    estimates = materialize(
        model.estimate(filings.filter(year == latest_year)).select(*output_columns)
    )
    with_baseline = estimates.withColumn(
        "median_score", F.lit(model.median_score).cast("double")
    )
    metrics = evaluate_regression(
        with_baseline, "actual_score", "estimated_score", "median_score"
    )
    log_model_metrics("building_score_estimates", metrics)
    return estimates


def fit_score_model(filings: DataFrame, max_steps: int = MAX_BIN_OFFSET) -> ScoreModel:
    """Fit the model to the filings that have an `actual_score`.

    Medians are computed over binned values, so aggregation state stays small at any input size.
    """
    histogram = materialize(
        filings.dropna(subset="actual_score")
        .groupBy(
            USE_TYPE_COLUMN,
            _bin_intensity().alias("step"),
            F.rint("actual_score").alias("score"),
        )
        .count()
    )
    median_bin, median_score = histogram.agg(_median("step"), _median("score")).first()
    use_type_medians = broadcast_if_small(
        histogram.groupBy(USE_TYPE_COLUMN).agg(_median("step").alias("typical"))
    )
    by_offset = _with_offset(
        histogram, use_type_medians, median_bin, max_steps
    ).groupBy("offset")
    medians = by_offset.agg(_median("score"), F.sum("count")).collect()
    excluded_count = sum(count for offset, _, count in medians if offset is None)
    log_excluded_rows(
        "building_score_estimates",
        excluded_count,
        "filings without a plausible intensity",
    )
    points = sorted(
        (offset, score) for offset, score, _ in medians if offset is not None
    )
    curve = (
        np.interp(range(-max_steps, max_steps + 1), *zip(*points))
        if points
        else np.empty(0)
    )
    return ScoreModel(use_type_medians, median_bin, curve, median_score)


def _bin_intensity() -> Column:
    return F.rint(F.ln("site_eui") * BINS_PER_LOG_UNIT)


def _with_offset(
    df: DataFrame,
    use_type_medians: DataFrame,
    fallback_bin: float | None,
    max_steps: int,
) -> DataFrame:
    """Add the bin `offset` from the use type's median EUI, or null if beyond `max_steps`."""
    offset = F.floor(F.col("step") - F.coalesce("typical", F.lit(fallback_bin))).cast(
        "int"
    )
    valid_offset = F.when(F.abs(offset) <= max_steps, offset)
    return df.join(use_type_medians, USE_TYPE_COLUMN, "left").withColumn(
        "offset", valid_offset
    )


def _median(column: str) -> Column:
    return F.percentile(column, 0.5, F.col("count"))
