"""Model evaluation metrics for held-out data."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PROBABILITY_BINS = 10_000


def evaluate_regression(
    df: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the mean and approximate median absolute error of model and baseline."""
    errors = {
        "error": F.abs(F.col(prediction_col) - F.col(label_col)),
        "baseline_error": F.abs(F.col(baseline_col) - F.col(label_col)),
    }
    return df.agg(
        F.count(errors["error"]).alias("n_rows"),
        *(F.avg(errors[name]).alias(f"mean_{name}") for name in errors),
        *(
            F.percentile_approx(errors[name], 0.5).alias(f"approx_median_{name}")
            for name in errors
        ),
    )


def evaluate_classifier(
    df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the approximate ROC AUC and the predicted and actual share of positives.

    Probabilities are grouped into narrow bins, so only the bins are sorted rather than all rows.
    """
    bins = (
        df.dropna(subset=[label_col, probability_col])
        .groupBy(F.floor(F.col(probability_col) * PROBABILITY_BINS).alias("bin"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
            F.sum(probability_col).alias("expected"),
        )
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        (positives + negatives).cast("long").alias("n_rows"),
        F.try_divide(F.sum("wins"), positives * negatives).alias(
            "approx_area_under_roc"
        ),
        F.try_divide(F.sum("expected"), positives + negatives).alias("predicted_share"),
        F.try_divide(positives, positives + negatives).alias("true_share"),
    )


def log_model_metrics(model_name: str, metrics: DataFrame) -> None:
    """Log a model's held-out `metrics`, given as a single-row DataFrame."""
    log.info("Held-out quality of %s: %s", model_name, metrics.first().asDict())


def log_excluded_rows(model_name: str, count: int | None, description: str) -> None:
    """Warn that `count` rows were excluded from training, if there are any."""
    if count:
        log.warning("%s did not learn from %d %s", model_name, count, description)
