"""Predict whether registrations with a missing fuel type are electric.

The model is naive Bayes with three features: make, model year, and weight crossed with body type,
since batteries make a vehicle heavy for its body type. It is trained in a single aggregation pass.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.evaluation import evaluate_classifier, log_model_metrics
from greentally.operators.joins import broadcast_if_small
from greentally.operators.reshape import to_long
from greentally.plans.vehicles.registrations import (
    ELECTRIC,
    read_registrations,
    filter_road_vehicles,
)
from greentally.storage import materialize

# Weights are binned on a log scale, in steps of about 5%.
WEIGHT_BINS_PER_LOG_UNIT = 20
# Pseudo-count that smooths each feature value towards the base rate, damping rare values.
PRIOR_ROWS = 5


@dataclass(frozen=True)
class ElectricModel:
    """Model fitted by `fit_electric_model`: total and electric row counts per feature value."""

    counts: DataFrame
    base_rate: float | None
    newest_model_year: int | None

    def estimate(self, registrations: DataFrame) -> DataFrame:
        """Add the predicted probability `p_electric`, ignoring null and unseen feature values."""
        if self.base_rate is None:
            return registrations.withColumn("p_electric", F.lit(None).cast("double"))
        prior_log_odds = math.log(self.base_rate / (1 - self.base_rate))
        smoothed_rate = (F.col("electric") + PRIOR_ROWS * self.base_rate) / (
            F.col("rows") + PRIOR_ROWS
        )
        log_likelihood_ratio = (
            F.ln(smoothed_rate / (1 - smoothed_rate)) - prior_log_odds
        )

        # Clip to the newest model year seen in training, a better proxy than the base rate.
        year = F.col("model_year")
        year = F.when(year > self.newest_model_year, self.newest_model_year).otherwise(
            year
        )
        df = registrations
        log_odds = F.lit(prior_log_odds)
        for feature, value in _build_features(year).items():
            lookup = self.counts.filter(F.col("trait") == feature).select(
                F.col("value").alias("_value"),
                log_likelihood_ratio.alias(f"_{feature}"),
            )
            df = df.withColumn("_value", value).join(lookup, "_value", "left")
            log_odds += F.coalesce(f"_{feature}", F.lit(0.0))
        return df.select(
            *registrations.columns, (1 / (1 + F.exp(-log_odds))).alias("p_electric")
        )


def vehicle_electric_estimates(
    spark: SparkSession, data_dir: str, *, held_out_from: str = "2025-01-01"
) -> DataFrame:
    """Predict the probability that each registration with a missing fuel type is electric.

    Registrations on or after `held_out_from` are excluded from training and also scored. The
    model's metrics on this holdout set are logged.
    """
    labelled = filter_road_vehicles(read_registrations(spark, data_dir)).withColumn(
        "is_electric", F.upper(F.trim("fuel_type")) == ELECTRIC
    )
    is_holdout = F.col("reg_valid_date") >= F.lit(held_out_from).cast("date")
    should_score = F.col("fuel_type").isNull() | F.coalesce(is_holdout, F.lit(False))
    scored = fit_electric_model(labelled.filter(~should_score)).estimate(
        labelled.filter(should_score)
    )
    predictions = materialize(
        scored.select("vin", "reg_valid_date", "is_electric", "p_electric")
    )
    metrics = evaluate_classifier(predictions, "is_electric", "p_electric")
    log_model_metrics("vehicle_electric_estimates", metrics)
    return predictions


def fit_electric_model(registrations: DataFrame) -> ElectricModel:
    """Fit the model to registrations labelled with `is_electric`."""
    features = to_long(
        registrations,
        ["is_electric"],
        _build_features(F.col("model_year")),
        "trait",
        "value",
    )
    counts = broadcast_if_small(
        features.groupBy("trait", "value").agg(
            F.count("*").alias("rows"), F.count_if("is_electric").alias("electric")
        )
    )
    year_counts = counts.filter(F.col("trait") == "year")
    n_rows, n_electric, newest_model_year = year_counts.agg(
        F.sum("rows"), F.sum("electric"), F.max(F.col("value").try_cast("int"))
    ).first()
    return ElectricModel(
        counts, (n_electric + 0.5) / (n_rows + 1) if n_rows else None, newest_model_year
    )


def _build_features(model_year: Column) -> dict[str, Column]:
    weight_bin = F.floor(F.ln("unladen_weight") * WEIGHT_BINS_PER_LOG_UNIT).cast(
        "string"
    )
    return {
        "make": F.col("make"),
        "year": model_year.cast("string"),
        "build": F.concat(weight_bin, F.lit(" "), "body_type"),
    }
