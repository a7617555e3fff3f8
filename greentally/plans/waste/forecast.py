"""Forecast each district's monthly refuse tonnage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.periods import to_month_index
from greentally.operators.evaluation import (
    evaluate_regression,
    log_excluded_rows,
    log_model_metrics,
)
from greentally.operators.selection import global_max
from greentally.plans.waste.tonnage import read_district_reports, compute_monthly_refuse
from greentally.storage import materialize

# Monthly totals of this magnitude or more are excluded from training to avoid overflow.
MAX_PLAUSIBLE_TONS = 1e100


def refuse_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    min_history: int = 24,
    max_tons: float = MAX_PLAUSIBLE_TONS,
) -> DataFrame:
    """Forecast each district's refuse for the latest twelve months, training on earlier months.

    Logs the forecast error against a district-mean baseline, and the number of months excluded
    from training for reaching `max_tons`.
    """
    monthly = materialize(
        compute_monthly_refuse(read_district_reports(spark, data_dir))
    )
    n_outliers = monthly.filter(F.abs("tons") >= max_tons).count()
    log_excluded_rows(
        "refuse_forecast", n_outliers, f"months of {max_tons:g} tons or more"
    )
    forecasts = materialize(forecast_last_year(monthly, min_history, max_tons))
    metrics = evaluate_regression(
        forecasts, "actual_tons", "forecast_tons", "mean_tons"
    )
    log_model_metrics("refuse_forecast", metrics)
    return forecasts.drop("mean_tons")


def forecast_last_year(
    monthly: DataFrame, min_history: int, max_tons: float = MAX_PLAUSIBLE_TONS
) -> DataFrame:
    """Hold out the last twelve months of `monthly` refuse and forecast them for each district.

    The model is a linear trend plus a seasonal level for each calendar month. The trend is the
    median year-over-year slope, and each level is the median of that month's detrended values.
    Medians make both robust to duplicate or empty reports.
    """
    # `age` is 0 for the latest month. Ages 0 to 11 are the holdout set and equal their `season`.
    monthly_with_age = monthly.withColumn(
        "newest", global_max(monthly, "month_start")
    ).withColumn(
        "age", to_month_index(F.col("newest")) - to_month_index(F.col("month_start"))
    )
    age, train_tons = F.col("age"), F.col("known")
    is_training_row = (age >= 12) & (F.abs("tons") < max_tons)
    series = monthly_with_age.withColumns(
        {"season": age % 12, "known": F.when(is_training_row, F.col("tons"))}
    )

    season_window = Window.partitionBy("district_id", "season").orderBy("age")
    slope = (train_tons - F.lead(train_tons).over(season_window)) / (
        F.lead(age).over(season_window) - age
    )
    trend = F.coalesce(
        F.median("change").over(Window.partitionBy("district_id")), F.lit(0.0)
    )
    seasonal_stats = (
        series.repartition("district_id")
        .withColumn("change", slope)
        .withColumn("trend", trend)
        .groupBy("district_id", "newest", "trend", "season")
        .agg(
            F.median(train_tons + F.col("trend") * age).alias("level"),
            F.max(F.when(age < 12, F.col("tons"))).alias("actual"),
            F.count_if(age >= 12).alias("n_known"),
            F.sum(train_tons).alias("known_tons"),
        )
    )
    season_map = F.map_from_entries(
        F.collect_list(F.struct("season", F.struct("level", "actual")))
    )
    models = (
        seasonal_stats.groupBy("district_id", "newest", "trend")
        .agg(
            season_map.alias("by_season"),
            F.median("level").alias("usual_level"),
            F.sum("n_known").alias("n_known"),
            F.sum("known_tons").alias("known_tons"),
        )
        .filter(F.col("n_known") >= min_history)
    )
    season_entry = F.try_element_at("by_season", "age")
    forecast = F.coalesce(season_entry["level"], "usual_level") - F.col("trend") * age
    return models.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11)))).select(
        "district_id",
        F.add_months("newest", -age).alias("month_start"),
        season_entry["actual"].alias("actual_tons"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_tons"),
        F.try_divide("known_tons", "n_known").alias("mean_tons"),
    )
