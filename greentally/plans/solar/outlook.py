"""Forecast when the solar capacity goal will be met, using per-zip adoption curves.

The annual growth rate of installations decays either at a constant rate (a Gompertz curve) or at a
decreasing rate. A single zip has too few installations to tell which, so the decay is fitted
citywide. Each zip then gets its own mean system size and growth multiplier (`pace`): the ratio of
its recent installations to those expected from citywide growth. Both estimates are shrunk towards
the citywide values when the sample is small.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.operators.batches import repartition_by_keys
from greentally.operators.evaluation import log_excluded_rows
from greentally.plans.solar.projects import (
    CITY_GOAL,
    KW_PER_MW,
    MAX_PLAUSIBLE_KW,
    SIZE_KW_COLUMN,
    CapacityGoal,
    filter_connected_projects,
    is_in_goal_period,
    megawatts,
    read_projects,
    get_solar_cutoff_year,
)
from greentally.sinks.folders import replace_table
from greentally.storage import materialize, output_path

FITTED_YEARS = 14
# Half-life of the exponential weights that favour recent years in the fit.
HALF_LIFE_YEARS = 4
RECENT_YEARS = 5
# A forecast requires at least three years with growth in this lookback window.
EVIDENCE_YEARS = 10
# Prior strength for a zip's pace and size, as a count of citywide-average installations.
PRIOR_PROJECTS = 20

OUTLOOK_SCHEMA = """
    year int, low_mw double, median_mw double, high_mw double, p_goal_met double,
    earliest_goal_year int, likely_goal_year int, latest_goal_year int
"""

_IDLE_YEAR_PROJECTS = 0.5
# Candidate fractions of the decay carried over to the next year. The last gives a Gompertz curve.
_PERSISTENCES = np.linspace(0.6, 1 - 1e-6, 17)
_MAX_LOG_GROWTH = 20.0


@dataclass(frozen=True)
class CityCurve:
    """Citywide growth and project size statistics through `last_year`.

    `growth` is the annual log growth of cumulative installations, most recent year first. `sized`
    counts the projects with a plausible size, `project_mw` is their mean size, and `size_variance`
    is their variance divided by the squared mean.
    """

    last_year: int
    growth: np.ndarray
    sized: int
    project_mw: float
    size_variance: float
    goal_met_in: int | None

    def future_growth(self, years: int, scenarios: int) -> np.ndarray:
        """Sample cumulative log growth for 0 to `years` years ahead, one row per scenario.

        Each scenario samples a decay persistence weighted by goodness of fit, then a slope and an
        intercept from the fit's uncertainty, and adds independent noise for each year.
        """
        rng = np.random.default_rng(0)
        ages = np.arange(len(self.growth))
        observed = np.log(self.growth)
        weights = 0.5 ** (ages / HALF_LIFE_YEARS)
        dof = ages[-2]
        horizons = 1 + np.arange(years)
        residual_stds = []
        paths = []
        for persistence in _PERSISTENCES:
            past, future = (
                (persistence**t - 1) / (1 - persistence) for t in (-ages, horizons)
            )
            coeffs, covariance = np.polyfit(
                past, observed, 1, w=np.sqrt(weights), cov=True
            )
            residual_stds.append(
                math.sqrt(weights @ (observed - np.polyval(coeffs, past)) ** 2 / dof)
            )
            slope, intercept = rng.multivariate_normal(coeffs, covariance, scenarios).T
            noise = rng.normal(0, residual_stds[-1], (scenarios, years))
            paths.append(
                intercept[:, None] + np.outer(np.maximum(slope, 0), future) + noise
            )
        likelihood = (
            (min(residual_stds) + 1e-12) / np.add(residual_stds, 1e-12)
        ) ** dof
        sampled_paths = np.choose(
            rng.choice(
                len(likelihood), (scenarios, 1), p=likelihood / likelihood.sum()
            ),
            paths,
        )
        return np.pad(
            np.exp(np.minimum(sampled_paths, _MAX_LOG_GROWTH)), [(0, 0), (1, 0)]
        ).cumsum(axis=1)


def solar_goal_outlook(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    goal: CapacityGoal = CITY_GOAL,
    years_ahead: int = 40,
    scenarios: int = 200,
    fitted_years: int = FITTED_YEARS,
    max_kw: float = MAX_PLAUSIBLE_KW,
) -> DataFrame:
    """Forecast cumulative capacity towards the goal by year, and the year the goal is met.

    `low_mw` to `high_mw` is an 80% prediction interval. The three goal year columns hold the first
    years in which the probability of having met the goal reaches 10%, 50% and 90%, or null if that
    is beyond `years_ahead`. If the goal is already met, they hold the year it was met. The per-zip
    curves are written to `solar_adoption_curves`. The result is empty unless at least three of the
    last ten years show growth.

    All projects count towards the totals, but growth is fitted on the last `fitted_years` and
    future sizes on projects of 0 to `max_kw`. The number excluded from each fit is logged.
    """
    cutoff = get_solar_cutoff_year(spark, data_dir)
    projects = filter_connected_projects(read_projects(spark, data_dir))
    history = materialize(compute_zip_history(projects, cutoff, goal, max_kw))
    city_curve = fit_city_curve(history, cutoff, goal, fitted_years)
    if city_curve is None:
        return spark.createDataFrame([], OUTLOOK_SCHEMA)
    path = output_path(spark, out_dir, "solar_adoption_curves")
    zip_curves = replace_table(fit_zip_curves(history, city_curve), path)
    return simulate_outlook(zip_curves, city_curve, goal, years_ahead, scenarios)


def compute_zip_history(
    projects: DataFrame, cutoff: Column, goal: CapacityGoal, max_kw: float
) -> DataFrame:
    """Aggregate installations and capacity by `zip` and complete `year`; null zips form one group.

    `sized`, `mw` and `squared_mw` include only plausible sizes, as they drive the size forecast.
    """
    is_valid_size = F.col(SIZE_KW_COLUMN).between(0, max_kw)
    complete_years = projects.filter(F.col("year") <= cutoff)
    return complete_years.groupBy("zip", "year").agg(
        F.count("*").alias("projects"),
        F.count_if(is_valid_size).alias("sized"),
        F.coalesce(megawatts(is_valid_size), F.lit(0.0)).alias("mw"),
        F.sum(
            F.when(is_valid_size, F.col(SIZE_KW_COLUMN) / KW_PER_MW).otherwise(0) ** 2
        ).alias("squared_mw"),
        F.coalesce(megawatts(is_in_goal_period(goal, cutoff)), F.lit(0.0)).alias(
            "towards_goal"
        ),
    )


def fit_city_curve(
    history: DataFrame, cutoff: Column, goal: CapacityGoal, fitted_years: int
) -> CityCurve | None:
    """Fit the citywide curve from annual totals, collecting only one row per year."""
    columns = ["projects", "sized", "mw", "squared_mw", "towards_goal"]
    rows = sorted(history.groupBy("year").agg(*map(F.sum, columns), cutoff).collect())
    if len({min(row[-1] - row.year, fitted_years, EVIDENCE_YEARS) for row in rows}) < 4:
        return None
    (
        years,
        project_counts,
        sized_counts,
        mw,
        squared_mw,
        eligible_mw,
        (last_year, *_),
    ) = map(np.array, zip(*rows))
    ages = np.minimum(last_year - years, fitted_years)
    log_excluded_rows(
        "solar_goal_outlook",
        (project_counts - sized_counts).sum(),
        "missing or implausible sizes",
    )
    log_excluded_rows(
        "solar_goal_outlook", project_counts[ages == fitted_years].sum(), "older dates"
    )
    # Floor the counts so that years without installations stay in the fit without causing log(0).
    counts_by_age = np.maximum(np.bincount(ages, project_counts), _IDLE_YEAR_PROJECTS)
    growth = np.diff(np.log(counts_by_age[::-1].cumsum()))[::-1]
    n_sized = max(int(sized_counts.sum()), 1)
    total_mw = float(mw.sum())
    variance = (
        max(n_sized * float(squared_mw.sum()) / total_mw**2 - 1, 0) if total_mw else 0.0
    )
    is_goal_met = eligible_mw.cumsum() >= goal.megawatts
    goal_met_year = int(years[is_goal_met.argmax()]) if is_goal_met[-1] else None
    return CityCurve(
        int(last_year), growth, n_sized, total_mw / n_sized, variance, goal_met_year
    )


def fit_zip_curves(history: DataFrame, city_curve: CityCurve) -> DataFrame:
    """Estimate each zip's `pace` and `project_mw`, and total its `projects` and `installed_mw`."""
    year, projects = F.col("year"), F.col("projects")
    recent_growth = {
        city_curve.last_year - age: rate
        for age, rate in enumerate(city_curve.growth[:RECENT_YEARS])
    }
    expected_growth = sum(
        F.when(year < y, math.expm1(rate)).otherwise(0)
        for y, rate in recent_growth.items()
    )
    observed = (
        F.sum(F.when(year >= min(recent_growth), projects).otherwise(0))
        + PRIOR_PROJECTS
    )
    mean_mw = (F.sum("mw") + PRIOR_PROJECTS * city_curve.project_mw) / (
        F.sum("sized") + PRIOR_PROJECTS
    )
    return history.groupBy("zip").agg(
        F.sum(projects).alias("projects"),
        F.sum("towards_goal").alias("installed_mw"),
        (observed / (F.sum(projects * expected_growth) + PRIOR_PROJECTS)).alias("pace"),
        (1 / F.sqrt(observed)).alias("pace_error"),
        F.greatest(mean_mw, F.lit(0.0)).alias("project_mw"),
    )


def simulate_outlook(
    zip_curves: DataFrame,
    city_curve: CityCurve,
    goal: CapacityGoal,
    years_ahead: int,
    scenarios: int,
) -> DataFrame:
    """Project the zip curves over `scenarios` Monte Carlo runs and summarise them by year."""
    # Pass the paths as one JSON literal to avoid a JVM call per value.
    paths = F.lit(json.dumps(city_curve.future_growth(years_ahead, scenarios).tolist()))
    paths = F.from_json(paths, "array<array<double>>")
    pace_noise = _sample_standard_normal(F.xxhash64("zip", "scenario")) * F.col(
        "pace_error"
    )
    log_growth = F.least(F.col("pace") * F.col("growth"), F.lit(_MAX_LOG_GROWTH))
    new_projects = F.col("projects") * F.expm1(log_growth)
    # Both the historical and the future mean project size are subject to sampling error.
    variance_scale = 1 / city_curve.sized + 1 / F.greatest(
        F.sum(new_projects), F.lit(1.0)
    )
    size_noise = _sample_standard_normal(F.col("scenario")) * F.sqrt(
        F.log1p(city_curve.size_variance * variance_scale)
    )
    added_mw = F.sum(new_projects * F.col("project_mw")) * F.exp(size_noise)
    totals = (
        repartition_by_keys(zip_curves, "zip")
        .select("*", F.posexplode(paths).alias("scenario", "path"))
        .withColumn("pace", F.col("pace") * F.exp(pace_noise))
        .select("*", F.posexplode("path").alias("ahead", "growth"))
        .groupBy("scenario", (F.col("ahead") + city_curve.last_year).alias("year"))
        .agg((F.sum("installed_mw") + added_mw).alias("mw"))
    )
    by_year = totals.groupBy("year").agg(
        F.percentile("mw", 0.1).alias("low_mw"),
        F.percentile("mw", 0.5).alias("median_mw"),
        F.percentile("mw", 0.9).alias("high_mw"),
        (F.count_if(F.col("mw") >= goal.megawatts) / scenarios).alias("p_goal_met"),
    )

    def get_goal_year(min_probability: float) -> Column:
        qualifying_year = F.when(F.col("p_goal_met") >= min_probability, F.col("year"))
        return F.coalesce(
            F.lit(city_curve.goal_met_in),
            F.min(qualifying_year).over(Window.partitionBy()),
        )

    return by_year.withColumns(
        {
            "earliest_goal_year": get_goal_year(0.1),
            "likely_goal_year": get_goal_year(0.5),
            "latest_goal_year": get_goal_year(0.9),
        }
    )


def _sample_standard_normal(seed: Column) -> Column:
    """Sample a standard normal value from `seed` alone, so task retries are deterministic."""
    u1, u2 = ((F.pmod(F.xxhash64(seed, F.lit(n)), 2**30) + 0.5) / 2**30 for n in (0, 1))
    return F.sqrt(-2 * F.ln(u1)) * F.cos(2 * math.pi * u2)
