"""Point-in-time backfill of indicator releases from the rows available on each release date."""

import posixpath
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.periods import FISCAL_YEAR, previous_period_end
from greentally.operators.joins import join_null_safe
from greentally.operators.quality import check
from greentally.plans.buildings.filings import (
    score_to_grade,
    read_filings,
    filter_scored_filings,
)
from greentally.plans.buildings.grades import (
    GRADE_COUNT_CAP,
    compute_grade_shares,
    build_grade_count_rule,
)
from greentally.plans.waste.diversion import build_diversion_rules
from greentally.plans.waste.tonnage import (
    FIRST_PUBLISHED_YEAR,
    diversion_rate,
    read_reports,
    sum_tonnage_columns,
)
from greentally.session import run_concurrently
from greentally.sinks.folders import append_to_quarantine
from greentally.sinks.versioned_table import VersionedTable
from greentally.storage import materialize_summary, resolve_output_folder, output_path

# The first day of every quarter from 2022 to 2025.
RELEASE_DATES = tuple(
    f"{year}-{month:02}-01" for year in range(2022, 2026) for month in (1, 4, 7, 10)
)

_SCHEMA = (
    "release_date date, year int, label string, value double, previous_value double"
)

# Returns a job's release rows for the given dates and a per-date validation report.
ReleaseBuilder = Callable[
    [SparkSession, str, Sequence[date]], tuple[DataFrame, DataFrame]
]


def indicator_release_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    release_dates: Sequence[str] = RELEASE_DATES,
    keep: int = 8,
    dates_per_pass: int = 8,
) -> DataFrame:
    """Backfill diversion rates and grade shares as of each date, with their previous values.

    A release includes only rows that arrived before its date. It is written if it passes its job's
    checks and quarantined otherwise. `previous_value` comes from the preceding stored release.
    The latest `keep` releases of each job are retained and returned.

    Dates are processed in batches of `dates_per_pass`. Dates up to a job's latest stored release
    are skipped, so stored releases are immutable and an interrupted run can be safely restarted.
    """
    if keep < 1:
        raise ValueError("At least one release must be kept")
    out_dir = resolve_output_folder(spark, out_dir)
    days = sorted(set(map(date.fromisoformat, release_dates)))

    def backfill(job: str, build_releases: ReleaseBuilder) -> DataFrame:
        table = open_releases_table(spark, out_dir, job)
        latest_release = max(table.versions(), default=date.min)
        pending = [day for day in days if day > latest_release]
        table.expire(keep)
        for start in range(0, len(pending), dates_per_pass):
            df, report = build_releases(
                spark, data_dir, pending[start : start + dates_per_pass]
            )
            _write_valid_releases(
                table, df, report, posixpath.join(out_dir, "_rejected", "releases", job)
            )
            table.expire(keep)
        return table.read(*table.versions()).select(F.lit(job).alias("job"), "*")

    jobs = {
        "waste_diversion_rate": _compute_diversion_rates,
        "building_grade_shares": _compute_grade_shares,
    }
    return DataFrame.union(
        *run_concurrently(spark, [partial(backfill, *job) for job in jobs.items()])
    )


def open_releases_table(spark: SparkSession, out_dir: str, job: str) -> VersionedTable:
    """Open the releases table for `job` in `out_dir`, versioned by release date."""
    path = output_path(spark, out_dir, f"releases/{job}")
    return VersionedTable(spark, path, _SCHEMA, "release_date")


def _write_valid_releases(
    table: VersionedTable, df: DataFrame, report: DataFrame, quarantine_path: str
) -> None:
    """Append valid releases to `table` with their previous values, and quarantine the rest."""
    passed_by_date = dict(
        report.groupBy("release_date").agg(F.bool_and("passed")).collect()
    )
    valid_dates = sorted(filter(passed_by_date.get, passed_by_date))
    release_date = F.col("release_date")
    latest_versions = table.versions()[-1:]
    if len(valid_dates) < len(passed_by_date):
        append_to_quarantine(
            df.filter(~release_date.isin(valid_dates)), quarantine_path
        )
    if not valid_dates:
        return
    df = df.filter(release_date.isin(valid_dates))
    next_release = F.get(
        F.filter(F.lit(valid_dates), lambda day: day > release_date), 0
    )
    previous_values = df.union(table.read(*latest_versions).select(df.columns)).select(
        next_release.alias("release_date"),
        "year",
        "label",
        F.col("value").alias("previous_value"),
    )
    table.add(
        join_null_safe(df, previous_values, ["release_date", "year", "label"], "left")
    )


def _get_first_release_date(arrival_column: str, days: Sequence[date]) -> Column:
    """Return the first date in `days` after the row's arrival date, or null if there is none."""
    candidates = (F.when(F.col(arrival_column).cast("date") < day, day) for day in days)
    return F.coalesce(*candidates).alias("seen_from")


def _explode_by_release(df: DataFrame, days: Sequence[date]) -> DataFrame:
    eligible_dates = F.filter(F.lit(list(days)), lambda day: day >= F.col("seen_from"))
    return df.withColumn("release_date", F.explode(eligible_dates))


def _compute_diversion_rates(
    spark: SparkSession, data_dir: str, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Compute all releases' rates in one scan by pre-aggregating reports by first release date."""
    reports = read_reports(spark, data_dir)
    totals = reports.groupBy(
        _get_first_release_date("reported_at", days), "fy", "borough"
    ).agg(*sum_tonnage_columns())
    by_year = _explode_by_release(totals, days).groupBy("release_date", "fy", "borough")
    rates = materialize_summary(by_year.agg(diversion_rate().alias("diversion_rate")))
    cutoff_year = F.year(previous_period_end(F.col("release_date"), FISCAL_YEAR))
    is_complete = F.col("fy").between(FIRST_PUBLISHED_YEAR, cutoff_year)
    report = check(rates, *build_diversion_rules(is_complete), by=["release_date"])
    return (
        rates.filter(is_complete).toDF("release_date", "year", "label", "value"),
        report,
    )


def _compute_grade_shares(
    spark: SparkSession, data_dir: str, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Compute grade shares per release, using only the latest report year as of that release."""
    filings = read_filings(spark, data_dir).select(
        "*", _get_first_release_date("submitted_at", days)
    )
    max_year_by_date = dict(
        filings.groupBy("seen_from").agg(F.max("report_year")).dropna().collect()
    )
    release_date = F.col("release_date")
    available_years = (
        F.when(release_date >= day, year) for day, year in max_year_by_date.items()
    )
    latest_year = F.array_max(F.array(*available_years).cast("array<int>"))
    graded = (
        _explode_by_release(filter_scored_filings(filings), days)
        .filter(F.col("report_year") == latest_year)
        .groupBy(release_date, F.col("report_year").alias("year"), "property_id")
        .agg(score_to_grade(F.max("score")).alias("energy_rating"))
    )
    shares = materialize_summary(compute_grade_shares(graded, "release_date", "year"))
    report = check(shares, build_grade_count_rule(GRADE_COUNT_CAP), by=["release_date"])
    return shares.drop("count").toDF("release_date", "year", "label", "value"), report
