"""Energy grade jobs: the published map layer, grade shares and year-over-year trends."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greentally.functions.geo import to_geojson_point
from greentally.functions.metrics import share_of_total
from greentally.functions.numbers import to_number
from greentally.operators.quality import Rule, check, max_below
from greentally.operators.selection import (
    ascending,
    first_row_per_key,
    descending,
    global_max,
)
from greentally.plans.buildings.filings import (
    GRADE_THRESHOLDS,
    PROPERTY_YEAR_KEY,
    USE_TYPE_COLUMN,
    score_to_grade,
    read_latest_filings,
    read_filings,
    filter_scored_filings,
    filter_scored_property_years,
)
from greentally.sinks.publish import (
    CsvOutput,
    Files,
    LayerOutput,
    publish_if_valid,
    publish_table,
)
from greentally.storage import materialize, materialize_summary

GRADE_COUNT_CAP = 50_000
FILING_DETAIL_COLUMNS = ("address_1", "city", USE_TYPE_COLUMN, "latitude", "longitude")


def building_score_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grade_floors: Mapping[str, float] = GRADE_THRESHOLDS,
    grade_count_cap: int = GRADE_COUNT_CAP,
    scores_as_text: bool = False,
    files: Files = Files(),
) -> DataFrame:
    """Publish a map layer of each property's highest score and grade in the latest report year.

    The layer and the grade shares table are published together or not at all. With
    `scores_as_text`, scores sort lexicographically (`99` ranks above `100`), matching the portal.
    """
    top_filings = get_top_scoring_filings(
        read_latest_filings(spark, data_dir), grade_floors, scores_as_text
    )
    top_filings = materialize(top_filings)
    shares = _with_proportion(
        materialize_summary(top_filings.groupBy("energy_rating").count())
    )
    geometry = to_geojson_point(F.col("latitude"), F.col("longitude"))
    layer = LayerOutput(
        "building_score_points", top_filings.withColumn("geometry", geometry)
    )
    report = check(shares, build_grade_count_rule(grade_count_cap))
    published = publish_if_valid(
        report, [layer, _build_shares_output(shares)], out_dir, files
    )
    return top_filings.withColumns(
        {"has_geometry": geometry.isNotNull(), "published": F.lit(published)}
    )


def building_grade_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grade_floors: Mapping[str, float] = GRADE_THRESHOLDS,
    grade_count_cap: int = GRADE_COUNT_CAP,
    files: Files = Files(),
) -> DataFrame:
    """Publish the number and share of properties per energy grade in the latest report year."""
    by_property = filter_scored_filings(read_latest_filings(spark, data_dir)).groupBy(
        "property_id"
    )
    graded = by_property.agg(
        score_to_grade(F.max("score"), grade_floors).alias("energy_rating")
    )
    output = _build_shares_output(compute_grade_shares(graded))
    return publish_table(
        output, [build_grade_count_rule(grade_count_cap)], out_dir, files
    )


def building_grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of energy grades per report year and use type."""
    filings = filter_scored_property_years(read_filings(spark, data_dir))
    top_filings = first_row_per_key(
        filings, PROPERTY_YEAR_KEY, descending("score") + ascending(USE_TYPE_COLUMN)
    )
    graded = top_filings.withColumns(
        {
            "use_type": F.col(USE_TYPE_COLUMN),
            "energy_rating": score_to_grade(F.col("score")),
        }
    )
    return compute_grade_shares(graded, "report_year", "use_type")


def building_grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property grade transitions between consecutive report years.

    A property with no grade in the following year transitions to `none`.
    """
    filings = read_filings(spark, data_dir)
    grades = (
        filter_scored_property_years(filings)
        .groupBy("property_id", F.col("report_year").alias("from_year"))
        .agg(score_to_grade(F.max("score")).alias("from_rating"))
    )
    window = Window.partitionBy("property_id").orderBy("from_year")
    is_consecutive = F.lead("from_year").over(window) - 1 == F.col("from_year")
    to_rating = F.when(is_consecutive, F.lead("from_rating").over(window)).otherwise(
        "none"
    )
    return (
        grades.withColumn("to_rating", to_rating)
        .filter(F.col("from_year") < global_max(filings, "report_year"))
        .groupBy("from_year", "from_rating", "to_rating")
        .count()
        .withColumn(
            "proportion", share_of_total(F.col("count"), "from_year", "from_rating")
        )
    )


def building_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with conflicting scores for the same report year.

    `grade_differs` flags rows where the lexicographic and numeric maximums give different grades.
    """
    by_property_year = filter_scored_property_years(
        read_filings(spark, data_dir)
    ).groupBy(*PROPERTY_YEAR_KEY)
    summaries = by_property_year.agg(
        F.count("*").alias("n_filings"),
        F.max("score").alias("best_score"),
        F.max("energy_star_score").alias("text_first"),
        F.min("energy_star_score").alias("text_last"),
    )
    grade_differs = score_to_grade(F.col("best_score")) != score_to_grade(
        to_number(F.col("text_first"))
    )
    conflicts = summaries.filter(F.col("text_first") != F.col("text_last"))
    return conflicts.drop("text_last").withColumn("grade_differs", grade_differs)


def building_filing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new, returning and churned properties per report year.

    Turnover can shift grade shares even if no building's grade changes. `leaving` counts
    properties that do not file the following year; it is null for the latest year.
    """
    filings = read_filings(spark, data_dir).select(*PROPERTY_YEAR_KEY).dropna()
    year = F.col("report_year")
    window = Window.partitionBy("property_id").orderBy("report_year")
    prev_year = F.col("before")
    next_year = F.col("after")
    churn_count = F.count_if(next_year.isNull() | (next_year - 1 > year))
    turnover = (
        filings.distinct()
        .withColumns(
            {"before": F.lag(year).over(window), "after": F.lead(year).over(window)}
        )
        .groupBy("report_year")
        .agg(
            F.count("*").alias("properties"),
            F.count_if(prev_year.isNull()).alias("new"),
            F.count_if(prev_year + 1 < year).alias("returned"),
            churn_count.alias("leaving"),
        )
    )
    is_past_year = year < global_max(filings, "report_year")
    return turnover.withColumn("leaving", F.when(is_past_year, F.col("leaving")))


def get_top_scoring_filings(
    filings: DataFrame,
    grade_floors: Mapping[str, float] = GRADE_THRESHOLDS,
    scores_as_text: bool = False,
) -> DataFrame:
    """Return each property's top-scoring filing and grade, breaking ties by the detail columns."""
    sort_order = descending(
        "energy_star_score" if scores_as_text else "score"
    ) + ascending(*FILING_DETAIL_COLUMNS)
    rating = score_to_grade(F.col("score"), grade_floors).alias("energy_rating")
    top_filings = first_row_per_key(
        filter_scored_filings(filings), ["property_id"], sort_order
    )
    return top_filings.select("property_id", "score", rating, *FILING_DETAIL_COLUMNS)


def compute_grade_shares(graded: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the `count` and `proportion` of rows per `energy_rating` within each group."""
    return _with_proportion(
        graded.groupBy(*group_columns, "energy_rating").count(), *group_columns
    )


def build_grade_count_rule(cap: int) -> Rule:
    """Build a data quality rule requiring each grade's property `count` to be below `cap`."""
    return max_below("grade_count_below_cap", F.col("count"), cap)


def _with_proportion(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.withColumn(
        "proportion", share_of_total(F.col("count"), *group_columns)
    )


def _build_shares_output(shares: DataFrame) -> CsvOutput:
    return CsvOutput("building_grade_shares", shares, ["energy_rating"])
