"""Sorting and row selection: latest snapshot, top N per key and ordered limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort expressions for `columns`, with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort expressions for `columns`, with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def sort_skew_safe(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort `df` globally. Unlike plain `orderBy`, a skewed sort key can span multiple tasks."""
    return (
        df.withColumn("_task", F.spark_partition_id())
        .orderBy(*order_by, "_task")
        .drop("_task")
    )


def global_max(df: DataFrame, column: str) -> Column:
    """Return the global maximum of `column` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def latest_snapshot(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` equals its global maximum."""
    return df.filter(F.col(column) == global_max(df, column))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    For `n` below 1,000, Spark applies the limit both before and after the shuffle, so even a
    heavily skewed key shuffles at most `n` rows from each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def top_n_by_keys(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the top `n` rows in descending order of `keys`."""
    return df.orderBy(*descending(*keys)).limit(n)


def limit_with_truncation_flag(
    df: DataFrame, order_by: Sequence[Column], cap: int
) -> DataFrame:
    """Return the first `cap` rows by `order_by`, with their `position` and a `truncated` flag.

    Fetching one extra row detects truncation without counting the whole table.
    """
    limited_df = df.orderBy(*order_by).limit(cap + 1)
    return limited_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"),
        "*",
        (F.count("*").over(Window.partitionBy()) > cap).alias("truncated"),
    ).filter(F.col("position") <= cap)
