"""Helpers for reshaping DataFrames between wide and long formats."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def find_columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain `substring` (case-sensitive)."""
    return [name for name in df.columns if substring in name]


def find_year_columns(columns: Iterable[str], pattern: str) -> dict[int, str]:
    """Map each year to its column name, in ascending year order.

    `pattern` must match the full name and capture the year. If a year has several columns, the
    name that sorts last is used, so a more specific suffix takes precedence.
    """
    matches = (re.fullmatch(pattern, name) for name in sorted(columns))
    columns_by_year = {int(match[1]): match[0] for match in matches if match}
    if not columns_by_year:
        raise ValueError(f"No column name matches {pattern!r}")
    return dict(sorted(columns_by_year.items()))


def to_long(
    df: DataFrame,
    keys: Sequence[str],
    columns_by_label: Mapping[str | int, Column | str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `df` to one row per input row and entry of `columns_by_label`.

    Rows with null values are retained. Unlike `unpivot`, labels may be numeric and the input
    partitioning is preserved, so a later grouping by `keys` needs no extra shuffle.
    """
    structs = [
        F.named_struct(F.lit(label_col), F.lit(label), F.lit(value_col), value)
        for label, value in columns_by_label.items()
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python worker."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.tvf.inline(structs.cast(f"array<struct<{schema}>>"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's name in a leading `tag_col`."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
