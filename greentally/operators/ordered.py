"""Exact ranks and medians over groups too large to sort in one task.

Rows are range-partitioned by their sort order. Each partition is processed by its own task, and
only per-partition summary rows are combined across partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greentally.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    skew_aware_lookup,
)
from greentally.operators.selection import ascending, sort_skew_safe
from greentally.storage import materialize


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `order_by` and add the ascending partition ID as `slice`.

    The result is materialized because Spark may pick different range boundaries on recomputation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def compute_value_ranks(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute ascending rank statistics for each distinct non-null `value` in each group.

    Returns the keys, `value`, the number of rows with an equal (`n_equal`) or lower (`n_below`)
    value, and the group size (`n_group`).
    """
    counts = (
        df.filter(value.isNotNull())
        .groupBy(F.struct(*keys or [F.lit(0)]).alias("group"), value.alias("value"))
        .agg(F.count("*").alias("n_equal"))
    )
    counts = assign_range_slices(counts, ["group", "value"])
    group_window = Window.partitionBy("group")
    row_count = F.sum("n_equal")
    offsets = counts.groupBy("group", "slice").agg(
        (F.sum(row_count).over(group_window.orderBy("slice")) - row_count).alias(
            "offset"
        ),
        F.sum(row_count).over(group_window).alias("n_group"),
    )
    running_count = row_count.over(
        Window.partitionBy("group", "slice").orderBy("value")
    )
    return (
        counts.withColumn("below_in_slice", running_count - F.col("n_equal"))
        .join(offsets, ["group", "slice"])
        .select(
            *(F.col("group")[key].alias(key) for key in keys),
            "value",
            "n_equal",
            (F.col("offset") + F.col("below_in_slice")).alias("n_below"),
            "n_group",
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the exact median of `value` per group, averaging the middle two for even counts.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory.
    """
    midpoint = F.col("n_group") / 2
    spans_midpoint = midpoint.between(
        F.col("n_below"), F.col("n_below") + F.col("n_equal")
    )
    return (
        compute_value_ranks(df, keys, value)
        .filter(spans_midpoint)
        .groupBy(*keys)
        .agg((F.min("value") / 2 + F.max("value") / 2).alias(output_col))
    )


def with_rank(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Add a global descending rank: 1 plus the number of rows with a greater `value`.

    Rows with a null value get a null rank.
    """
    df = materialize(df.withColumn("_ranked", value))
    ranks = compute_value_ranks(df, [], F.col("_ranked")).select(
        F.col("value").alias("_ranked"),
        (F.col("n_group") - F.col("n_below") - F.col("n_equal") + 1).alias(output_col),
    )
    return skew_aware_lookup(df, ranks, ["_ranked"]).drop("_ranked")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group, ordered by `order_by`, as the first column."""
    # The row ID holds the partition ID in its high bits and is consecutive within a partition.
    row_id = F.col("_serial")
    row_count = F.count("*")
    slice_keys = [*keys, "_slice"]
    sorted_df = sort_skew_safe(df, [*ascending(*keys), *order_by])
    sorted_df = materialize(
        sorted_df.withColumn("_serial", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_slice", F.shiftright(row_id, 33))
    rows_before = (
        F.sum(row_count).over(Window.partitionBy(*keys).orderBy("_slice")) - row_count
    )
    offsets = sorted_df.groupBy(*slice_keys).agg(
        (rows_before - F.min(row_id)).alias("_shift")
    )
    joined_df = join_null_safe(sorted_df, broadcast_if_small(offsets), slice_keys)
    return joined_df.select((row_id + F.col("_shift")).alias(output_col), *df.columns)
