"""Utilities for splitting work into bounded batches and partitions."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

BLOCK_ROWS = 100_000


def split_into_range_batches(
    df: DataFrame, column: str, n_batches: int
) -> list[DataFrame]:
    """Split `df` into `n_batches` equal ranges of an integer or date `column`, keeping all rows.

    For a table stored in ingestion order, each batch reads only its own part of the files.
    """
    value = F.col(column)
    is_date = isinstance(df.schema[column].dataType, DateType)
    numeric_value = F.unix_date(value) if is_date else value
    low, high = df.agg(F.min(numeric_value), F.max(numeric_value)).first()
    if low is None or n_batches < 2:
        return [df]
    bounds = [F.lit(low + (high - low) * i // n_batches) for i in range(1, n_batches)]
    if is_date:
        bounds = [F.date_from_unix_date(bound) for bound in bounds]
    conditions = [
        value < bounds[0],
        *((value >= start) & (value < end) for start, end in pairwise(bounds)),
        (value >= bounds[-1]) | value.isNull(),
    ]
    return [df.filter(condition) for condition in conditions]


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys` ahead of a step that multiplies its rows.

    The partition count is explicit, because Spark would otherwise coalesce the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def replicate_rows(
    df: DataFrame, n_copies: Column, index_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Repeat each row `n_copies` times, numbering the copies from 0 in `index_col`.

    A row's first block of copies is generated in its current partition. Additional blocks are
    repartitioned, so that one very large count does not skew a single task.
    """
    last_index = n_copies - 1
    start = F.col("_start")
    block_size = F.lit(block_rows)
    first_blocks = df.filter(n_copies > 0).withColumn("_start", F.lit(0))
    extra_starts = F.explode(F.sequence(block_size, last_index, block_size))
    extra_blocks = df.filter(n_copies > block_size).withColumn("_start", extra_starts)
    blocks = first_blocks.unionByName(
        repartition_by_keys(extra_blocks, *extra_blocks.columns)
    )
    indices = F.sequence(start, start + F.least(last_index - start, block_size - 1))
    return blocks.withColumn(index_col, F.explode(indices)).drop("_start")
