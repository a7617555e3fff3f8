"""Indicator calculations. Division by zero returns null, which then fails validation."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def zero_filled_sum(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of `columns`, treating nulls as zero."""
    return reduce(add, (F.coalesce(name, F.lit(0.0)) for name in columns))


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the change from `baseline` to `value` as a fraction of `baseline`."""
    return F.try_divide(value - baseline, baseline)


def share_of_total(value: Column, *partition_cols: str) -> Column:
    """Return each row's fraction of the total for its `partition_cols` group.

    This uses a window function, so the input should already be aggregated to one row per category.
    """
    return F.try_divide(value, F.sum(value).over(Window.partitionBy(*partition_cols)))


def required_run_rate(remaining: Column, years_left: Column) -> Column:
    """Return the annual amount needed to reach a goal, or null if no years remain."""
    return F.try_divide(remaining, F.when(years_left > 0, years_left))
