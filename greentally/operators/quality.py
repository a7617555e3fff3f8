"""Data quality rules and validation reports.

A report has the columns `rule`, `n_rows`, `n_violations` and `passed`. A null condition counts as
a violation, and a rule with no rows in scope fails, so an empty result never overwrites valid data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bounds = tuple[float, float]


@dataclass(frozen=True)
class Rule:
    """A condition that must hold for every row in `scope`."""

    name: str
    holds: Column
    scope: Column = field(default_factory=lambda: F.lit(True))


def is_violated(condition: Column) -> Column:
    """Return whether `condition` is false or null."""
    return ~F.coalesce(condition, F.lit(False))


def in_range(column: str, bounds: Bounds) -> Rule:
    """Require every value of `column` to be within `bounds`, inclusive."""
    return Rule(f"{column}_in_range", F.col(column).between(*bounds))


def max_below(name: str, value: Column, upper_bound: float) -> Rule:
    """Require the maximum `value` to be below `upper_bound`; fail if there is no non-null value."""
    return Rule(name, value < upper_bound, scope=value.isNotNull())


def not_empty() -> Rule:
    """Require at least one row."""
    return Rule("not_empty", F.lit(True))


def check(df: DataFrame, *rules: Rule, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate `rules` in one pass over `df` and return a report, per group if `by` is set."""
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.count_if(rule.scope).alias("n_rows"),
            F.count_if(rule.scope & is_violated(rule.holds)).alias("n_violations"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*rule_metrics).alias("tallies"))
        .select(*by, F.inline("tallies"))
        .withColumn("passed", (F.col("n_rows") > 0) & (F.col("n_violations") == 0))
    )


def check_one_row_per_key(df: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Report whether each expected key has exactly one row in `df`, as a lookup join requires."""
    keys = expected_keys.columns
    counts = df.groupBy(*keys).agg(F.count("*").alias("found"))
    row_count = F.coalesce("found", F.lit(0))
    return expected_keys.join(counts, keys, "left").select(
        *keys,
        F.lit("single_row").alias("rule"),
        row_count.alias("n_rows"),
        F.abs(row_count - 1).alias("n_violations"),
        (row_count == 1).alias("passed"),
    )
