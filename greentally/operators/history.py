"""Build version history (SCD Type 2) from repeated observations of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greentally.operators.joins import (
    MAX_GROUP_ROWS,
    join_null_safe,
    split_skewed_groups,
)
from greentally.operators.ordered import assign_range_slices
from greentally.storage import materialize


def versions(
    observations: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    order_by: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return one row for each period in which a key's `tracked_cols` are unchanged.

    `order_by` must uniquely order a key's observations, with the observation time first. Returns
    `key`, `version`, the tracked columns, `valid_from`, `valid_to` (null for the current version)
    and `n_sightings`. Skewed keys (see `split_skewed_groups`) are processed in slices.
    """
    observations = materialize(
        observations.select(key, F.struct(*tracked_cols).alias("state"), *order_by)
    )
    regular_df, skewed_df = split_skewed_groups(observations, [key], max_group_rows)
    history = _compute_state_runs(regular_df, [key], order_by)
    if skewed_df is not None:
        runs = _compute_state_runs(
            assign_range_slices(skewed_df, [key, *order_by]), [key, "slice"], order_by
        )
        history = history.unionByName(_merge_runs_across_slices(runs, key))
    return history.select(
        key, "version", "state.*", "valid_from", "valid_to", "n_sightings"
    )


def _compute_state_runs(
    observations: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with the same `state` within each group, in a single shuffle."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    run_starts = observations.withColumns(
        {
            "place": F.row_number().over(window),
            "past_last": F.count("*").over(Window.partitionBy(*keys)) + 1,
            "unchanged": F.col("state").eqNullSafe(F.lag("state").over(window)),
        }
    ).filter(~F.col("unchanged"))
    next_run_start = F.coalesce(F.lead("place").over(window), "past_last")
    return run_starts.select(
        *keys,
        F.row_number().over(window).alias("version"),
        "state",
        F.col(order_by[0]).alias("valid_from"),
        F.lead(order_by[0]).over(window).alias("valid_to"),
        (next_run_start - F.col("place")).alias("n_sightings"),
    )


def _merge_runs_across_slices(runs: DataFrame, key: str) -> DataFrame:
    """Renumber runs consecutively across slices, merging those split by a slice boundary."""
    slices = runs.groupBy(key, "slice").agg(
        F.count("*").alias("n_runs"),
        F.min("valid_from").alias("opens_at"),
        F.min_by("state", "version").alias("first_state"),
        F.max_by("state", "version").alias("last_state"),
    )
    window = Window.partitionBy(key).orderBy("slice")
    continues_run = F.col("first_state").eqNullSafe(F.lag("last_state").over(window))
    slice_offsets = slices.withColumn(
        "n_new", F.col("n_runs") - continues_run.cast("int")
    ).select(
        key,
        "slice",
        (F.sum("n_new").over(window) - F.col("n_runs")).alias("offset"),
        F.lead("opens_at").over(window).alias("closes_at"),
    )
    return (
        join_null_safe(runs, slice_offsets, [key, "slice"])
        .groupBy(
            key,
            (F.col("offset") + F.col("version")).cast("int").alias("version"),
            "state",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "closes_at"), "slice").alias("valid_to"),
            F.sum("n_sightings").alias("n_sightings"),
        )
    )
