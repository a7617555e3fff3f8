"""Null-safe joins, size-aware broadcasting and data skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greentally.storage import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# A group is skewed if it exceeds either limit, unless it is too small to cause a straggler task.
MAX_GROUP_ROWS = 1_000_000
MAX_GROUP_SHARE = 0.05
HARMLESS_GROUP_ROWS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if their measured size is at most `max_bytes`.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would
    shuffle the large table to join the two. Above `max_bytes` the join remains a shuffle join.
    """
    rows = materialize(rows)
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups that fit in a single task and skewed groups.

    The first DataFrame is safe for a plain window. The second, `None` if no group is skewed, needs
    a method that distributes each group across tasks. Every row is in exactly one of the two.
    """
    skewed_keys = _find_skewed_keys(rows, keys, max_rows)
    if skewed_keys is None:
        return rows, None
    return join_null_safe(rows, skewed_keys, keys, "anti"), join_null_safe(
        rows, skewed_keys, keys, "semi"
    )


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `rows`, whose keys may be skewed, with a lookup `table` that has one row per key.

    The lookup entries for skewed keys are broadcast if small, to avoid shuffling those keys' rows.
    `rows` is read several times, so it should be materialized.
    """
    skewed_keys = _find_skewed_keys(rows, keys, MAX_GROUP_ROWS)
    if skewed_keys is None:
        return join_null_safe(rows, table, keys, "left")
    regular_df, skewed_df = (
        join_null_safe(rows, skewed_keys, keys, how) for how in ("anti", "semi")
    )
    table = materialize(table)
    skewed_lookup = broadcast_if_small(join_null_safe(table, skewed_keys, keys, "semi"))
    regular_joined = join_null_safe(regular_df, table, keys, "left")
    return regular_joined.unionByName(
        join_null_safe(skewed_df, skewed_lookup, keys, "left")
    )


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return keys with over `max_rows` rows or a large share of all rows, or `None` if none."""
    total_rows = rows.count()
    threshold = min(max_rows, max(MAX_GROUP_SHARE * total_rows, HARMLESS_GROUP_ROWS))
    if total_rows <= threshold:
        return None
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    skewed_keys = materialize(
        group_sizes.filter(F.col("_rows") > threshold).select(*keys)
    )
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)
