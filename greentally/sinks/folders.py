"""Overwrite outputs without exposing partial writes.

Spark's overwrite mode deletes the old files first, so a failed run loses the output. Here new
files are written under `_staging` and moved into place when complete. The previous version is
backed up under `_replaced`, next to the output, so it can be restored.
"""

import logging
import posixpath
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from greentally import storage
from greentally.session import run_concurrently

log = logging.getLogger(__name__)

# Each rename is a round trip to storage, so folders are moved in concurrent batches of this size.
SWAP_BATCH_SIZE = 32


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block succeeds."""
    with replacing_all(spark, [path]) as (staging_path,):
        yield staging_path


@contextmanager
def replacing_all(spark: SparkSession, paths: Sequence[str]) -> Iterator[list[str]]:
    """Like `replacing`, for several folders or files. If any move fails, all are rolled back."""
    staging_paths = [_build_sibling_path(path, "_staging") for path in paths]
    yield staging_paths
    _swap_folders(
        spark,
        [
            (src, path, _build_sibling_path(path, "_replaced"))
            for src, path in zip(staging_paths, paths)
        ],
    )


@contextmanager
def replacing_partitions(spark: SparkSession, path: str) -> Iterator[str]:
    """Like `replacing`, but overwrite only the partitions that were written."""
    roots = (
        _build_sibling_path(path, "_staging"),
        path,
        _build_sibling_path(path, "_replaced"),
    )
    yield roots[0]
    partitions = storage.list_subfolders(spark, roots[0])
    _swap_folders(
        spark, [[posixpath.join(root, name) for root in roots] for name in partitions]
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the stored table."""
    spark = rows.sparkSession
    with replacing(spark, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def set_aside(rows: DataFrame, path: str) -> None:
    """Overwrite the quarantine at `path` with `rows` and log a warning if there are any."""
    observation = Observation()
    with replacing(rows.sparkSession, path) as staging_path:
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            staging_path
        )
    if observation.get["rows"]:
        log.warning("Set %d rows aside in %s", observation.get["rows"], path)


def append_to_quarantine(rows: DataFrame, path: str) -> None:
    """Like `set_aside`, but preserve rows from earlier runs. Reruns are idempotent."""
    checksum_expr = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)"))
    row_count, checksum = rows.agg(F.count("*"), checksum_expr).first()
    set_aside(
        rows,
        posixpath.join(path, f"batch={row_count}-{int(checksum or 0) % 2**64:016x}"),
    )


def _build_sibling_path(path: str, sibling_dir: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(
        parent, sibling_dir, f"{name}-{storage.generate_unique_name()}"
    )


def _swap_folders(spark: SparkSession, swaps: Sequence[Sequence[str]]) -> None:
    """Back up each target and move its staged folder into place. Roll back all moves on failure."""

    def swap_batch(offset: int, rollback: ExitStack) -> None:
        for staging_path, path, backup_path in swaps[offset : offset + SWAP_BATCH_SIZE]:
            if storage.exists(spark, path):
                storage.move(spark, path, backup_path)
                rollback.callback(storage.move, spark, backup_path, path)
            storage.move(spark, staging_path, path)
            rollback.callback(storage.move, spark, path, staging_path)

    with ExitStack() as rollback:
        offsets = range(0, len(swaps), SWAP_BATCH_SIZE)
        run_concurrently(
            spark, [partial(swap_batch, offset, rollback) for offset in offsets]
        )
        rollback.pop_all()
