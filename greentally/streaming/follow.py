"""Read a raw table as a stream and merge each micro-batch into a result table."""

import logging
import math
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally import storage
from greentally.session import run_concurrently, default_settings
from greentally.sinks.folders import replacing, set_aside
from greentally.sinks.merged_table import MergedTable
from greentally.sources.tables import SCHEMAS, read_table, get_table_path

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

MAX_ROWS_PER_FILE = 500_000

# Keep state on executor disks rather than on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Pace(NamedTuple):
    """Trigger and batch size settings for a file stream.

    Existing files are processed in roughly `batches` micro-batches of at most `max_files` files.
    The query then stops, unless `every` sets an interval (e.g. `5 minutes`) to poll for new files.
    """

    batches: int = 3
    max_files: int = 10_000
    every: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates a result table from the raw table `source`.

    `changes` transforms a batch into updates, and `combine` reduces those and the stored rows to
    one row per key (see `MergedTable`). The result table holds the job's state, so the query is
    stateless unless `prepare`, which is applied to the stream itself, is stateful. `rejects`
    selects rows to quarantine. If `is_small` is set, the result is fully rewritten on each batch.

    Spark's checkpoint tracks the files in each batch and the table tracks the batches it has
    merged, so a job stopped at any point resumes without losing or double-counting rows. If the
    raw table has been replaced, e.g. by a full refresh, the job rebuilds the result from scratch.
    """

    name: str
    source: str
    changes: Transform
    combine: Transform
    prepare: Transform = lambda stream: stream
    rejects: Transform | None = None
    is_small: bool = False

    def run(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, pace: Pace
    ) -> DataFrame:
        """Process files not yet ingested by earlier runs on `out_dir` and return the result."""
        job_dir = storage.output_path(spark, out_dir, self.name)
        source_path = get_table_path(data_dir, self.source)
        source_version = storage.get_table_version(spark, source_path)
        _reset_if_source_changed(spark, job_dir, source_version)
        table = MergedTable(
            spark, posixpath.join(job_dir, "table"), self.combine, self.is_small
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if storage.get_table_version(spark, source_path) != source_version:
                raise RuntimeError(
                    f"{source_path} was replaced; run {self.name} again to start over."
                )
            writes = [partial(table.merge, self.changes(batch_df), str(batch_id))]
            if self.rejects:
                quarantine_path = posixpath.join(
                    job_dir, "rejected", f"batch={batch_id}"
                )
                writes.append(
                    partial(set_aside, self.rejects(batch_df), quarantine_path)
                )
            is_new_batch, *_ = run_concurrently(spark, writes)
            if not is_new_batch:
                # A batch replayed after a restart must still run, or its state is not committed.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": pace.every} if pace.every else {"availableNow": True}
        )
        writer = (
            self.prepare(read_table_stream(spark, data_dir, self.source, job_dir, pace))
            .writeStream.outputMode("update")
            .option("checkpointLocation", posixpath.join(job_dir, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with default_settings(spark, STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if table.exists():
            return table.read()
        empty_df = read_table(spark, data_dir, self.source).limit(0)
        return self.combine(self.changes(self.prepare(empty_df)))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, job_dir: str, pace: Pace
) -> DataFrame:
    """Read the raw table `name` as a file stream.

    A single-file table cannot be read in batches, so it is first split into multiple files under
    `job_dir`/inbox.
    """
    path = get_table_path(data_dir, name)
    if storage.is_file(spark, path):
        path = posixpath.join(job_dir, "inbox")
        if not storage.exists(spark, path):
            source_df = read_table(spark, data_dir, name)
            rows_per_file = min(
                math.ceil(source_df.count() / pace.batches), MAX_ROWS_PER_FILE
            )
            with replacing(spark, path) as staging_path:
                source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_path
                )
    n_files = storage.count_entries(spark, path)
    files_per_batch = min(
        math.ceil(n_files / pace.batches) or pace.max_files, pace.max_files
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files over a week older than the latest one, such as restored files.
    return reader.option("maxFileAge", "36500d").parquet(path)


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation
    removes duplicates before the shuffle. A key is new if its first batch is also its latest.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _reset_if_source_changed(
    spark: SparkSession, job_dir: str, source_version: str
) -> None:
    """Initialize an empty `job_dir` unless its contents were built from `source_version`."""
    if storage.exists(spark, job_dir):
        if storage.get_table_version(spark, job_dir) == source_version:
            return
        log.warning(
            "The source of %s was replaced, so the result is built anew", job_dir
        )
    with replacing(spark, job_dir) as staging_path:
        storage.write_version_marker(spark, staging_path, source_version)
