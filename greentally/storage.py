"""Shared storage utilities: checkpoints, default output folders and file system operations.

Paths go through the Hadoop FileSystem API, so any storage Spark can read (HDFS, an object store, a
mounted disk) is supported. Only folders created by the current run are ever deleted.
"""

import posixpath
import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

_EDITION = "_edition"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="greentally-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so later reads are consistent, even after failures."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate and coalesce it to one partition to avoid later shuffles."""
    return materialize(rows).coalesce(1)


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table so the optimizer has accurate size statistics.

    Use this in loops. A checkpoint inherits its plan's size estimate, which every join multiplies,
    until arithmetic on the estimate takes longer than running the query.
    """
    return Scratch(rows.sparkSession).table(rows)


class Scratch:
    """A temporary folder in shared storage for intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = posixpath.join(
            shared_folder(spark), "greentally-scratch", generate_unique_name()
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def new_path(self) -> str:
        """Return a unique path inside the scratch folder."""
        return posixpath.join(self._folder, generate_unique_name())

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a Parquet table that exists until the scratch folder is deleted."""
        path = self.new_path()
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Recursively delete the scratch folder."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self._folder)
        fs.delete(hadoop_path, True)


class CreatedFolders:
    """Tracks the output folders created by this run, which are therefore safe to delete."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, set()

    def add(self, path: str) -> None:
        """Record that this run created `path`."""
        self._paths.add(path)

    def remove(self, path: str) -> bool:
        """Delete `path` if it is tracked, and return whether it was deleted."""
        if path not in self._paths:
            return False
        self._paths.remove(path)
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        return fs.delete(hadoop_path, True)


def generate_unique_name() -> str:
    """Generate a folder name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a unique folder path in shared storage."""
    return str(
        out_dir
        or posixpath.join(shared_folder(spark), "greentally", generate_unique_name())
    )


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of the output `name`."""
    return posixpath.join(resolve_output_folder(spark, out_dir), name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether `path` is a file. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of the file at `path`, or the total size of all files under it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted folder names directly under `path`, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def count_entries(spark: SparkSession, path: str) -> int:
    """Count the files and folders directly under `path`, excluding hidden ones Spark ignores."""
    return len(_list_entries(spark, path))


def rename_single_data_file(spark: SparkSession, path: str, name: str) -> None:
    """Rename the only part file under `path` to `name`, giving it a stable path to link to."""
    (entry,) = _list_entries(spark, path)
    move(
        spark,
        posixpath.join(path, entry.getPath().getName()),
        posixpath.join(path, name),
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder `path` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_version_marker(spark: SparkSession, path: str, name: str) -> None:
    """Tag the new folder at `path` with version `name`, using a marker that readers ignore."""
    make_folder(spark, posixpath.join(path, _EDITION, name))


def get_table_version(spark: SparkSession, path: str) -> str:
    """Return a version ID that changes when the table at `path` is replaced, but not on append."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getModificationTime()}-{status.getLen()}"
    return max(
        list_subfolders(spark, posixpath.join(path, _EDITION)), default="unmarked"
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _list_entries(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter("[!_.]*")
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
