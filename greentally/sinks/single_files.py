"""Write single files with fixed names, for outputs that dashboards or maps link to.

Rows are sorted and serialized to part files in parallel. One task per output file then concatenates
its parts with a buffered byte copy. Executors do this through PyArrow, which supports shared disks,
HDFS, S3, Google Cloud Storage and Azure using credentials from the executor environment.
"""

import posixpath
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from greentally import storage
from greentally.operators.batches import repartition_by_keys

_BUFFER_BYTES = 8 * 2**20


def write_single_file(
    spark: SparkSession,
    write_parts: Callable[[str], None],
    folder: str,
    name: str,
    *,
    header: str,
    footer: str = "",
    separator: str = "",
) -> None:
    """Concatenate the part files written by `write_parts` into a new file `name` in `folder`.

    Partitioned data produces one file per partition, in a subfolder of the same name. If every
    part starts with `separator`, it is stripped from the first part.
    """
    target_root = storage.qualify_path(spark, folder)
    storage.make_folder(spark, target_root)

    def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe=":/@")
        )

    def concatenate_parts(parts: pa.Table) -> pa.Table:
        target_fs, target_dir = resolve_filesystem(
            target_root + parts["subfolder"][0].as_py()
        )
        target_fs.create_dir(target_dir)
        attempt_path = posixpath.join(
            target_dir, f"_{name}-{TaskContext.get().taskAttemptId()}"
        )
        with target_fs.open_output_stream(
            attempt_path, compression=None
        ) as output_stream:
            output_stream.write(header.encode())
            skip_bytes = len(separator)
            for source_fs, source_path in map(
                resolve_filesystem, sorted(parts["path"].to_pylist())
            ):
                with source_fs.open_input_stream(source_path) as input_stream:
                    while chunk := input_stream.read(_BUFFER_BYTES):
                        output_stream.write(chunk[skip_bytes:])
                        skip_bytes = 0
            output_stream.write(footer.encode())
        target_fs.move(attempt_path, posixpath.join(target_dir, name))
        return parts.slice(0, 0)

    with storage.Scratch(spark) as scratch:
        parts_root = storage.qualify_path(spark, scratch.new_path())
        write_parts(parts_root)
        subfolder = F.regexp_replace(
            F.substr("path", F.lit(len(parts_root) + 1)), "/[^/]*$", ""
        )
        listing_df = spark.read.format("binaryFile").load(
            parts_root, recursiveFileLookup=True
        )
        parts_df = repartition_by_keys(
            listing_df.select(subfolder.alias("subfolder"), "path"), "subfolder"
        )
        parts_df.groupBy("subfolder").applyInArrow(
            concatenate_parts, parts_df.schema
        ).collect()
