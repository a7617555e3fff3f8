"""Utilities for limiting Python worker memory, which is used in addition to the executor heap."""

import ctypes
import gc
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20
# Parameter constants for glibc's `mallopt`.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3
# Lower than the object count of a worker's loaded libraries, but higher than a single task adds.
_OBJECT_COUNT_THRESHOLD = 30_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is held off-heap in both the JVM and Python. The setting is not restored, because
    Spark only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def reuse_memory() -> None:
    """Configure this worker to retain up to 256 MB of freed memory for NumPy and Arrow arrays.

    Otherwise every multi-megabyte array needs fresh pages, which the OS must map and zero. Objects
    from loaded libraries are also frozen, so the garbage collection after each task skips them.
    Both changes last for the worker's lifetime; `release_memory` still returns memory to the OS.
    """
    # Counting frozen objects is slow, so check it last.
    if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD and not gc.get_freeze_count():
        gc.freeze()
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        mallopt(_M_MMAP_THRESHOLD, 32 * 2**20)
        mallopt(_M_TRIM_THRESHOLD, 256 * 2**20)
        pa.set_memory_pool(pa.system_memory_pool())


def release_memory() -> None:
    """Return freed memory to the OS, since a reused worker would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
