"""A keyed Parquet table maintained by incremental batch upserts."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from greentally import storage
from greentally.sinks.folders import replacing

FAN_IN = 4


class _Segment(NamedTuple):
    """A folder of compacted batches `first` through `last`. `batch_id` identifies the last one."""

    first: int
    last: int
    batch_id: str


@dataclass
class MergedTable:
    """A merge-on-read Parquet table that supports upserts without a full rewrite per batch.

    `combine` must reduce its input to one row per key, preserve the columns, and give the same
    result however the rows were batched. Each batch is written as a segment, and segments are
    combined on read. Every 4th batch is compacted with the previous three, every 16th with the
    previous fifteen, and so on, which limits both read and write amplification. If `is_small` is
    set, the table is fully rewritten on every merge.

    Segments are committed by rename, so an interrupted merge leaves the table unchanged. Only one
    writer may run at a time. A superseded segment is retained for one more batch for in-flight
    readers. It is then deleted if this run wrote it, or moved to `_superseded` otherwise.
    """

    spark: SparkSession
    path: str
    combine: Callable[[DataFrame], DataFrame]
    is_small: bool = False

    def __post_init__(self) -> None:
        self._made = storage.CreatedFolders(self.spark)

    def merge(self, changes_df: DataFrame, batch_id: str | None = None) -> bool:
        """Upsert `changes_df`. Skip it and return False if `batch_id` was already merged."""
        segments = self._parts()
        if any(segment.batch_id == batch_id for segment in segments):
            return False
        if batch_id and storage.exists(self.spark, self._superseded(batch_id)):
            return False
        last_batch = segments[-1].last + 1 if segments else 1
        n_batches = (
            last_batch if self.is_small else _largest_power_dividing(last_batch, FAN_IN)
        )
        to_compact = [
            segment
            for segment in _get_active_segments(segments)
            if segment.last > last_batch - n_batches
        ]
        if to_compact:
            stored_df = self.spark.read.schema(changes_df.schema).parquet(
                *map(self._folder, to_compact)
            )
            changes_df = stored_df.unionByName(changes_df)
        first_batch = min((segment.first for segment in to_compact), default=last_batch)
        new_segment = _Segment(
            first_batch, last_batch, batch_id or storage.generate_unique_name()
        )
        with replacing(self.spark, self._folder(new_segment)) as staging_path:
            self.combine(changes_df).write.parquet(staging_path)
        self._made.add(self._folder(new_segment))
        for segment in set(segments) - set(_get_active_segments(segments)):
            self._retire(segment)
        return True

    def exists(self) -> bool:
        """Return whether any batch has been merged."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        folders = [
            self._folder(segment) for segment in _get_active_segments(self._parts())
        ]
        if not folders:
            raise FileNotFoundError(f"Nothing has been merged into {self.path}")
        df = self.spark.read.parquet(*folders)
        return df if len(folders) == 1 else self.combine(df)

    def _parts(self) -> list[_Segment]:
        names = [
            name
            for name in storage.list_subfolders(self.spark, self.path)
            if name[0].isdigit()
        ]
        fields = (name.split("-", 2) for name in names)
        return [
            _Segment(int(first), int(last), batch_id)
            for last, first, batch_id in fields
        ]

    def _retire(self, segment: _Segment) -> None:
        """Record the segment's batch ID under `_superseded`, then delete or archive its data."""
        folder = self._folder(segment)
        marker_path = self._superseded(segment.batch_id)
        storage.make_folder(self.spark, marker_path)
        if not self._made.remove(folder):
            storage.move(self.spark, folder, posixpath.join(marker_path, "rows"))

    def _superseded(self, batch_id: str) -> str:
        return posixpath.join(self.path, "_superseded", batch_id)

    def _folder(self, segment: _Segment) -> str:
        return posixpath.join(
            self.path, f"{segment.last:010d}-{segment.first:010d}-{segment.batch_id}"
        )


def _get_active_segments(segments: list[_Segment]) -> list[_Segment]:
    """Return the segments that have not been compacted into a later one, newest first."""
    active_segments = []
    for segment in reversed(segments):
        if not active_segments or segment.last < active_segments[-1].first:
            active_segments.append(segment)
    return active_segments


def _largest_power_dividing(number: int, base: int) -> int:
    power = 1
    while number % (power * base) == 0:
        power *= base
    return power
