"""A Parquet table stored as date-versioned snapshots, retaining only the latest versions."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from greentally import storage
from greentally.sinks.folders import replacing_partitions


class VersionedTable:
    """A table partitioned by the date column `version`. Each version is committed by rename.

    `schema` must include the version column. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, version: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.version = version
        self._made = storage.CreatedFolders(spark)

    def versions(self) -> list[date]:
        """Return the stored version dates, oldest first, ignoring unrelated folders."""
        entries = (
            name.partition("=")
            for name in storage.list_subfolders(self.spark, self.path)
        )
        return [
            date.fromisoformat(value)
            for key, _, value in entries
            if key == self.version
        ]

    def read(self, *dates: date) -> DataFrame:
        """Read the versions for the given `dates`."""
        empty_df = self.spark.createDataFrame([], self.schema).limit(0)
        if not dates:
            return empty_df
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, dates)).select(empty_df.columns)

    def add(self, df: DataFrame) -> None:
        """Write the versions in `df`, oldest first. They must be newer than all stored versions."""
        existing_versions = set(self.versions())
        with replacing_partitions(self.spark, self.path) as staging_path:
            df.write.partitionBy(self.version).parquet(staging_path)
        for version_date in set(self.versions()) - existing_versions:
            self._made.add(self._folder(version_date))

    def expire(self, keep: int) -> None:
        """Expire all but the latest `keep` versions.

        Versions written by this run are deleted. Those from earlier runs are moved to `_expired`.
        """
        for folder in map(self._folder, self.versions()[:-keep]):
            if not self._made.remove(folder):
                name = f"{posixpath.basename(folder).replace('=', '-')}-{storage.generate_unique_name()}"
                storage.move(
                    self.spark, folder, posixpath.join(self.path, "_expired", name)
                )

    def _folder(self, version_date: date) -> str:
        return posixpath.join(self.path, f"{self.version}={version_date}")
