"""Publish outputs, replacing previous versions only after data quality checks pass.

Rows must be materialized before validation, so that the rows written are the rows validated.
Rejected data is quarantined in full under `_rejected`. An output's layout is set by the job and
its caller, and does not depend on data size.
"""

import logging
import posixpath
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greentally import storage
from greentally.functions.numbers import format_plain_decimal
from greentally.operators.joins import broadcast_if_small
from greentally.operators.ordered import with_row_number
from greentally.operators.quality import Rule, check
from greentally.operators.selection import (
    ascending,
    descending,
    top_n_per_key,
    top_n_by_keys,
    sort_skew_safe,
)
from greentally.session import run_concurrently
from greentally.sinks.csv_files import read_csv, write_csv, write_csv_file
from greentally.sinks.folders import replacing_all, replacing_partitions, set_aside
from greentally.sinks.geojson import (
    read_geojson,
    write_feature_collections,
    write_features,
)

log = logging.getLogger(__name__)

# Number of rows or groups to log from a rejected output, along with the path to the full data.
PREVIEW_ROWS = 20


class Files(NamedTuple):
    """File layout and formatting options for a publishing job.

    `names` maps an output, or `output/group`, to the name of a single file in the output folder;
    other outputs get their own folder. `headers` renames columns in the files.
    For CSV, `plain_decimals` avoids scientific notation and `row_numbers` prepends `row_no`.
    """

    names: Mapping[str, str] = {}
    headers: Mapping[str, str] = {}
    plain_decimals: bool = False
    row_numbers: bool = False

    def path(self, spark: SparkSession, out_dir: str, output: str) -> str:
        """Return the file or folder path for `output`."""
        return storage.output_path(spark, out_dir, self.names.get(output, output))


@dataclass(frozen=True)
class CsvOutput:
    """A table to publish as CSV, sorted by `key`.

    A summary table (one row per year or category) is written to its folder as a single
    `<name>.csv`. Other tables are written as part files.
    """

    name: str
    rows: DataFrame
    key: Sequence[str]
    is_summary: bool = True

    def write(self, path: str, files: Files, partition_by: Sequence[str] = ()) -> None:
        """Write the table to a new path, partitioned by the `partition_by` columns."""
        df, sort_order = self.rows, ascending(*self.key[len(partition_by) :])
        if files.row_numbers:
            df, sort_order = with_row_number(
                df, partition_by, sort_order, "row_no"
            ), ascending("row_no")
        sort_order = [*map(F.asc, partition_by), *sort_order]
        if self.is_summary:
            df = df.coalesce(1).sortWithinPartitions(*sort_order)
        else:
            df = sort_skew_safe(df, sort_order)
        if files.plain_decimals:
            double_columns = (name for name, dtype in df.dtypes if dtype == "double")
            df = df.withColumns(
                {name: format_plain_decimal(F.col(name)) for name in double_columns}
            )
        headers = {
            name: header
            for name, header in files.headers.items()
            if name not in partition_by
        }
        if self.name in files.names:
            write_csv_file(df, path, headers)
            return
        write_csv(_rename_columns(df, headers), path, partition_by)
        if self.is_summary:
            storage.rename_single_data_file(df.sparkSession, path, f"{self.name}.csv")

    def read(self, path: str, files: Files) -> DataFrame:
        """Read the table published at `path`, restoring the original column names."""
        row_no_fields = StructType().add("row_no", "long") if files.row_numbers else []
        schema = StructType([*row_no_fields, *self.rows.schema])
        return read_csv(self.rows.sparkSession, path, schema).drop("row_no")


@dataclass(frozen=True)
class LayerOutput:
    """A table with a `geometry` column to publish as GeoJSON.

    It is written as part files with one feature per line, or as a single FeatureCollection file.
    """

    name: str
    rows: DataFrame

    def write(self, path: str, files: Files) -> None:
        """Write the layer to a new path."""
        df = _rename_columns(self.rows, files.headers)
        if self.name in files.names:
            write_feature_collections(df, *posixpath.split(path))
        else:
            write_features(df, path)

    def read(self, path: str, files: Files) -> DataFrame:
        """Read the layer published at `path`, restoring the original column names."""
        schema = _rename_columns(self.rows, files.headers).schema
        return read_geojson(self.rows.sparkSession, path, schema).toDF(
            *self.rows.columns
        )


Output = CsvOutput | LayerOutput


def publish_if_valid(
    report_df: DataFrame, outputs: Sequence[Output], out_dir: str | None, files: Files
) -> bool:
    """Publish all `outputs` if every rule in `report_df` passed; otherwise publish none.

    On failure, keep the previous outputs, log the failed rules and quarantine the new outputs.
    """
    spark = report_df.sparkSession
    out_dir = storage.resolve_output_folder(spark, out_dir)
    failures = _format_rows(
        result for result in report_df.collect() if not result.passed
    )
    if not failures:
        _publish(outputs, out_dir, files)
        return True
    log.error(
        "Not publishing %s. Failed checks:%s", _format_output_names(outputs), failures
    )

    def quarantine_and_log(output: Output) -> None:
        _quarantine_output(output, out_dir)
        if isinstance(output, CsvOutput):
            preview_rows = top_n_by_keys(
                output.rows, output.key, PREVIEW_ROWS
            ).collect()
            log.error(
                "Last rows of %s:%s", output.name, _format_rows(preview_rows) or " none"
            )

    run_concurrently(spark, [partial(quarantine_and_log, output) for output in outputs])
    return False


def publish_table(
    output: CsvOutput, rules: Sequence[Rule], out_dir: str | None, files: Files
) -> DataFrame:
    """Validate and publish a job's only summary. Always return its rows with a `published` flag."""
    df = storage.materialize_summary(output.rows)
    published = publish_if_valid(
        check(df, *rules), [replace(output, rows=df)], out_dir, files
    )
    return df.withColumn("published", F.lit(published))


def publish_valid_groups(
    output: CsvOutput,
    rule: Rule,
    out_dir: str | None,
    files: Files,
    expected_groups: Collection[str] = (),
) -> DataFrame:
    """Group by the first key column and publish each group whose rows all satisfy `rule`.

    Supports any number of groups. A group that fails, or is in `expected_groups` but has no rows,
    keeps its previous output. Returns the rows of all groups with a `published` flag.
    """
    spark, (group_key, *sort_keys) = output.rows.sparkSession, output.key
    if output.name in files.names:
        raise ValueError(
            f"Name a file for each group, as in {output.name}/<{group_key}>"
        )
    out_dir = storage.resolve_output_folder(spark, out_dir)
    passed = F.col("passed")
    group_name = F.col(group_key).cast("string")
    keyed_df = output.rows.filter(F.col(group_key).isNotNull())
    report_df = storage.materialize(
        check(keyed_df, rule, by=[group_key]).select(group_key, passed)
    )

    prefix = f"{output.name}/"
    file_groups = [
        name.removeprefix(prefix) for name in files.names if name.startswith(prefix)
    ]
    status_entries = F.collect_list(
        F.when(
            group_name.isin(*file_groups, *expected_groups),
            F.struct(group_name, passed),
        )
    )
    n_failed, n_partitions, status_by_group = (
        report_df.coalesce(1)
        .agg(
            F.count_if(~passed),
            F.count_if(passed & ~group_name.isin(file_groups)),
            F.map_from_entries(status_entries),
        )
        .first()
    )
    known_failures = [
        name for name, has_passed in status_by_group.items() if not has_passed
    ]
    if len(known_failures) == n_failed:
        # Skip the join: every failed group was named by the caller and is known on the driver.
        checked_df = keyed_df.withColumn("passed", ~group_name.isin(known_failures))
    else:
        checked_df = keyed_df.join(broadcast_if_small(report_df), group_key)
    valid_df, invalid_df = (
        checked_df.filter(condition).select(output.rows.columns)
        for condition in (passed, ~passed)
    )

    for name in sorted(set(expected_groups) - status_by_group.keys()):
        log.error("Not publishing %s of %s: it has no rows", name, output.name)
    actions = []
    if n_failed:
        log.error(
            "Not publishing %d groups of %s: %s fails", n_failed, output.name, rule.name
        )
        actions.append(
            partial(_quarantine_groups, replace(output, rows=invalid_df), out_dir)
        )
    if n_partitions:
        partitioned_output = replace(
            output, rows=valid_df.filter(~group_name.isin(file_groups))
        )
        actions.append(partial(_publish_folders, partitioned_output, out_dir, files))
    for name in filter(status_by_group.get, file_groups):
        group_df = valid_df.filter(group_name == name).drop(group_key)
        file_output = replace(output, name=prefix + name, rows=group_df, key=sort_keys)
        actions.append(partial(_publish, [file_output], out_dir, files))
    run_concurrently(spark, actions)
    return checked_df.select(*output.rows.columns, passed.alias("published"))


def publish_valid_series(output: CsvOutput, out_dir: str | None, files: Files) -> None:
    """Upsert series, identified by the first key column, into a single CSV table.

    Series flagged `published` replace their existing rows. All other existing rows are preserved,
    and rejected series are quarantined.
    """
    spark = output.rows.sparkSession
    series_key = output.key[0]
    passed = F.col("published")
    out_dir = storage.resolve_output_folder(spark, out_dir)
    n_passed, n_failed = output.rows.agg(
        F.count_if(passed), F.count_if(~passed)
    ).first()
    valid_output, invalid_output = (
        replace(output, rows=output.rows.filter(condition).drop("published"))
        for condition in (passed, ~passed)
    )
    if n_failed:
        preview = _format_rows(
            top_n_by_keys(invalid_output.rows, output.key, PREVIEW_ROWS).collect()
        )
        log.error(
            "Not publishing %d rows of %s. The last are:%s",
            n_failed,
            output.name,
            preview,
        )
        _quarantine_output(invalid_output, out_dir)
    if not n_passed:
        log.error("Not publishing %s: no series passed", output.name)
        return
    path = files.path(spark, out_dir, output.name)
    df = valid_output.rows
    if storage.exists(spark, path):
        df = df.unionByName(valid_output.read(path, files).join(df, series_key, "anti"))
    _publish([replace(output, rows=df)], out_dir, files)


def _publish(outputs: Sequence[Output], out_dir: str, files: Files) -> None:
    """Stage all `outputs` and move them into place once every write has succeeded."""
    spark = outputs[0].rows.sparkSession
    paths = [files.path(spark, out_dir, output.name) for output in outputs]
    with replacing_all(spark, paths) as staging_paths:
        run_concurrently(
            spark,
            [
                partial(output.write, path, files)
                for output, path in zip(outputs, staging_paths)
            ],
        )
    log.info("Published %s in %s", _format_output_names(outputs), out_dir)


def _publish_folders(output: CsvOutput, out_dir: str, files: Files) -> None:
    """Overwrite only the partitions for the groups present in `output`."""
    path = files.path(output.rows.sparkSession, out_dir, output.name)
    with replacing_partitions(output.rows.sparkSession, path) as staging_path:
        output.write(staging_path, files, output.key[:1])
    log.info("Published the groups that passed in %s", path)


def _quarantine_groups(output: CsvOutput, out_dir: str) -> None:
    _quarantine_output(output, out_dir)
    group_key, *sort_keys = output.key
    preview_df = top_n_per_key(
        output.rows, [group_key], descending(*sort_keys), PREVIEW_ROWS, "position"
    )
    log.error(
        "Last rows:%s",
        _format_rows(preview_df.orderBy(group_key, "position").take(PREVIEW_ROWS**2)),
    )


def _quarantine_output(output: Output, out_dir: str) -> None:
    set_aside(output.rows, posixpath.join(out_dir, "_rejected", output.name))


def _rename_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return df.toDF(*(headers.get(name, name) for name in df.columns))


def _format_output_names(outputs: Sequence[Output]) -> str:
    return ", ".join(output.name for output in outputs)


def _format_rows(rows: Iterable[Row]) -> str:
    return "".join(f"\n  {row.asDict()}" for row in rows)
