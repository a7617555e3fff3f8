"""Read and write standard CSV that is compatible with other tools and round-trips losslessly."""

import csv
import io
import posixpath
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greentally.sinks.single_files import write_single_file

# Standard CSV. By default Spark would escape quotes with a backslash and trim spaces.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_records_per_file: int = 0,
) -> None:
    """Write `df` in order to a new folder. Nulls become empty fields and empty strings `""`."""
    writer = df.write.options(maxRecordsPerFile=max_records_per_file, **_CSV_OPTIONS)
    writer.partitionBy(*partition_by).csv(path)


def write_csv_file(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write `df` in order to a single new file. `headers` renames columns; names may be empty."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="\n").writerow(
        headers.get(c, c) for c in df.columns
    )
    writer = df.write.options(**_CSV_OPTIONS | {"header": False})
    write_single_file(
        df.sparkSession,
        writer.csv,
        *posixpath.split(path),
        header=header_buffer.getvalue()
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder or file written by this module. Columns are matched by position."""
    # With the default null marker, the empty string, Spark would read `""` as null too.
    reader = spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.csv(path, schema, mode="FAILFAST").select(*schema.names)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file as one row per data cell, with `row_no`, `column_no`, `header` and `text`."""
    raw_df = spark.read.options(multiLine=True, **_CSV_OPTIONS).csv(path, header=False)
    headers = F.lit([header or "" for header in raw_df.first()])
    # A multiline CSV file is not splittable, so its row IDs are consecutive and in file order.
    row_no = (F.monotonically_increasing_id() - 1).alias("row_no")
    return (
        raw_df.select(row_no, F.array(*raw_df.columns).alias("cells"))
        .filter(F.col("row_no") >= 0)
        .select("row_no", F.posexplode("cells").alias("column_no", "text"))
        .select(
            "row_no", "column_no", F.get(headers, "column_no").alias("header"), "text"
        )
    )
