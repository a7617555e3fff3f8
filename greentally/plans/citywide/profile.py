"""Column profiling for the raw tables, to help choose casts, keys and bounds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from greentally.functions.numbers import to_number
from greentally.operators.reshape import create_literal_df, union_tagged
from greentally.sources.tables import get_table_path

PROFILED_TABLES = (
    "vehicles",
    "building_scores",
    "tonnage",
    "agency_indicators",
    "ghg_inventory",
    "solar_projects",
    "chargers",
    "air_values",
)

_COLUMN_METADATA_SCHEMA = (
    "table_name string, pos int, column_name string, is_time boolean"
)
_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


def raw_table_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Compute null, distinct and numeric counts and the value range for every column.

    Covers all columns in the files, including undeclared ones. `top_count` is the frequency of the
    most common value, and numeric strings count as numbers. All statistics are exact: each table
    is scanned once, and value counts are partially aggregated before the shuffle.
    """
    reader = spark.read.option("mergeSchema", True)
    dfs = {name: reader.parquet(get_table_path(data_dir, name)) for name in tables}
    metadata_rows = [
        (name, position, field.name, field.dataType.simpleString() in _TIME_TYPES)
        for name, df in dfs.items()
        for position, field in enumerate(df.schema)
    ]
    metadata = create_literal_df(spark, metadata_rows, _COLUMN_METADATA_SCHEMA)
    join_keys = ["table_name", "pos"]
    text = F.col("col")
    count = F.col("count")
    counts = union_tagged(
        {name: _count_values(df) for name, df in dfs.items()}, "table_name"
    )
    number = to_number(text)
    timestamp = F.when(F.col("is_time"), text).cast("timestamp_ntz")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, count).otherwise(0)

    # Zero counts keep empty tables in the output. Broadcast the metadata: it has one row per column.
    return (
        counts.unionByName(
            metadata.select(*join_keys, F.lit(0).alias("count")),
            allowMissingColumns=True,
        )
        .join(F.broadcast(metadata), join_keys)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(row_count_if(text.isNull())).alias("n_nulls"),
            F.count(text).alias("n_distinct"),
            F.max(row_count_if(text.isNotNull())).alias("top_count"),
            F.sum(row_count_if(number.isNotNull())).alias("n_numbers"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.min(timestamp).alias("min_time"),
            F.max(timestamp).alias("max_time"),
        )
    )


def _count_values(df: DataFrame) -> DataFrame:
    cells = df.select(F.posexplode(F.array(*map(_to_canonical_string, df.schema))))
    return cells.groupBy("pos", "col").count()


def _to_canonical_string(field: StructField) -> Column:
    """Cast a column to string, preserving value equality. Adding zero normalizes -0.0 to 0.0."""
    value = F.col("`{}`".format(field.name.replace("`", "``")))
    is_float = field.dataType.simpleString() in ("float", "double")
    return (value + 0.0 if is_float else value).cast("string")
