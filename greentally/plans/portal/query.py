"""Run portal-style queries against stored tables.

The portal's dialect is SQL without a FROM clause, which Spark accepts once one is prepended. Only
a few functions and two type names need to be mapped to Spark equivalents.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from greentally.sources.tables import read_table

# Spark SQL implementations of the portal's functions. Points are GeoJSON strings.
_FUNCTIONS = {
    "date_extract_y(moment TIMESTAMP_NTZ)": "year(moment)",
    "date_extract_m(moment TIMESTAMP_NTZ)": "month(moment)",
    "date_extract_d(moment TIMESTAMP_NTZ)": "day(moment)",
    "within_box(point STRING, north DOUBLE, west DOUBLE, south DOUBLE, east DOUBLE)": """
        get_json_object(point, '$.coordinates[1]')::DOUBLE BETWEEN south AND north
        AND get_json_object(point, '$.coordinates[0]')::DOUBLE BETWEEN west AND east
    """,
}
# Portal type names mapped to Spark type names.
_TYPES = {"number": "double", "floating_timestamp": "timestamp_ntz"}
_QUOTED_PATTERN = r"""'[^']*'|"[^"]*"|`[^`]*`"""
_QUOTED_OR_CAST_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|[\w.]+)?\s*::\s*({'|'.join(_TYPES)})\b|{_QUOTED_PATTERN}"
)
_FUNCTION_CALL_PATTERN = re.compile(r"^(\w+)\((\w+)\)$")


def query_table(
    spark: SparkSession, data_dir: str, *, table: str, query: str
) -> DataFrame:
    """Run a portal-style query, such as `SELECT county, count(*) GROUP BY county`, on a table.

    No row limit applies unless the query specifies one.
    """
    return run_query(read_table(spark, data_dir, table), query)


def run_query(df: DataFrame, query: str) -> DataFrame:
    """Run a portal-style `query` against `df`.

    Without an alias, `sum(x)` is named `sum_x` and `count(*)` is named `count`. More complex
    expressions need an alias. Casting a column returns null for invalid values, such as
    `Not Available` cast to a number.
    """
    spark = df.sparkSession
    for signature, body in (_FUNCTIONS | _define_caseless_one_of(query)).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    query = _QUOTED_OR_CAST_PATTERN.sub(_to_spark_cast, query)
    result = spark.sql(
        "FROM {rows} " + query.replace("{", "{{").replace("}", "}}"), rows=df
    )
    column_names = ("count" if name == "count(1)" else name for name in result.columns)
    return result.toDF(
        *(_FUNCTION_CALL_PATTERN.sub(r"\1_\2", name) for name in column_names)
    )


def _define_caseless_one_of(query: str) -> dict[str, str]:
    """Build the signature and body of the `caseless_one_of` SQL function.

    SQL functions cannot be variadic, so this declares as many parameters as `query` could pass.
    """
    max_choices = query.lower().partition("caseless_one_of")[2].count(",")
    choices = [f"choice_{i}" for i in range(max(max_choices, 1))]
    parameters = ", ".join(f"{choice} STRING DEFAULT NULL" for choice in choices)
    lowercase_choices = ", ".join(
        f"lower(coalesce({choice}, choice_0))" for choice in choices
    )
    return {
        f"caseless_one_of(text STRING, {parameters})": f"lower(text) IN ({lowercase_choices})"
    }


def _to_spark_cast(hit: re.Match) -> str:
    operand, portal_type = hit.groups()
    if not portal_type:
        return hit[0]
    if not operand or operand.upper() == "END":
        return f"{operand or ''}::{_TYPES[portal_type]}"
    return f"try_cast({operand} AS {_TYPES[portal_type]})"
