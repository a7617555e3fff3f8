"""Shared columns, readers and metrics for jobs on the `tonnage` table.

Additional rows for a district and month are corrections, so rows are always summed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.metrics import zero_filled_sum
from greentally.functions.periods import fiscal_year, to_month
from greentally.sources.tables import read_table

# Waste stream columns, in tons: refuse goes to landfill, the other streams are diverted from it.
REFUSE_COLUMN = "refusetonscollected"
DIVERTED_STREAM_COLUMNS = (
    "papertonscollected",
    "mgptonscollected",
    "resorganicstons",
    "schoolorganictons",
    "leavesorganictons",
    "xmastreetons",
    "otherorganicstons",
)
WASTE_STREAM_COLUMNS = (REFUSE_COLUMN, *DIVERTED_STREAM_COLUMNS)

FIRST_PUBLISHED_YEAR = 2017

# Inputs to the diversion rate. `gross` sums absolute values, so corrections do not cancel out.
TONNAGE_COLUMNS = ("diverted", "collected", "gross")

# A total below this fraction of its gross tons is floating-point error and is treated as zero.
_RELATIVE_TOLERANCE = 1e-13


def with_period_and_tons(tonnage_df: DataFrame) -> DataFrame:
    """Add `month_start` and `fy` (null if the month cannot be parsed) and the `TONNAGE_COLUMNS`."""
    return tonnage_df.withColumns(
        {
            "month_start": to_month(F.col("month")),
            "diverted": zero_filled_sum(DIVERTED_STREAM_COLUMNS),
        }
    ).withColumns(
        {
            "fy": fiscal_year(F.col("month_start")),
            "collected": zero_filled_sum([REFUSE_COLUMN, "diverted"]),
            "gross": sum(
                F.coalesce(F.abs(stream), F.lit(0.0)) for stream in WASTE_STREAM_COLUMNS
            ),
        }
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `tonnage` table and add the derived columns from `with_period_and_tons`."""
    return with_period_and_tons(read_table(spark, data_dir, "tonnage"))


def read_district_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports that have a non-null district and a valid month."""
    return read_reports(spark, data_dir).dropna(subset=["district_id", "month_start"])


def compute_monthly_refuse(reports_df: DataFrame) -> DataFrame:
    """Sum refuse `tons` per district and month, excluding rows with null refuse."""
    refuse_df = reports_df.filter(F.col(REFUSE_COLUMN).isNotNull())
    return refuse_df.groupBy("district_id", "month_start").agg(
        F.sum(REFUSE_COLUMN).alias("tons")
    )


def sum_tonnage_columns() -> list[Column]:
    """Return a sum expression for each of the `TONNAGE_COLUMNS`, aliased to the same name."""
    return [F.sum(name).alias(name) for name in TONNAGE_COLUMNS]


def diversion_rate(condition: Column | None = None) -> Column:
    """Return the aggregate share of tons diverted over the rows matching `condition`.

    This is a ratio of sums, so months are weighted by tonnage. It is null if nothing was collected.
    """
    condition = F.lit(True) if condition is None else condition
    return compute_tonnage_share(
        *(F.sum(F.when(condition, F.col(name))) for name in TONNAGE_COLUMNS)
    )


def compute_tonnage_share(tons: Column, total: Column, gross: Column) -> Column:
    """Return `tons / total`, or null if `total` is zero or nets to zero after corrections."""
    return tons / F.when(
        F.abs(total) > _RELATIVE_TOLERANCE * F.coalesce(gross, F.lit(0.0)), total
    )
