"""Maintain a register table holding each vehicle's current registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.batches import split_into_range_batches
from greentally.plans.vehicles.registrations import read_registrations
from greentally.sinks.folders import append_to_quarantine
from greentally.sinks.merged_table import MergedTable
from greentally.storage import resolve_output_folder, output_path

_DETAIL_COLUMNS = ("record_type", "county", "zip", "fuel_type")
_TERM_COLUMNS = ("reg_valid_date", "reg_expiration_date")


def vehicle_register_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Upsert registrations into the register table in batches and return its contents.

    `data_dir` may hold a full or an incremental load. The merge is idempotent and handles
    late-arriving rows, so an interrupted job can be rerun. Rows with a null VIN are quarantined.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    registrations = read_registrations(spark, data_dir)
    register_table = open_register_table(spark, out_dir)
    null_vin_rows = registrations.filter(F.col("vin").isNull())
    append_to_quarantine(
        null_vin_rows, output_path(spark, out_dir, "vehicle_register/rejected")
    )
    entries = registrations.filter(F.col("vin").isNotNull()).select(
        "vin",
        *_DETAIL_COLUMNS,
        *_TERM_COLUMNS,
        F.col("reg_valid_date").alias("first_valid_date"),
    )
    for batch in split_into_range_batches(entries, "reg_valid_date", batches):
        register_table.merge(batch)
    return register_table.read()


def open_register_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Open the register table in `out_dir` without merging any rows."""
    path = output_path(spark, out_dir, "vehicle_register/table")
    return MergedTable(spark, path, current_registrations)


def current_registrations(entries: DataFrame) -> DataFrame:
    """Return the latest registration for each VIN, with that VIN's earliest `first_valid_date`.

    Ties are broken by the detail columns in ascending order. Nulls always sort last.
    """
    # One struct is both sort key and payload. Dates are negated so that `min` picks the latest.
    sort_keys = [
        *((-F.unix_date(name)).alias(name) for name in _TERM_COLUMNS),
        *map(F.col, _DETAIL_COLUMNS),
    ]
    latest = F.min(
        F.struct(*(field for key in sort_keys for field in (key.isNull(), key)))
    )
    return entries.groupBy("vin").agg(
        *(latest[name].alias(name) for name in _DETAIL_COLUMNS),
        *(F.date_from_unix_date(-latest[name]).alias(name) for name in _TERM_COLUMNS),
        F.min("first_valid_date").alias("first_valid_date"),
    )
