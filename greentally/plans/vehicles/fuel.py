"""Compare counts of electric and fossil fuel vehicles.

Distinct counts are shuffled by VIN after map-side deduplication, so neither a large county nor a
placeholder VIN causes data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.metrics import share_of_total
from greentally.functions.periods import CALENDAR_YEAR
from greentally.operators.quality import Bounds, check, in_range
from greentally.operators.selection import (
    ascending,
    limit_with_truncation_flag,
    descending,
)
from greentally.plans.vehicles.registrations import (
    FUEL_GROUPS,
    REGISTER_COUNTIES,
    FuelGroups,
    filter_city_vehicles,
    is_electric,
    read_registrations,
    filter_road_vehicles,
)
from greentally.sinks.publish import CsvOutput, Files, publish_if_valid
from greentally.sources.metadata import get_last_complete_year
from greentally.storage import materialize_summary


def vehicle_fuel_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    counties: Sequence[str] = REGISTER_COUNTIES,
    fuel_groups: FuelGroups = FUEL_GROUPS,
    bounds: Bounds = (0, 5_000_000),
    files: Files = Files(),
) -> DataFrame:
    """Publish the count and share of electric and fossil fuel vehicles registered in the city.

    A vehicle counts once in each fuel group that it was ever registered under.
    """
    counts = materialize_summary(
        filter_city_vehicles(read_registrations(spark, data_dir), counties, fuel_groups)
        .groupBy("fuel_group")
        .agg(F.count_distinct("vin").alias("vehicle_count"))
    )
    shares = counts.withColumn("pct", share_of_total(F.col("vehicle_count")))
    quality_report = check(counts, in_range("vehicle_count", bounds))
    output = CsvOutput("vehicle_fuel_shares", shares, ["fuel_group"])
    return shares.withColumn(
        "published", F.lit(publish_if_valid(quality_report, [output], out_dir, files))
    )


def vehicle_fuel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles counted as both electric and fossil fuel in the fuel shares."""
    is_ev = is_electric()
    valid_from = F.col("reg_valid_date")
    return (
        filter_city_vehicles(read_registrations(spark, data_dir))
        .filter(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(
            F.count_if(is_ev).alias("electric_rows"),
            F.count_if(~is_ev).alias("fossil_rows"),
            F.max(F.when(is_ev, valid_from)).alias("last_electric"),
            F.max(F.when(~is_ev, valid_from)).alias("last_fossil"),
        )
        .filter((F.col("electric_rows") > 0) & (F.col("fossil_rows") > 0))
    )


def vehicle_code_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fuel counts before and after trimming and uppercasing the code columns.

    A malformed county or fuel code excludes a vehicle from the published count (`hidden`), and a
    malformed VIN counts one twice (`doubled`). These two columns reconcile the published and
    normalised counts for each fuel group.
    """
    code_columns = ("vin", "record_type", "county", "fuel_type")
    registrations = read_registrations(spark, data_dir).filter(F.col("vin").isNotNull())
    normalised = registrations.select(
        F.struct(*code_columns).alias("sent"),
        *(F.upper(F.trim(name)).alias(name) for name in code_columns),
    )
    was_counted = F.col("sent").dropFields("vin") == F.struct(*code_columns[1:])
    n_vin_variants = F.col("counted_spellings")
    return (
        filter_city_vehicles(normalised)
        .groupBy("fuel_group", "vin")
        .agg(
            F.count_distinct(F.when(was_counted, F.col("sent.vin"))).alias(
                "counted_spellings"
            )
        )
        .groupBy("fuel_group")
        .agg(
            F.sum(n_vin_variants).alias("published_count"),
            F.count_if(n_vin_variants == 0).alias("hidden"),
            F.sum(F.greatest(n_vin_variants - 1, F.lit(0))).alias("doubled"),
            F.count("*").alias("repaired_count"),
        )
    )


def ev_stock_by_year(
    spark: SparkSession, data_dir: str, *, first_year: int = 2015
) -> DataFrame:
    """Count vehicles with an active registration on each 31 December, by county and fuel group."""
    cutoff = get_last_complete_year(spark, data_dir, "vehicles", CALENDAR_YEAR)
    start_year = F.greatest(F.year("reg_valid_date"), F.lit(first_year))
    end_year = F.least(F.year(F.date_add("reg_expiration_date", 1)) - 1, cutoff)
    return (
        filter_city_vehicles(read_registrations(spark, data_dir))
        .dropna(subset=["vin", "reg_valid_date", "reg_expiration_date"])
        .filter(cutoff.isNotNull())
        .withColumn(
            "year",
            F.explode(F.when(start_year <= end_year, F.sequence(start_year, end_year))),
        )
        .groupBy("year", "county", "fuel_group")
        .agg(F.count_distinct("vin").alias("vehicle_count"))
        .withColumn("pct", share_of_total(F.col("vehicle_count"), "year", "county"))
    )


def newest_ev_registrations(
    spark: SparkSession, data_dir: str, *, cap: int = 1000
) -> DataFrame:
    """List up to `cap` of the state's latest electric registrations, with a truncation flag."""
    output_columns = ("reg_valid_date", "vin", "county", "make", "model_year")
    ev_registrations = filter_road_vehicles(read_registrations(spark, data_dir)).filter(
        is_electric()
    )
    sort_order = descending("reg_valid_date") + ascending("vin", "county", "make")
    return limit_with_truncation_flag(
        ev_registrations.select(*output_columns),
        sort_order + descending("model_year"),
        cap,
    )
