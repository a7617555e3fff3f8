"""Cross-domain indicators by district and zip code.

Each table is aggregated to one row per area before joining to avoid skew from hot keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.plans.air.values import read_annual_pollutant_values, is_within_bounds
from greentally.plans.buildings.filings import read_filings, parse_valid_score
from greentally.plans.chargers.network import read_chargers
from greentally.plans.solar.projects import SIZE_KW_COLUMN, read_projects
from greentally.plans.vehicles.registrations import (
    filter_by_fuel_group,
    is_electric,
    read_registrations,
)
from greentally.plans.waste.tonnage import diversion_rate, read_reports


def district_scorecard(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Return each district's diversion rate, mean energy score, PM2.5 and charger count for a year.

    Waste data treats `year` as a fiscal year. Chargers have no date, so all are counted.
    """
    waste = (
        read_reports(spark, data_dir)
        .groupBy("district_id")
        .agg(diversion_rate(F.col("fy") == year).alias("diversion_rate"))
    )
    # Other years' filings share a null key per district, which only keeps it in the output.
    property_key = F.when(F.col("report_year") == year, F.col("property_id"))
    scores = (
        read_filings(spark, data_dir)
        .groupBy("district_id", property_key)
        .agg(F.max(F.when(property_key.isNotNull(), parse_valid_score())).alias("best"))
        .groupBy("district_id")
        .agg(F.avg("best").alias("mean_score"))
    )
    air = (
        read_annual_pollutant_values(spark, data_dir)
        .filter(
            (F.col("pollutant") == "PM25")
            & (F.col("year") == str(year))
            & is_within_bounds()
        )
        .groupBy(F.col("geo_id").alias("district_id"))
        .agg(F.avg("value").alias("pm25"))
    )
    district = F.col("community_district").try_cast("bigint")
    chargers = (
        read_chargers(spark, data_dir)
        .filter(district.cast("string") == F.col("community_district"))
        .groupBy(district.alias("district_id"))
        .agg(F.count("*").alias("n_chargers"))
    )
    return (
        waste.join(scores, "district_id", "full")
        .filter(F.col("district_id").isNotNull())
        .join(air, "district_id", "left")
        .join(chargers, "district_id", "left")
        .fillna(0, subset="n_chargers")
    )


def zip_electrification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electric vehicle share and solar capacity for each zip code."""
    vehicles = (
        filter_by_fuel_group(read_registrations(spark, data_dir))
        .filter(F.col("zip").isNotNull())
        .groupBy("zip", "vin")
        .agg(F.bool_or(is_electric()).alias("ever_electric"))
        .groupBy("zip")
        .agg(
            F.count("vin").alias("vehicles"),
            F.count(F.when(F.col("ever_electric"), F.col("vin"))).alias(
                "electric_vehicles"
            ),
        )
        .withColumn("ev_share", F.try_divide("electric_vehicles", "vehicles"))
    )
    solar = (
        read_projects(spark, data_dir)
        .filter(F.col("zip").isNotNull())
        .groupBy("zip")
        .agg(F.count("*").alias("solar_rows"), F.sum(SIZE_KW_COLUMN).alias("solar_kw"))
    )
    joined = vehicles.join(solar, "zip", "full")
    return joined.fillna(0, subset=["vehicles", "electric_vehicles", "solar_rows"])
