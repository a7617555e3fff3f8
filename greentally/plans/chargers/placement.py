"""Assign chargers to districts, imputing missing or malformed district values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.functions.geo import is_valid_location
from greentally.operators.joins import skew_aware_lookup
from greentally.operators.proximity import located, nearest
from greentally.operators.quality import is_violated
from greentally.plans.buildings.filings import read_filings
from greentally.plans.chargers.network import read_chargers
from greentally.storage import materialize

_DISTRICT_NUMBER_PATTERN = r"\A *[0-9]{1,18} *\z"
_OUTPUT_COLUMNS = ("station_name", "community_district", "latitude", "longitude")


def charger_district_placement(
    spark: SparkSession, data_dir: str, *, tie_m: float = 0.001
) -> DataFrame:
    """Assign each charger its reported district, falling back to a nearest-neighbour lookup.

    Reference points are the chargers and building filings that have a district. Points within
    `tie_m` of the minimum distance are tied, and the lowest district id is used. `basis` is
    `stated`, `nearest` (with its `distance_m`) or `unplaced`.
    """
    raw_district = F.col("community_district")
    parsed_district = F.when(
        raw_district.rlike(_DISTRICT_NUMBER_PATTERN), raw_district
    ).cast("long")
    chargers = read_chargers(spark, data_dir).select(
        *_OUTPUT_COLUMNS, parsed_district.alias("district_id")
    )
    sources = (located(df) for df in (chargers, read_filings(spark, data_dir)))
    reference_points = (
        DataFrame.union(
            *(df.select("location", "district_id").dropna() for df in sources)
        )
        .groupBy("location")
        .agg(F.min("district_id").alias("name"))
    )
    needs_imputation = F.col("district_id").isNull() & is_valid_location(
        F.col("latitude"), F.col("longitude")
    )
    unassigned_chargers = materialize(located(chargers.filter(needs_imputation)))
    neighbours = nearest(
        unassigned_chargers.select("location").distinct(), reference_points, tie_m
    )
    with_neighbours = skew_aware_lookup(unassigned_chargers, neighbours, ["location"])
    district = F.col("district_id")
    nearest_district = F.col("name")
    basis = F.when(district.isNotNull(), "stated").when(
        nearest_district.isNotNull(), "nearest"
    )
    return with_neighbours.unionByName(
        chargers.filter(is_violated(needs_imputation)), allowMissingColumns=True
    ).select(
        *_OUTPUT_COLUMNS,
        F.coalesce(district, nearest_district).alias("district_id"),
        basis.otherwise("unplaced").alias("basis"),
        "distance_m",
    )
