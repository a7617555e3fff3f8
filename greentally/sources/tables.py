"""Raw table schemas and readers. Each table is a `<name>.parquet` file or folder in `data_dir`.

The portal only enforces column types, so any value may be null and any row may be duplicated.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally import storage

MAX_LOOKUP_BYTES = 4 * 2**20

SCHEMAS = {
    "agency_indicators": """
        id bigint, agency string, indicator string, district_id bigint, fiscalyear int,
        valuedate date, acceptedvalue double, acceptedvalueytd string
    """,
    "air_periods": "time_period_id bigint, time_type string, time_period string",
    "air_values": """
        indicator_id bigint, measure_id bigint, geo_type string, geo_id bigint,
        time_period_id bigint, value double, note string
    """,
    "building_scores": """
        property_id bigint, parent_property_id bigint, report_year int, energy_star_score string,
        address_1 string, city string, district_id bigint, largest_property_use_type string,
        year_built int, gross_floor_area double, site_eui double, latitude double,
        longitude double, submitted_at timestamp_ntz, notes string
    """,
    "chargers": """
        agency string, street string, station_name string, borough string,
        community_district string, type_of_charger string, no_of_plugs int, latitude double,
        longitude double
    """,
    "dataset_metadata": """
        dataset string, collection string, data_updated_at string,
        measures array<struct<measure_id: bigint, measure_name: string, display_type: string>>
    """,
    "organics": """
        fiscal_year int, number_of_1_9_unit_buildings bigint, number_of_10_unit_buildings bigint,
        number_of_schools bigint
    """,
    "portal_pages": """
        response_id bigint, extract_id bigint, dataset string, page_no int, page_count int,
        fetched_at timestamp_ntz, status int, fields_header string, types_header string,
        body string
    """,
    "solar_projects": """
        project_id bigint, interconnection_date timestamp_ntz, county string, zip string,
        developer string, estimated_pv_system_size double
    """,
    "tonnage": """
        month string, borough string, district_id bigint, refusetonscollected double,
        papertonscollected double, mgptonscollected double, resorganicstons double,
        schoolorganictons double, leavesorganictons double, xmastreetons double,
        otherorganicstons double, reported_at timestamp_ntz
    """,
    "vehicles": """
        vin string, record_type string, registration_class string, county string, zip string,
        model_year int, make string, body_type string, fuel_type string, unladen_weight int,
        reg_valid_date date, reg_expiration_date date
    """,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table `name`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table `name` with its declared schema, or merge file schemas if it has none.

    `ghg_inventory` has no declared schema because it gains a column every year.
    """
    if name not in SCHEMAS:
        return spark.read.parquet(get_table_path(data_dir, name), mergeSchema=True)
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def broadcast_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Add a broadcast hint to `df` if its source, the raw table `name`, is small on disk."""
    size_bytes = storage.size_in_bytes(df.sparkSession, get_table_path(data_dir, name))
    return F.broadcast(df) if size_bytes <= MAX_LOOKUP_BYTES else df
