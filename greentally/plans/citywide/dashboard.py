"""Flat file exports that the dashboard links to."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greentally.operators.reshape import union_tagged
from greentally.plans.air.values import POLLUTANTS
from greentally.plans.chargers.network import charger_points
from greentally.plans.citywide.refresh import INDICATOR_JOBS, run_jobs
from greentally.session import run_concurrently
from greentally.sinks.csv_files import read_cells
from greentally.sinks.publish import Files
from greentally.storage import exists, resolve_output_folder, output_path

# The file name that the dashboard expects for each output.
FILE_NAMES = {
    "waste_diversion_rate": "diversion_rate.csv",
    "organics_participation": "organics_collection_buildings.csv",
    "lane_miles": "bicycle_lane_miles.csv",
    "parking_spaces": "bike_parking_spaces.csv",
    "fleet_size": "ev_fleet_count.csv",
    "vehicle_fuel_shares": "electric_vehicles_registered.csv",
    "building_grade_shares": "energy_star_scores__count_and_proportion_by_grade.csv",
    "building_score_points": "energy_star_scores__deduplicated_buildings_scores.geojson",
    "emissions_by_sector": "ghg_emissions__total_by_sector.csv",
    "building_emissions_by_fuel": "ghg_emissions__buildings_by_sector_by_fuel.csv",
    "building_emissions_change": "ghg_emissions__buildings_change.csv",
    "transport_emissions_change": "ghg_emissions__transportation_change.csv",
    "solar_by_year": "solar_installed_mw_by_year.csv",
    "solar_goal_progress": "solar_installed_remaining.csv",
    "solar_goal_run_rate": "solar_annual_to_meet_goal.csv",
    "charger_points": "ev_fleet_station_network.geojson",
} | {f"air_quality_latest/{name}": f"{name}_by_CD.csv" for name in POLLUTANTS}

# The headers that the dashboard expects, where they differ from the column names.
HEADERS = {
    "score": "ENERGY_STAR_Score",
    "energy_rating": "Energy_Rating",
    "address_1": "Address",
    "city": "City",
    "largest_property_use_type": "Largest_Property_Use_Type",
    "period": "",
    "row_no": "",
    "geo_id": "GeoID",
    "value": "Value",
    "unit": "Unit",
    "measure_name": "MeasureName",
}
AIR_HEADERS = {"year": "Year"}

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_CELL_SCHEMA = (
    "file_name string, row_no bigint, column_no int, header string, text string"
)


def dashboard_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_names: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
    plain_decimals: bool = True,
    settings: dict[str, dict] | None = None,
) -> DataFrame:
    """Publish each indicator and map layer as a flat file and return one row per CSV cell.

    `file_names` and `headers` override individual dashboard defaults. `settings` maps job names to
    keyword arguments. If a job or pollutant fails, its existing files are left unchanged. Plain
    decimal cells populate `number_value`; other non-empty cells populate `text_value`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    options = Files(
        FILE_NAMES | (file_names or {}), HEADERS | (headers or {}), plain_decimals
    )
    air_options = options._replace(
        headers=AIR_HEADERS | options.headers, row_numbers=True
    )
    jobs = {
        job.__name__: partial(job, files=options)
        for job in (*INDICATOR_JOBS, charger_points)
    }
    jobs["air_quality_latest"] = partial(jobs["air_quality_latest"], files=air_options)
    run_jobs(spark, data_dir, out_dir, jobs, settings or {})

    map_layers = ("building_score_points", "charger_points")
    csv_names = (
        name for output, name in options.names.items() if output not in map_layers
    )
    paths = {name: output_path(spark, out_dir, name) for name in csv_names}
    existing = [name for name, path in paths.items() if exists(spark, path)]
    dfs = run_concurrently(
        spark, [partial(read_cells, spark, paths[name]) for name in existing]
    )
    if existing:
        cells = union_tagged(dict(zip(existing, dfs)), "file_name")
    else:
        cells = spark.createDataFrame([], _CELL_SCHEMA)
    text = F.col("text")
    is_number = F.col("text").rlike(_DECIMAL_PATTERN)
    value_columns = {
        "number_value": F.when(is_number, text).cast("double"),
        "text_value": F.when(~is_number & (text != ""), text),
    }
    return cells.withColumns(value_columns).drop("text")
