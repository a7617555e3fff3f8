"""DuckDB SQL equivalents of the views."""

from greentally.plans.agencies.sql import LAST_FISCAL_YEAR, PARKING_SPACES, READINGS
from greentally.plans.air.sql import (
    MEASURE_METADATA,
    LATEST_VALUES,
    POLLUTANT_VALUES,
    POLLUTANTS,
)
from greentally.plans.buildings.sql import LATEST_YEAR, SCORED_FILINGS, score_to_grade
from greentally.plans.emissions.sql import (
    CHANGE_AGGREGATES,
    EMISSIONS_PUBLISH,
    INVENTORY_ROWS,
)
from greentally.plans.portal.sql import declared_type, records
from greentally.plans.solar.sql import IN_CITY, IN_GOAL_PERIOD, CUTOFF_YEAR, MEGAWATTS
from greentally.plans.sql_fragments import IS_VALID_LOCATION, timestamp
from greentally.plans.vehicles.sql import CITY_VEHICLES
from greentally.plans.waste.sql import REPORTS, WASTE_STREAM_COLUMNS, rate


def _report(rule_name: str, predicate: str) -> str:
    return f"""'{rule_name}' AS rule, count(*) AS n_rows,
        n_rows - count(*) FILTER ({predicate}) AS n_violations,
        n_rows > 0 AND n_violations = 0 AS passed"""


# Waste

REPORT_DIVERSION_RATES = f"""
SELECT month, borough, district_id, diverted, collected,
    diverted / nullif(collected, 0) AS diversion_rate
FROM {REPORTS}
"""
ORGANICS_TONNAGE = "SELECT month, borough, district_id, COLUMNS('organic') FROM tonnage"
ZERO_FILLED_TONNAGE = r"""
SELECT month, borough, district_id, coalesce(COLUMNS('.*tons.*'), 0) AS "\0", reported_at
FROM tonnage
"""
TONNAGE_BY_STREAM = f"""
SELECT month, borough, district_id, stream, tons
FROM tonnage UNPIVOT INCLUDE NULLS (tons FOR stream IN ({WASTE_STREAM_COLUMNS}))
"""
LAST_TONNAGE_REPORTS = """
SELECT reported_at, * EXCLUDE (reported_at) FROM tonnage ORDER BY ALL DESC LIMIT 20
"""
MONTH_SPELLINGS = (
    f"SELECT month, count(*) AS count, month_start FROM {REPORTS} GROUP BY ALL"
)
MONTHLY_BOROUGH_TONNAGE = f"""
SELECT month_start, borough, sum(COLUMNS('tons')) FROM {REPORTS} GROUP BY month_start, borough
"""
YEARLY_BOROUGH_TONNAGE = f"""
SELECT fy, borough, sum(diverted) AS diverted, sum(collected) AS collected FROM {REPORTS}
GROUP BY fy, borough
"""
CITYWIDE_DIVERSION_RATE = (
    f"SELECT fy, {rate()} AS diversion_rate FROM {REPORTS} GROUP BY fy"
)
CHECK_DISTRICT_RATES = f"""
WITH rates AS (
    SELECT {rate()} AS rate FROM {REPORTS} WHERE district_id IS NOT NULL AND fy IS NOT NULL
    GROUP BY district_id, month_start)
SELECT {_report("rate_above_zero", "rate > 0")} FROM rates
UNION ALL SELECT {_report("rate_below_one", "rate < 1")} FROM rates
"""

# Buildings

FILINGS_FOR_DISPLAY = """
SELECT property_id, report_year, energy_star_score AS ENERGY_STAR_Score, address_1 AS Address,
    city AS City, largest_property_use_type AS Largest_Property_Use_Type
FROM building_scores
"""
FILINGS_WITHOUT_NOTES = "SELECT * EXCLUDE (notes) FROM building_scores"
LATEST_YEAR_FILINGS = f"""
SELECT property_id, report_year, energy_star_score, address_1 FROM building_scores
WHERE report_year = {LATEST_YEAR}
"""
STATED_SCORES = (
    f"SELECT property_id, report_year, energy_star_score FROM {SCORED_FILINGS}"
)
GRADED_FILINGS = f"""
SELECT property_id, report_year, score, {score_to_grade("score")} AS energy_rating FROM {SCORED_FILINGS}
"""
FILINGS_BEST_FIRST = (
    f"{GRADED_FILINGS} ORDER BY property_id, score DESC, report_year DESC"
)
BEST_FILING_EVER = f"""
SELECT DISTINCT ON (property_id) property_id, score, {score_to_grade("score")} AS energy_rating,
    address_1, city, largest_property_use_type, latitude, longitude
FROM {SCORED_FILINGS} ORDER BY score DESC, address_1, city, largest_property_use_type, latitude, longitude
"""
FILED_GRADES_BY_YEAR = f"""
PIVOT (SELECT report_year, energy_rating, count(*) AS n FROM ({GRADED_FILINGS}) GROUP BY ALL)
ON energy_rating IN ('A', 'B', 'C', 'D', 'na') USING max(n)
"""
NEWEST_FILING = """
SELECT max(report_year) AS report_year, max(submitted_at) AS submitted_at FROM building_scores
"""
BUILDING_USE_COUNTS = """
SELECT largest_property_use_type, count(*) AS count FROM building_scores
WHERE largest_property_use_type IS NOT NULL GROUP BY ALL
"""
PROPERTY_FILING_LAG = f"""
SELECT property_id, max(report_year) AS last_year, {LATEST_YEAR} - last_year AS years_behind
FROM building_scores GROUP BY property_id
"""
PROPERTY_FILING_SPANS = """
SELECT property_id, min(report_year) || ' - ' || max(report_year) AS years,
    replace(max(submitted_at)::VARCHAR, ' ', 'T') AS last_submitted
FROM building_scores WHERE report_year IS NOT NULL GROUP BY property_id
"""
DISTRICT_ROW_COUNTS = """
SELECT district_id, sum(filing)::BIGINT AS building_scores_rows, sum(report)::BIGINT AS tonnage_rows
FROM (SELECT district_id, 1 AS filing FROM building_scores
    UNION ALL BY NAME SELECT district_id, 1 AS report FROM tonnage)
WHERE district_id IS NOT NULL GROUP BY district_id
"""

# Emissions

LATEST_INVENTORY = f"""
SELECT sectors_sector, inventory_type, category_label, source_label, district_id, year, tco2e
FROM {INVENTORY_ROWS} WHERE year = last_year
"""
INVENTORY_COLUMNS = r"""
WITH counts AS (
    UNPIVOT (SELECT count(COLUMNS('cy_')) FROM ghg_inventory) ON COLUMNS(*)
    INTO NAME name VALUE n_values)
SELECT *, name[4:7]::INT AS year, regexp_full_match(name, 'cy_\d{4}_tco2e(_100_yr_gwp)?')
    AND name || '_100_yr_gwp' NOT IN (SELECT name FROM counts) AS is_used
FROM counts
"""
DISTRICT_EMISSIONS_BY_YEAR = f"""
SELECT district_id, year, sum(tco2e) AS total FROM {INVENTORY_ROWS}
WHERE inventory_type = 'GPC' AND sectors_sector <> 'Total' GROUP BY ALL
"""
SECTOR_EMISSIONS_CHANGE = f"""
SELECT sectors_sector AS sector, {CHANGE_AGGREGATES} FROM {INVENTORY_ROWS} WHERE sector <> 'Total' GROUP BY sector
"""
CHECK_SECTOR_TOTALS = f"""
SELECT * EXCLUDE (published) FROM ({EMISSIONS_PUBLISH})
WHERE rule IN ('Transportation', 'Stationary Energy', 'Waste')
"""

# Agencies

INDICATOR_READINGS = "SELECT * FROM agency_indicators WHERE id = 12393"
CLOSED_YEAR_READINGS = f"""
SELECT * FROM agency_indicators WHERE fiscalyear BETWEEN 2019 AND {LAST_FISCAL_YEAR}
"""
YTD_NUMBERS = (
    f"SELECT id, district_id, valuedate, acceptedvalueytd, ytd FROM {READINGS}"
)
READINGS_IN_ORDER = (
    "SELECT * FROM agency_indicators ORDER BY id, district_id, valuedate"
)
INDICATOR_YEAR_FIGURES = f"""
SELECT id, fiscalyear, max(ytd) AS value FROM {READINGS}
WHERE id IS NOT NULL AND fiscalyear IS NOT NULL GROUP BY ALL
"""
LANE_MILES_BY_LABEL = """
SELECT fiscalyear, indicator, sum(acceptedvalue) AS miles FROM agency_indicators
WHERE id IN (2851, 12319) GROUP BY ALL
"""
READING_FISCAL_YEARS = """
SELECT fiscalyear, (year(valuedate) + (month(valuedate) >= 7)::INT)::INT AS fiscal_year_of_date,
    count(*) AS count
FROM agency_indicators GROUP BY ALL
"""
CHECK_RECENT_PARKING_YEARS = f"""
SELECT {_report("spaces_in_range", "bike_parking_spaces BETWEEN 0 AND 20000")}
FROM ({PARKING_SPACES} ORDER BY fiscalyear DESC LIMIT 3)
"""

# Vehicles

CITY_REGISTRATIONS = f"SELECT vin, county, fuel_type FROM {CITY_VEHICLES}"
FUEL_CODES = """
SELECT fuel_type, count(*) AS count,
    if(fuel_type IN ('GAS', 'DIESEL'), 'GAS_AND_DIESEL', fuel_type) AS fuel_group
FROM vehicles GROUP BY fuel_type
"""
VEHICLES_BY_COUNTY = """
SELECT county, count(DISTINCT vin) AS vehicle_count FROM vehicles WHERE record_type = 'VEH'
GROUP BY county
"""
COUNTY_FUEL_SHARES = f"""
SELECT county, fuel_group, count(DISTINCT vin) AS vehicle_count,
    vehicle_count / nullif(sum(vehicle_count) OVER (PARTITION BY county), 0) AS pct
FROM {CITY_VEHICLES} GROUP BY county, fuel_group
"""
REGISTRATIONS_BY_YEAR = """
SELECT year(reg_valid_date)::INT AS year, count(*) AS count FROM vehicles GROUP BY ALL
"""

# Solar

CITY_SOLAR_PROJECTS = f"""
SELECT project_id, interconnection_date, county, estimated_pv_system_size FROM solar_projects
WHERE {IN_CITY} AND interconnection_date IS NOT NULL
"""
GOAL_PROJECTS = f"{CITY_SOLAR_PROJECTS} AND {IN_GOAL_PERIOD}"
PROJECT_GOAL_SHARES = f"""
SELECT project_id, estimated_pv_system_size / 1000 AS mw, mw / 1000 AS goal_share
FROM ({CITY_SOLAR_PROJECTS})
"""
SUSPECT_SOLAR_PROJECTS = """
SELECT * FROM solar_projects WHERE interconnection_date IS NOT NULL
    AND NOT (estimated_pv_system_size > 0 AND estimated_pv_system_size < 5000)
"""
LARGEST_SOLAR_PROJECTS = """
SELECT project_id, interconnection_date, county, estimated_pv_system_size FROM solar_projects
ORDER BY estimated_pv_system_size DESC, project_id, interconnection_date, county LIMIT 100
"""
STATEWIDE_SOLAR_BY_YEAR = f"""
SELECT year(interconnection_date)::INT AS year, {MEGAWATTS} AS installed_mw FROM solar_projects
GROUP BY ALL
"""
SOLAR_INSTALLED_TO_DATE = f"""
SELECT {MEGAWATTS} AS installed, 1000 - installed AS remaining FROM solar_projects
WHERE {IN_CITY} AND interconnection_date >= '2014-01-01'
"""
RUN_RATE_HISTORY = f"""
SELECT year, (1000 - (
        SELECT coalesce({MEGAWATTS}, 0) FROM solar_projects
        WHERE {IN_CITY} AND interconnection_date BETWEEN '2014-01-01' AND make_date(year, 12, 31)
    )) / if(year < 2030, 2030 - year, NULL) AS annual_needed_to_meet_goal
FROM (SELECT unnest(generate_series(2014, {CUTOFF_YEAR}))::INT AS year)
"""
CHECK_SOLAR_SIZES = f"""
SELECT {_report("largest_size_plausible", "estimated_pv_system_size < 5000")}
FROM solar_projects WHERE estimated_pv_system_size IS NOT NULL
"""

# Air

AIR_SERIES = "SELECT DISTINCT indicator_id, measure_id, geo_type FROM air_values"
LISTED_MEASURES = f"""
SELECT measure_id, measure_name, display_type AS unit,
    (SELECT min(value) FROM air_values v WHERE v.measure_id = e.measure_id) AS lowest,
    (SELECT max(value) FROM air_values v WHERE v.measure_id = e.measure_id) AS highest
FROM {MEASURE_METADATA} e
"""
NAMED_AIR_VALUES = f"""
SELECT measure_id, geo_id, time_period_id, value, measure_name, display_type AS unit
FROM air_values JOIN {MEASURE_METADATA} USING (measure_id) WHERE geo_type = 'CD'
"""
PERIODS_WITH_DISTRICT_VALUES = """
SELECT * FROM air_periods
WHERE time_period_id IN (SELECT time_period_id FROM air_values WHERE geo_type = 'CD')
"""
NEWEST_POLLUTANT_VALUES = f"""
SELECT pollutant, time_period_id, year, geo_id, value FROM {LATEST_VALUES}
"""
CHECK_AIR_VALUES = f"""
SELECT pollutant, report.* FROM {POLLUTANTS}, LATERAL (
    SELECT {_report("value_in_range", "value BETWEEN 0 AND 100")}
    FROM (SELECT indicator_id AS i, measure_id AS m, value FROM air_values WHERE geo_type = 'CD')
    WHERE i = indicator_id AND m = measure_id) report
"""
CHECK_NEWEST_PERIODS = f"""
WITH newest AS (FROM {POLLUTANT_VALUES} QUALIFY year = max(year) OVER (PARTITION BY pollutant))
SELECT pollutant, 'single_row' AS rule, count(DISTINCT time_period_id) AS n_rows,
    abs(n_rows - 1) AS n_violations, n_rows = 1 AS passed
FROM {POLLUTANTS} LEFT JOIN newest USING (pollutant) GROUP BY pollutant
"""

# Chargers

CHARGER_DIRECTORY = "SELECT station_name, street, borough, agency FROM chargers"
GEOCODED_CHARGERS = "SELECT * FROM chargers WHERE latitude IS NOT NULL"
CHARGERS_WITHIN_BOX = """
SELECT * FROM chargers
WHERE latitude BETWEEN 40.51 AND 40.92 AND longitude BETWEEN -74.24 AND -73.70
"""
CHARGER_GEOMETRIES = """
SELECT station_name, 'Point' AS type, longitude AS x, latitude AS y FROM chargers
WHERE x + y IS NOT NULL
UNION ALL BY NAME SELECT station_name FROM chargers WHERE latitude + longitude IS NULL
"""
CHARGER_DISTRICT_IDS = r"""
SELECT community_district, count(*) AS count,
    TRY_CAST(regexp_extract(community_district, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS district_id
FROM chargers GROUP BY community_district
"""
MAP_POINTS = f"""
SELECT * FROM (
    SELECT 'chargers' AS layer, station_name AS label, latitude, longitude FROM chargers
    UNION ALL SELECT 'buildings', address_1, latitude, longitude FROM building_scores
    WHERE report_year = {LATEST_YEAR})
WHERE {IS_VALID_LOCATION}
"""
CHECK_CHARGER_LAYER = (
    f"SELECT {_report('not_empty', 'true')} FROM ({GEOCODED_CHARGERS})"
)

# Portal

_LOCAL_DAY = "timezone('America/New_York', timezone('UTC', fetched_at))::DATE"

DATASET_FRESHNESS = f"""
SELECT dataset, collection, fetched_at, {timestamp("data_updated_at")} AS updated_at,
    fetched_at IS NULL OR updated_at > fetched_at AS is_stale
FROM (
    SELECT dataset, max(fetched_at) FILTER (status = 200) AS fetched_at
    FROM portal_pages GROUP BY dataset)
LEFT JOIN dataset_metadata USING (dataset)
"""
DECLARED_FIELD_TYPE = f"""
SELECT response_id, dataset, {declared_type("'zip'")} AS declared_type FROM portal_pages
"""
SOLAR_UPDATE_TIMES = f"""
SELECT extract_id, page_no, record_no, record ->> 'updated_at' AS updated_at,
    {timestamp("updated_at")} AS updated_at_utc
FROM {records("dataset = 'solar_projects'")}
"""
FETCHES_BY_LOCAL_DAY = f"""
SELECT {_LOCAL_DAY} AS day, count(*) AS n_requests, count(*) FILTER (status <> 200) AS n_failed
FROM portal_pages GROUP BY day
"""
EXTRACT_HORIZONS = f"""
SELECT extract_id, dataset, make_date(year(began) - 1, 12, 31) AS calendar_year_end,
    make_date(year(began) - (month(began) <= 6)::INT, 6, 30) AS fiscal_year_end
FROM (SELECT extract_id, dataset, min({_LOCAL_DAY}) AS began FROM portal_pages GROUP BY ALL)
"""
