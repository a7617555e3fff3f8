"""DuckDB SQL for the expected result of each streaming job after processing its full source."""

from greentally.plans.agencies.sql import READINGS
from greentally.plans.air.sql import POLLUTANT_VALUES
from greentally.plans.buildings.sql import SCORED_PROPERTY_YEARS, score_to_grade
from greentally.plans.portal.sql import IS_PAGINATED, select_pages
from greentally.plans.solar.sql import IN_CITY, MEGAWATTS
from greentally.plans.vehicles.sql import CITY_VEHICLES
from greentally.plans.waste.sql import REPORTS, rate

STREAM_DIVERSION_RATE = f"""
SELECT fy, borough, count(*) AS n_rows, {rate()} AS diversion_rate,
    coalesce(diversion_rate > 0 AND diversion_rate < 1, false) AS in_range
FROM {REPORTS} WHERE fy >= 2017 GROUP BY fy, borough
"""

STREAM_AIR_LATEST = f"""
SELECT pollutant, time_period_id, year, count(*) AS n_rows,
    n_rows - count(*) FILTER (value BETWEEN 0 AND 100) AS n_violations, n_violations = 0 AS passed,
    rank() OVER (PARTITION BY pollutant ORDER BY year DESC, time_period_id DESC) = 1 AS is_newest
FROM {POLLUTANT_VALUES} GROUP BY pollutant, time_period_id, year
"""

STREAM_VEHICLE_FUEL_COUNTS = f"""
SELECT county, fuel_group, count(DISTINCT vin) AS vehicle_count FROM {CITY_VEHICLES}
WHERE vin IS NOT NULL GROUP BY ALL
"""

STREAM_SOLAR_BY_MONTH = f"""
SELECT date_trunc('month', interconnection_date)::DATE AS month_start, count(*) AS n_projects,
    {MEGAWATTS} AS installed_mw
FROM (SELECT DISTINCT * FROM solar_projects) WHERE {IN_CITY} AND interconnection_date IS NOT NULL
GROUP BY month_start
"""

STREAM_PORTAL_LANDING = f"""
SELECT extract_id, page_no, response_id, dataset, fetched_at,
    json_array_length(document)::BIGINT AS n_records
FROM {select_pages(IS_PAGINATED)}
"""

STREAM_BUILDING_BEST_SCORE = f"""
SELECT property_id, report_year, max(score) AS score, {score_to_grade("max(score)")} AS energy_rating,
    count(*) AS n_filings, max(submitted_at) AS last_submitted_at
FROM {SCORED_PROPERTY_YEARS} GROUP BY property_id, report_year
"""

STREAM_INDICATOR_YTD = f"""
SELECT id, district_id, fiscalyear, max(ytd) AS max_ytd, max(valuedate) AS latest_date,
    first(ytd ORDER BY valuedate DESC, ytd DESC) AS latest_ytd
FROM {READINGS}
WHERE id IS NOT NULL AND fiscalyear IS NOT NULL AND valuedate IS NOT NULL AND ytd IS NOT NULL
GROUP BY id, district_id, fiscalyear
"""
