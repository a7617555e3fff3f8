"""DuckDB SQL equivalents of the citywide jobs."""

from greentally.plans.agencies.sql import FLEET_SIZE, LANE_MILES, PARKING_SPACES
from greentally.plans.air.sql import AIR_QUALITY_LATEST, POLLUTANT_VALUES
from greentally.plans.buildings.sql import (
    BUILDING_SCORE_POINTS,
    SCORED_FILINGS,
    SCORED_PROPERTY_YEARS,
    score_to_grade,
)
from greentally.plans.emissions.sql import EMISSIONS_PUBLISH
from greentally.plans.solar.sql import SOLAR_GOAL_PROGRESS
from greentally.plans.sql_fragments import UPDATE_DATE, all_rows_satisfy, number
from greentally.plans.vehicles.sql import VEHICLE_FUEL_SHARES
from greentally.plans.waste.sql import (
    ORGANICS_PARTICIPATION,
    REPORTS,
    WASTE_DIVERSION_RATE,
    rate,
)

_JOB_RESULTS = {
    "air_quality_latest": AIR_QUALITY_LATEST,
    "building_score_points": BUILDING_SCORE_POINTS,
    "emissions_publish": EMISSIONS_PUBLISH,
    "fleet_size": FLEET_SIZE,
    "lane_miles": LANE_MILES,
    "organics_participation": ORGANICS_PARTICIPATION,
    "parking_spaces": PARKING_SPACES,
    "solar_goal_progress": SOLAR_GOAL_PROGRESS,
    "vehicle_fuel_shares": VEHICLE_FUEL_SHARES,
    "waste_diversion_rate": WASTE_DIVERSION_RATE,
}

REFRESH_ALL_INDICATORS = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, CASE n_published
        WHEN 0 THEN 'rejected' WHEN n_rows THEN 'published' ELSE 'partial' END AS status, *
    FROM (SELECT count(*) AS n_rows, count(*) FILTER (published) AS n_published FROM ({query}))"""
    for job, query in _JOB_RESULTS.items()
)

_ROW_RULES = [
    ("refuse_not_negative", "tonnage", "refusetonscollected >= 0"),
    ("value_in_range", "air_values", "value BETWEEN 0 AND 100"),
    ("size_positive", "solar_projects", "estimated_pv_system_size > 0"),
    ("ytd_numeric", "agency_indicators", f"{number('acceptedvalueytd')} IS NOT NULL"),
    (
        "score_valid",
        "building_scores",
        f"energy_star_score = 'Not Available' OR {number('energy_star_score')} BETWEEN 0 AND 100",
    ),
    ("vin_form", "vehicles", "regexp_full_match(vin, '[A-Z0-9]{17}')"),
    ("located", "chargers", "latitude + longitude IS NOT NULL"),
]

RAW_TABLE_CHECKS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, '{table}' AS table_name, count(*) AS n_rows,
        n_rows - count(*) FILTER ({predicate}) AS n_violations,
        n_rows > 0 AND n_violations = 0 AS passed
    FROM {table}""" for rule, table, predicate in _ROW_RULES)

LAST_COMPLETE_PERIODS = f"""
WITH updates AS (
    SELECT dataset, unnest(['YE', 'YE-JUN', 'QE', 'ME', 'W', 'D']) AS freq,
        {UPDATE_DATE} AS update_date
    FROM dataset_metadata),
earlier AS (SELECT *, update_date - unnest(range(1, 400))::INT AS day FROM updates)
SELECT dataset, freq, update_date, max(day) FILTER (CASE freq
    WHEN 'YE' THEN strftime(day, '%m-%d') = '12-31'
    WHEN 'YE-JUN' THEN strftime(day, '%m-%d') = '06-30'
    WHEN 'QE' THEN day = last_day(day) AND month(day) % 3 = 0
    WHEN 'ME' THEN day = last_day(day)
    WHEN 'W' THEN dayname(day) = 'Sunday'
    ELSE true END) AS period_end
FROM earlier GROUP BY dataset, freq, update_date
"""

DISTRICT_SCORECARD = f"""
WITH best AS (
    SELECT district_id, max(score) AS score FROM {SCORED_PROPERTY_YEARS}
    WHERE report_year = 2023 AND score BETWEEN 0 AND 100 GROUP BY district_id, property_id)
SELECT id AS district_id,
    (SELECT {rate()} FROM {REPORTS} r WHERE r.district_id = id AND fy = 2023) AS diversion_rate,
    (SELECT avg(score) FROM best WHERE best.district_id = id) AS mean_score,
    (SELECT avg(value) FROM {POLLUTANT_VALUES} WHERE geo_id = id AND pollutant = 'PM25'
        AND year = '2023' AND value BETWEEN 0 AND 100) AS pm25,
    (SELECT count(*) FROM chargers WHERE community_district = id::VARCHAR) AS n_chargers
FROM (SELECT district_id AS id FROM tonnage UNION SELECT district_id FROM building_scores)
WHERE id IS NOT NULL
"""

ZIP_ELECTRIFICATION = """
WITH both_tables AS (
    SELECT zip, vin, fuel_type FROM vehicles
    WHERE record_type = 'VEH' AND fuel_type IN ('ELECTRIC', 'GAS', 'DIESEL')
    UNION ALL BY NAME
    SELECT zip, true AS is_solar, estimated_pv_system_size FROM solar_projects)
SELECT zip, count(DISTINCT vin) AS vehicles,
    count(DISTINCT vin) FILTER (fuel_type = 'ELECTRIC') AS electric_vehicles,
    electric_vehicles / nullif(count(DISTINCT vin), 0) AS ev_share, count(is_solar) AS solar_rows,
    sum(estimated_pv_system_size) AS solar_kw
FROM both_tables WHERE zip IS NOT NULL GROUP BY zip
"""

_PROFILED_TABLES = """vehicles building_scores tonnage agency_indicators ghg_inventory solar_projects
    chargers air_values"""

RAW_TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM {table}) - coalesce(sum(n), 0)::BIGINT AS n_nulls,
        count(n) AS n_distinct, coalesce(max(n), 0) AS top_count,
        coalesce(sum(n) FILTER ({number("text")} IS NOT NULL), 0)::BIGINT AS n_numbers,
        min({number("text")}) AS min_number, max({number("text")}) AS max_number,
        min(TRY_CAST(text AS TIMESTAMP)) FILTER (column_type IN ('DATE', 'TIMESTAMP')) AS min_time,
        max(TRY_CAST(text AS TIMESTAMP)) FILTER (column_type IN ('DATE', 'TIMESTAMP')) AS max_time
    FROM (DESCRIBE {table}) LEFT JOIN (
        SELECT column_name, text, count(*) AS n
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
            ON COLUMNS(*) INTO NAME column_name VALUE text)
        GROUP BY ALL) USING (column_name)
    GROUP BY column_name""" for table in _PROFILED_TABLES.split())

INDICATOR_RELEASE_BACKFILL = f"""
WITH dates AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-10-01', INTERVAL 3 MONTH))::DATE
        AS release_date),
reports AS (FROM dates JOIN {REPORTS} ON reported_at < release_date),
rates AS (
    SELECT release_date, fy AS year, borough AS label, {rate()} AS value FROM reports
    WHERE fy >= 2017 AND make_date(fy, 6, 30) < release_date
        AND release_date NOT IN (SELECT release_date FROM reports WHERE fy IS NULL)
    GROUP BY release_date, fy, borough
    QUALIFY {all_rows_satisfy("value > 0 AND value < 1", "PARTITION BY release_date")}),
latest AS (
    SELECT release_date, max(report_year) AS year
    FROM dates JOIN building_scores ON submitted_at < release_date GROUP BY release_date),
grades AS (
    SELECT release_date, year, {score_to_grade("max(score)")} AS label
    FROM latest JOIN {SCORED_FILINGS} ON submitted_at < release_date AND report_year = year
    GROUP BY release_date, year, property_id),
shares AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY release_date) AS value
    FROM grades GROUP BY release_date, year, label
    QUALIFY max(count(*)) OVER (PARTITION BY release_date) < 50000),
stored AS (
    SELECT *, dense_rank() OVER (PARTITION BY job ORDER BY release_date DESC) AS age
    FROM (SELECT 'waste_diversion_rate' AS job, * FROM rates
        UNION ALL SELECT 'building_grade_shares', * FROM shares))
SELECT a.* EXCLUDE (age), b.value AS previous_value
FROM stored a LEFT JOIN stored b
    ON a.job = b.job AND a.age + 1 = b.age AND a.year = b.year
    AND a.label IS NOT DISTINCT FROM b.label
WHERE a.age <= 8
"""
