"""DuckDB SQL equivalents of the air quality jobs."""

from greentally.plans.sql_fragments import all_rows_satisfy

MEASURE_METADATA = "(SELECT unnest(measures, recursive := true) FROM dataset_metadata)"
ANNUAL_DISTRICT_VALUES = """(
    SELECT *, time_period AS year FROM air_values JOIN air_periods USING (time_period_id)
    WHERE geo_type = 'CD' AND time_type = 'year' AND time_period IS NOT NULL)"""
POLLUTANTS = """(VALUES
    ('PM25', 2023, 1425), ('BC', 2024, 1428), ('NO', 2028, 1436), ('NO2', 2025, 1431),
    ('O3', 2027, 1435)) pollutants (pollutant, indicator_id, measure_id)"""
POLLUTANT_VALUES = f"""(
    FROM {ANNUAL_DISTRICT_VALUES} JOIN {POLLUTANTS} USING (indicator_id, measure_id))"""
LATEST_VALUES = f"""(
    FROM {POLLUTANT_VALUES}
    QUALIFY rank() OVER (PARTITION BY pollutant ORDER BY year DESC, time_period_id DESC) = 1)"""

AIR_QUALITY_LATEST = f"""
SELECT pollutant, geo_id, year, value, display_type AS unit, measure_name,
    {all_rows_satisfy("value BETWEEN 0 AND 100", "PARTITION BY pollutant")} AS published
FROM {LATEST_VALUES} JOIN {MEASURE_METADATA} USING (measure_id)
"""

AIR_CSV_REPUBLISH = f"""
WITH judged AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY measure_id ORDER BY year DESC, time_period_id DESC) AS age,
        {all_rows_satisfy("value BETWEEN 0 AND 100", "PARTITION BY measure_id, time_period_id")} AS passed
    FROM {ANNUAL_DISTRICT_VALUES} WHERE measure_id IS NOT NULL)
SELECT measure_id, time_period_id, year, geo_id, value FROM judged WHERE age <= 2 AND passed
QUALIFY age = min(age) OVER (PARTITION BY measure_id)
"""

AIR_LATEST_ALL_MEASURES = f"""
SELECT measure_id, geo_type, time_type, time_period, geo_id, value, display_type AS unit,
    measure_name
FROM air_values JOIN air_periods USING (time_period_id) JOIN {MEASURE_METADATA} USING (measure_id)
WHERE geo_type IS NOT NULL AND time_type IS NOT NULL AND time_period IS NOT NULL
QUALIFY rank() OVER (
    PARTITION BY measure_id, geo_type, time_type ORDER BY time_period DESC, time_period_id DESC) = 1
"""

AIR_POLLUTANTS_PIVOT = f"""
SELECT geo_id, year, avg(plausible) FILTER (pollutant = 'PM25') AS pm25,
    avg(plausible) FILTER (pollutant = 'BC') AS bc, avg(plausible) FILTER (pollutant = 'NO') AS no,
    avg(plausible) FILTER (pollutant = 'NO2') AS no2, avg(plausible) FILTER (pollutant = 'O3') AS o3
FROM (SELECT *, if(value BETWEEN 0 AND 100, value, NULL) AS plausible FROM {POLLUTANT_VALUES})
WHERE geo_id IS NOT NULL GROUP BY geo_id, year
"""

AIR_CHANGE_BY_DISTRICT = f"""
WITH used AS (
    SELECT *, min(year) OVER series AS first_year, max(year) OVER series AS last_year
    FROM {POLLUTANT_VALUES} WHERE geo_id IS NOT NULL AND value BETWEEN 0 AND 100
    WINDOW series AS (PARTITION BY pollutant, geo_id))
SELECT pollutant, geo_id, first_year, last_year,
    avg(value) FILTER (year = first_year) AS first_value,
    avg(value) FILTER (year = last_year) AS last_value, count(DISTINCT year) AS n_years,
    CASE WHEN n_years > 1 THEN (last_value - first_value) / nullif(first_value, 0) END AS pct_change
FROM used GROUP BY pollutant, geo_id, first_year, last_year
"""

AIR_FAILURE_SAMPLES = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY measure_id, time_period_id) AS n_rows FROM air_values
    WHERE geo_type = 'CD')
SELECT measure_id, time_period_id, (row_number() OVER (
        PARTITION BY measure_id, time_period_id ORDER BY geo_id DESC, value DESC))::INT AS position,
    geo_id, value, n_rows, count(*) OVER (PARTITION BY measure_id, time_period_id) AS n_violations
FROM counted WHERE value IS NULL OR value < 0 OR value > 100 QUALIFY position <= 20
"""

AIR_MEASURE_COVERAGE = f"""
WITH entries AS {MEASURE_METADATA},
matched AS (
    SELECT measure_id, p.time_period_id FROM air_values v
    LEFT JOIN air_periods p ON p.time_period_id = v.time_period_id)
SELECT id AS measure_id,
    (SELECT count(*) FROM entries e WHERE e.measure_id = id) AS n_listings,
    (SELECT min(measure_name) FROM entries e WHERE e.measure_id = id) AS measure_name,
    (SELECT count(*) FROM matched m WHERE m.measure_id = id) AS n_values,
    (SELECT count(DISTINCT time_period_id) FROM matched m WHERE m.measure_id = id) AS n_periods,
    (SELECT count(*) FROM matched m WHERE m.measure_id = id AND time_period_id IS NULL) AS n_orphans
FROM (SELECT measure_id AS id FROM entries UNION SELECT measure_id FROM air_values)
WHERE id IS NOT NULL
"""
