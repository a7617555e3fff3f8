"""DuckDB reference queries for the vehicle jobs."""

from greentally.plans.sql_fragments import all_rows_satisfy, cutoff

CITY_VEHICLES = """(
    SELECT *, if(fuel_type = 'ELECTRIC', 'ELECTRIC', 'GAS_AND_DIESEL') AS fuel_group FROM vehicles
    WHERE record_type = 'VEH' AND fuel_type IN ('ELECTRIC', 'GAS', 'DIESEL')
        AND county IN ('BRONX', 'KINGS', 'NEW YORK', 'QUEENS', 'RICHMOND'))"""

VEHICLE_FUEL_SHARES = f"""
SELECT fuel_group, count(DISTINCT vin) AS vehicle_count,
    vehicle_count / nullif(sum(vehicle_count) OVER (), 0) AS pct,
    {all_rows_satisfy("vehicle_count <= 5000000")} AS published
FROM {CITY_VEHICLES} GROUP BY fuel_group
"""

VEHICLE_FUEL_CONFLICTS = f"""
WITH kinds AS (
    SELECT vin, fuel_group, count(*) AS n, max(reg_valid_date) AS last FROM {CITY_VEHICLES}
    GROUP BY ALL)
SELECT vin, e.n AS electric_rows, f.n AS fossil_rows, e.last AS last_electric, f.last AS last_fossil
FROM kinds e JOIN kinds f USING (vin) WHERE e.fuel_group = 'ELECTRIC' AND f.fuel_group <> 'ELECTRIC'
"""

VEHICLE_CODE_UNDERCOUNT = f"""
WITH sent AS MATERIALIZED (FROM {CITY_VEHICLES}),
repaired AS (
    WITH vehicles AS (
        SELECT upper(trim(COLUMNS('^(vin|record_type|county|fuel_type)$'), ' ')) FROM main.vehicles)
    SELECT fuel_group, count(DISTINCT vin) AS repaired_count FROM {CITY_VEHICLES}
    WHERE vin IS NOT NULL GROUP BY fuel_group)
SELECT fuel_group, count(DISTINCT vin) AS published_count,
    repaired_count - count(DISTINCT upper(trim(vin, ' '))) AS hidden,
    published_count + hidden - repaired_count AS doubled, repaired_count
FROM repaired LEFT JOIN sent USING (fuel_group) GROUP BY fuel_group, repaired_count
"""

EV_STOCK_BY_YEAR = f"""
WITH years AS (SELECT unnest(generate_series(2015, {cutoff("vehicles", 12)}))::INT AS year)
SELECT year, county, fuel_group, count(DISTINCT vin) AS vehicle_count,
    vehicle_count / sum(vehicle_count) OVER (PARTITION BY year, county) AS pct
FROM years JOIN {CITY_VEHICLES}
    ON make_date(year, 12, 31) BETWEEN reg_valid_date AND reg_expiration_date
WHERE vin IS NOT NULL GROUP BY year, county, fuel_group
"""

NEWEST_EV_REGISTRATIONS = """
SELECT (row_number() OVER (
        ORDER BY reg_valid_date DESC, vin, county, make, model_year DESC))::INT AS position,
    reg_valid_date, vin, county, make, model_year, count(*) OVER () > 1000 AS truncated
FROM vehicles WHERE record_type = 'VEH' AND fuel_type = 'ELECTRIC' QUALIFY position <= 1000
"""

VEHICLE_REGISTER_MERGE = """
SELECT vin, record_type, county, zip, fuel_type, reg_valid_date, reg_expiration_date,
    min(reg_valid_date) OVER (PARTITION BY vin) AS first_valid_date
FROM vehicles WHERE vin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vin
    ORDER BY reg_valid_date DESC, reg_expiration_date DESC, record_type, county, zip, fuel_type) = 1
"""
