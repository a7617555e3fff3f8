"""DuckDB SQL equivalents of the emissions jobs."""

from greentally.plans.sql_fragments import all_rows_satisfy

EMISSIONS_TIDY_TABLE = r"""
SELECT name[4:7]::INT AS year, sectors_sector, inventory_type, category_label, source_label,
    district_id, tco2e
FROM ghg_inventory
    UNPIVOT INCLUDE NULLS (tco2e FOR name IN (COLUMNS('^cy_\d{4}_tco2e(_100_yr_gwp)?$')))
QUALIFY length(name) = max(length(name)) OVER (PARTITION BY year)
"""

INVENTORY_ROWS = (
    f"(SELECT *, max(year) OVER () AS last_year FROM ({EMISSIONS_TIDY_TABLE}))"
)
_IS_BUILDING = """sectors_sector = 'Stationary Energy' AND inventory_type = 'GPC'
    AND category_label <> 'Fugitive' AND source_label <> 'Biofuel'"""
CHANGE_AGGREGATES = """max(last_year) AS latest_year,
    sum(tco2e) FILTER (year = 2005) AS total_2005,
    sum(tco2e) FILTER (year = last_year) AS total_latest,
    (total_latest - total_2005) / nullif(total_2005, 0) AS pct_change"""

EMISSIONS_BY_SECTOR = f"""
SELECT year, sectors_sector AS sector, sum(tco2e) AS total FROM {INVENTORY_ROWS}
WHERE sector <> 'Total' GROUP BY ALL
"""

BUILDING_EMISSIONS_BY_FUEL = f"""
SELECT category_label,
    regexp_replace(source_label, '^#[246] fuel oil$', 'Fuel oil') AS source_group,
    sum(tco2e) AS total
FROM {INVENTORY_ROWS} WHERE {_IS_BUILDING} AND year = last_year GROUP BY ALL
"""

BUILDING_EMISSIONS_CHANGE = f"""
SELECT category_label, source_label, {CHANGE_AGGREGATES} FROM {INVENTORY_ROWS}
WHERE {_IS_BUILDING} GROUP BY category_label, source_label
"""

TRANSPORT_EMISSIONS_CHANGE = f"""
SELECT category_label, {CHANGE_AGGREGATES} FROM {INVENTORY_ROWS}
WHERE sectors_sector = 'Transportation' GROUP BY category_label
"""

EMISSIONS_PUBLISH = f"""
WITH rules (rule, low, high) AS (VALUES
    ('Transportation', 5e6, 25e6), ('Stationary Energy', 20e6, 80e6), ('Waste', 0.5e6, 4e6),
    ('building_fuel', 1e4, 'inf'::DOUBLE), ('building_change', -3, 3), ('transport_change', -3, 3)),
figures (subject, figure) AS (
    SELECT sector, total FROM ({EMISSIONS_BY_SECTOR})
    UNION ALL SELECT 'building_fuel', total FROM ({BUILDING_EMISSIONS_BY_FUEL})
    UNION ALL SELECT 'building_change', pct_change FROM ({BUILDING_EMISSIONS_CHANGE})
    UNION ALL SELECT 'transport_change', pct_change FROM ({TRANSPORT_EMISSIONS_CHANGE}))
SELECT rule, count(subject) AS n_rows,
    n_rows - count(*) FILTER (figure BETWEEN low AND high) AS n_violations,
    n_rows > 0 AND n_violations = 0 AS passed, {all_rows_satisfy("passed")} AS published
FROM rules LEFT JOIN figures ON subject = rule GROUP BY rule
"""

EMISSIONS_DRILLDOWN = f"""
SELECT (3 - grouping(sectors_sector) - grouping(category_label) - grouping(source_label))::INT
        AS level,
    sectors_sector AS sector, category_label, source_label, {CHANGE_AGGREGATES}
FROM {INVENTORY_ROWS} WHERE inventory_type = 'GPC' AND sectors_sector <> 'Total'
GROUP BY ROLLUP (sectors_sector, category_label, source_label) HAVING count(*) > 0
"""

EMISSIONS_TOTAL_GAPS = f"""
SELECT inventory_type, district_id, year,
    sum(tco2e) FILTER (sectors_sector = 'Total') AS stated_total,
    sum(tco2e) FILTER (sectors_sector <> 'Total') AS sector_sum,
    (stated_total - sector_sum) / nullif(sector_sum, 0) AS gap
FROM {INVENTORY_ROWS} GROUP BY inventory_type, district_id, year
HAVING abs(stated_total - sector_sum) > 0.001 * abs(sector_sum)
"""

EMISSIONS_TREND_PROJECTION = f"""
WITH points AS (
    SELECT district_id, sectors_sector AS sector, year, sum(tco2e) AS total FROM {INVENTORY_ROWS}
    WHERE inventory_type = 'GPC' AND district_id IS NOT NULL AND sector <> 'Total' GROUP BY ALL)
SELECT district_id, sector, count(total)::INT AS n_years,
    CASE WHEN n_years > 1 THEN regr_slope(total, year) END AS slope,
    avg(total) + slope * (2030 - regr_avgx(total, year)) AS projected_2030
FROM points GROUP BY district_id, sector
"""
