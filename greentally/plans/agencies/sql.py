"""DuckDB reference queries for the agency indicator jobs."""

from greentally.plans.sql_fragments import all_rows_satisfy, cutoff, number

READINGS = f"(SELECT *, {number('acceptedvalueytd')} AS ytd FROM agency_indicators)"
LAST_FISCAL_YEAR = cutoff("agency_indicators", 6)


def _build_series_query(indicator_id: int, value_col: str, upper_bound: int) -> str:
    return f"""
    SELECT fiscalyear, max(ytd) AS {value_col}, coalesce(
        first_value(max(ytd)) OVER (ORDER BY fiscalyear DESC) BETWEEN 0 AND {upper_bound}, false
    ) AS published
    FROM {READINGS} WHERE id = {indicator_id} AND fiscalyear <= {LAST_FISCAL_YEAR}
    GROUP BY fiscalyear"""


PARKING_SPACES = _build_series_query(12393, "bike_parking_spaces", 20000)

FLEET_SIZE = _build_series_query(10956, "electric_vehicles", 50000)

LANE_MILES = f"""
WITH yearly AS (
    SELECT fiscalyear,
        sum(acceptedvalue) FILTER (indicator = 'Bicycle lane miles installed — Protected')
            AS protected,
        sum(acceptedvalue) FILTER (indicator = 'Bicycle lane miles installed') - protected
            AS unprotected
    FROM agency_indicators WHERE id IN (2851, 12319) AND fiscalyear <= {LAST_FISCAL_YEAR}
    GROUP BY fiscalyear)
SELECT *, {all_rows_satisfy("miles BETWEEN 0 AND 300")} AS published
FROM yearly UNPIVOT INCLUDE NULLS (miles FOR indicator IN (protected, unprotected))
"""

YEARLY_INDICATOR = f"""
SELECT id, fiscalyear, max(ytd) AS value,
    first_value(coalesce(max(ytd) >= 0 AND max(ytd) < 100000, false))
        OVER (PARTITION BY id ORDER BY fiscalyear DESC) AS published
FROM {READINGS}
WHERE id IS NOT NULL AND fiscalyear BETWEEN 2019 AND {cutoff("agency_indicators", 12)}
GROUP BY id, fiscalyear
"""

INDICATOR_YEARLY_CHANGE = f"""
WITH yearly AS (
    SELECT id, district_id, fiscalyear, max(ytd) AS value FROM {READINGS}
    WHERE id IS NOT NULL AND fiscalyear <= {LAST_FISCAL_YEAR} GROUP BY ALL),
baselines AS (
    SELECT id, district_id, min(fiscalyear) AS fiscalyear, arg_min(value, fiscalyear) AS value
    FROM yearly WHERE value IS NOT NULL GROUP BY id, district_id)
SELECT y.*, (y.value - p.value) / nullif(p.value, 0) AS yearly_change,
    b.fiscalyear AS baseline_year, (y.value - b.value) / nullif(b.value, 0) AS baseline_change
FROM yearly y
LEFT JOIN yearly p ON p.id = y.id AND p.district_id IS NOT DISTINCT FROM y.district_id
    AND p.fiscalyear = y.fiscalyear - 1
LEFT JOIN baselines b ON b.id = y.id AND b.district_id IS NOT DISTINCT FROM y.district_id
"""

INDICATOR_YTD_RECONCILIATION = f"""
WITH totalled AS (
    SELECT *, sum(coalesce(acceptedvalue, 0))
        OVER (PARTITION BY id, district_id, fiscalyear ORDER BY valuedate) AS running
    FROM (SELECT DISTINCT * FROM {READINGS})
    WHERE id IS NOT NULL AND fiscalyear IS NOT NULL AND valuedate IS NOT NULL)
SELECT id, district_id, fiscalyear, count(*) AS n_readings,
    count(*) FILTER (abs(ytd - running) > 0.005) AS n_mismatches, max(ytd) AS max_ytd,
    first(ytd ORDER BY valuedate DESC, ytd DESC) FILTER (ytd IS NOT NULL) AS last_ytd
FROM totalled GROUP BY id, district_id, fiscalyear
"""
