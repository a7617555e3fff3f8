"""DuckDB SQL equivalents of the waste jobs."""

from greentally.plans.sql_fragments import all_rows_satisfy, cutoff

WASTE_STREAM_COLUMNS = """refusetonscollected, papertonscollected, mgptonscollected, resorganicstons,
    schoolorganictons, leavesorganictons, xmastreetons, otherorganicstons"""

REPORTS = rf"""(
    SELECT *,
        CASE WHEN regexp_full_match(month, '\d{{4}} / \d\d?')
            THEN try_strptime(month, '%Y / %m')::DATE END AS month_start,
        (year(month_start) + (month(month_start) >= 7)::INT)::INT AS fy,
        coalesce(list_sum([{WASTE_STREAM_COLUMNS}][2:]), 0) AS diverted,
        coalesce(list_sum([{WASTE_STREAM_COLUMNS}]), 0) AS collected
    FROM tonnage)"""


def rate(condition: str = "true") -> str:
    """Build the SQL aggregate for the diversion rate of `REPORTS` rows matching `condition`."""
    return f"sum(diverted) FILTER ({condition}) / nullif(sum(collected) FILTER ({condition}), 0)"


WASTE_DIVERSION_RATE = f"""
SELECT fy, borough, {rate()} AS diversion_rate,
    {all_rows_satisfy("diversion_rate > 0 AND diversion_rate < 1")}
        AND NOT EXISTS (FROM {REPORTS} WHERE fy IS NULL) AS published
FROM {REPORTS}
WHERE fy BETWEEN 2017 AND {cutoff("tonnage", 6)}
GROUP BY fy, borough
"""

WASTE_STREAM_SHARES = f"""
SELECT fy, borough, stream, sum(coalesce(amount, 0)) AS tons,
    tons / nullif(sum(tons) OVER (PARTITION BY fy, borough), 0) AS share
FROM {REPORTS} UNPIVOT INCLUDE NULLS (amount FOR stream IN ({WASTE_STREAM_COLUMNS}))
WHERE fy IS NOT NULL
GROUP BY fy, borough, stream
"""

DISTRICT_DIVERSION_ROLLING = f"""
SELECT m.district_id, m.month_start,
    {rate("r.month_start = m.month_start")} AS month_rate,
    {rate()} AS rolling_rate,
    count(DISTINCT r.month_start)::INT AS months_present
FROM (SELECT DISTINCT district_id, month_start FROM {REPORTS}) m
JOIN {REPORTS} r ON r.district_id = m.district_id
    AND date_diff('month', r.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY m.district_id, m.month_start
"""

DISTRICT_DIVERSION_CHANGE = f"""
WITH rates AS (
    SELECT district_id, {rate("fy = 2017")} AS baseline_rate, {rate("fy = last_fy")} AS latest_rate,
        latest_rate - baseline_rate AS change
    FROM (SELECT *, {cutoff("tonnage", 6)} AS last_fy FROM {REPORTS})
    WHERE district_id IS NOT NULL AND last_fy IS NOT NULL AND fy IN (2017, last_fy)
    GROUP BY district_id)
SELECT *, CASE WHEN change IS NOT NULL
    THEN rank() OVER (ORDER BY round(change, 9) DESC NULLS LAST) END AS change_rank
FROM rates
"""

HOME_BOROUGH_DIVERSION_RATE = f"""
WITH homes AS (
    SELECT DISTINCT ON (district_id) district_id, borough AS home FROM tonnage
    WHERE borough IS NOT NULL GROUP BY district_id, borough ORDER BY count(*) DESC, borough)
SELECT fy, coalesce(home, r.borough) AS borough, {rate()} AS diversion_rate,
    count(home) FILTER (home IS DISTINCT FROM r.borough) AS n_reassigned
FROM {REPORTS} r LEFT JOIN homes USING (district_id) WHERE fy IS NOT NULL GROUP BY 1, 2
"""

DIVERSION_RESTATEMENTS = f"""
SELECT fy, borough, {rate("on_time")} AS first_rate, {rate()} AS final_rate,
    count(*) FILTER (NOT on_time) AS late_rows,
    coalesce(sum(collected) FILTER (NOT on_time), 0) AS late_tons
FROM (SELECT *, coalesce(reported_at < make_date(fy, 8, 1), false) AS on_time FROM {REPORTS})
WHERE fy IS NOT NULL
GROUP BY fy, borough
"""

TONNAGE_QUARANTINE = f"""
WITH judged AS (
    SELECT borough, collected, CASE
        WHEN month_start IS NULL THEN 'bad_month'
        WHEN borough IS NULL OR district_id IS NULL THEN 'no_place'
        WHEN list_count([{WASTE_STREAM_COLUMNS}]) = 0 THEN 'no_tons'
        WHEN list_min([{WASTE_STREAM_COLUMNS}]) < 0 THEN 'negative_tons'
        WHEN row_number() OVER (
            PARTITION BY month, borough, district_id, {WASTE_STREAM_COLUMNS}, reported_at) > 1 THEN 'repeat'
        ELSE 'clean' END AS verdict
    FROM {REPORTS})
SELECT verdict, borough, count(*) AS n_rows, sum(collected) AS tons FROM judged GROUP BY ALL
"""

TONNAGE_REPORTING_GAPS = f"""
WITH reported AS (
    SELECT district_id, month_start FROM {REPORTS}
    WHERE district_id IS NOT NULL AND month_start IS NOT NULL),
expected AS (
    SELECT district_id, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM reported), INTERVAL 1 MONTH))::DATE AS day
    FROM reported GROUP BY district_id),
missing AS (
    SELECT *, year(day) * 12 + month(day)
        - row_number() OVER (PARTITION BY district_id ORDER BY day) AS run
    FROM (FROM expected EXCEPT FROM reported))
SELECT district_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_months,
    max(day) = (SELECT max(month_start) FROM reported) AS still_open
FROM missing GROUP BY district_id, run
"""

TONNAGE_OUTLIERS = f"""
WITH monthly AS (
    SELECT district_id, month_start, sum(refusetonscollected) AS tons FROM {REPORTS}
    WHERE month_start IS NOT NULL AND refusetonscollected IS NOT NULL GROUP BY ALL),
usual AS (SELECT district_id, median(tons) AS median_tons FROM monthly GROUP BY ALL)
SELECT *, tons / median_tons AS ratio FROM monthly JOIN usual USING (district_id)
WHERE median_tons > 0 AND round(ratio, 9) NOT BETWEEN 0.5 AND 2
"""

ORGANICS_PARTICIPATION = f"""
WITH counts (fiscal_year, measure, count) AS (
    SELECT fiscal_year, 'number_of_1_9_unit_buildings', number_of_1_9_unit_buildings FROM organics
    UNION ALL
    SELECT fiscal_year, 'number_of_10_unit_buildings', number_of_10_unit_buildings FROM organics
    UNION ALL
    SELECT fiscal_year, 'total_number_of_schools_receiving_curbside_organics_collection',
        number_of_schools
    FROM organics)
SELECT *, {all_rows_satisfy("count >= 0")} AND coalesce((
    SELECT max(number_of_schools) < 10000 AND max(number_of_1_9_unit_buildings) < 5000000
    FROM organics), false) AS published
FROM counts
"""
