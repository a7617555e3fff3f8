"""DuckDB reference queries for the solar jobs."""

from greentally.plans.portal.sql import records
from greentally.plans.sql_fragments import (
    all_rows_satisfy,
    cutoff,
    number,
    timestamp,
    parse_integer,
)

IN_CITY = "lower(county) IN ('bronx', 'kings', 'new york', 'queens', 'richmond')"
MEGAWATTS = "sum(estimated_pv_system_size) / 1000"
CUTOFF_YEAR = cutoff("solar_projects", 12)
IN_GOAL_PERIOD = (
    f"interconnection_date BETWEEN '2014-01-01' AND make_date({CUTOFF_YEAR}, 12, 31)"
)

SOLAR_BY_YEAR = f"""
SELECT year(interconnection_date)::INT AS year, {MEGAWATTS} AS total_installed_mw
FROM solar_projects WHERE {IN_CITY} AND year(interconnection_date) <= {CUTOFF_YEAR} GROUP BY ALL
"""

SOLAR_GOAL_PROGRESS = f"""
SELECT installed, 1000 - installed AS remaining,
    CASE WHEN last_year < 2030 THEN remaining / (2030 - last_year) END
        AS annual_needed_to_meet_goal,
    make_date(last_year, 12, 31) AS as_of, (last_year + 1) || ' - 2030' AS period,
    coalesce(installed BETWEEN 0 AND 1000, false) AND NOT EXISTS (
        FROM ({SOLAR_BY_YEAR}) WHERE (total_installed_mw BETWEEN 0 AND 500) IS NOT TRUE
    ) AS published
FROM (
    SELECT {MEGAWATTS} AS installed, {CUTOFF_YEAR} AS last_year FROM solar_projects
    WHERE {IN_CITY} AND {IN_GOAL_PERIOD})
WHERE last_year IS NOT NULL
"""

SOLAR_GOAL_RUN_RATE = (
    f"SELECT period, annual_needed_to_meet_goal FROM ({SOLAR_GOAL_PROGRESS})"
)

SOLAR_CUMULATIVE_BY_COUNTY = f"""
WITH grid AS (
    SELECT name, unnest(generate_series(2014, {CUTOFF_YEAR}))::INT AS year
    FROM (SELECT unnest(['Bronx', 'Kings', 'New York', 'Queens', 'Richmond']) AS name))
SELECT name AS county, year, coalesce({MEGAWATTS}, 0) AS installed_mw,
    sum(installed_mw) OVER (PARTITION BY name ORDER BY year) AS cumulative_mw,
    cumulative_mw / 1000 AS goal_share
FROM grid LEFT JOIN solar_projects p
    ON lower(p.county) = lower(name) AND year(interconnection_date) = year
GROUP BY name, year
"""


def _select_projects(every_try: bool) -> str:
    return f"""(
    SELECT *, {parse_integer("(record ->> 'project_id')")} AS project_id,
        {timestamp("(record ->> 'interconnection_date')")} AS interconnection_date,
        record ->> 'county' AS county,
        {number("(record ->> 'estimated_pv_system_size')")} AS estimated_pv_system_size,
        {timestamp("(record ->> 'updated_at')")} AS updated_at
    FROM {records("dataset = 'solar_projects'", every_try)})"""


_PROJECT_COLUMNS = (
    "project_id, interconnection_date, county, estimated_pv_system_size, updated_at"
)

PORTAL_SOLAR_LANDING = f"""
SELECT extract_id, page_no, record_no, {_PROJECT_COLUMNS},
    (list_count(record ->> [
        'project_id', 'interconnection_date', 'estimated_pv_system_size', 'updated_at'])
    - list_count([project_id, estimated_pv_system_size])
    - list_count([interconnection_date, updated_at]))::INT AS n_junk
FROM {_select_projects(every_try=False)}
"""

SOLAR_PROJECTS_UPSERT = f"""
SELECT {_PROJECT_COLUMNS}, response_id FROM {_select_projects(every_try=True)} WHERE project_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_id ORDER BY updated_at DESC, response_id DESC, record_no DESC) = 1
"""

SOLAR_REVISION_HISTORY = f"""
WITH flagged AS (
    SELECT *, row_number() OVER arrival = 1 OR county IS DISTINCT FROM lag(county) OVER arrival
        OR estimated_pv_system_size IS DISTINCT FROM lag(estimated_pv_system_size) OVER arrival
        AS is_new
    FROM {_select_projects(every_try=True)} WHERE project_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY project_id ORDER BY fetched_at, response_id, record_no)),
numbered AS (
    SELECT *, (count_if(is_new) OVER (
        PARTITION BY project_id ORDER BY fetched_at, response_id, record_no))::INT AS version
    FROM flagged)
SELECT project_id, version, county, estimated_pv_system_size, min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY project_id ORDER BY version) AS valid_to,
    count(*) AS n_sightings
FROM numbered GROUP BY project_id, version, county, estimated_pv_system_size
"""

PORTAL_SOLAR_REFRESH = f"""
SELECT year(interconnection_date)::INT AS year, count(*) AS n_projects,
    {MEGAWATTS} AS total_installed_mw,
    {all_rows_satisfy("total_installed_mw BETWEEN 0 AND 500")} AS published
FROM ({SOLAR_PROJECTS_UPSERT}) WHERE {IN_CITY} AND year(interconnection_date) <= {CUTOFF_YEAR}
GROUP BY year
"""
