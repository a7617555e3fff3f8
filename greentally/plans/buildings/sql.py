"""DuckDB SQL equivalents of the building jobs."""

from greentally.plans.sql_fragments import all_rows_satisfy, number


def score_to_grade(score: str) -> str:
    """Return a SQL expression that maps `score` to its energy grade."""
    return f"""(CASE WHEN {score} >= 85 THEN 'A' WHEN {score} >= 70 THEN 'B'
        WHEN {score} >= 55 THEN 'C' WHEN {score} >= 0 THEN 'D' ELSE 'na' END)"""


LATEST_YEAR = "(SELECT max(report_year) FROM building_scores)"
SCORED_FILINGS = f"""(
    SELECT *, {number("energy_star_score")} AS score FROM building_scores
    WHERE energy_star_score <> 'Not Available')"""
SCORED_PROPERTY_YEARS = (
    f"(FROM {SCORED_FILINGS} WHERE property_id IS NOT NULL AND report_year IS NOT NULL)"
)

TOP_SCORING_FILINGS = f"""
SELECT property_id, score, {score_to_grade("score")} AS energy_rating,
    address_1, city, largest_property_use_type, latitude, longitude
FROM {SCORED_FILINGS} WHERE report_year = {LATEST_YEAR}
QUALIFY row_number() OVER (PARTITION BY property_id
    ORDER BY score DESC, address_1, city, largest_property_use_type, latitude, longitude) = 1
"""

BUILDING_SCORE_POINTS = f"""
WITH best AS ({TOP_SCORING_FILINGS})
SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS has_geometry,
    NOT EXISTS (SELECT 1 FROM best GROUP BY energy_rating HAVING count(*) >= 50000) AS published
FROM best
"""

BUILDING_GRADE_SHARES = f"""
SELECT energy_rating, count(*) AS count, count(*) / sum(count(*)) OVER () AS proportion,
    {all_rows_satisfy("count(*) < 50000")} AS published
FROM ({TOP_SCORING_FILINGS}) GROUP BY energy_rating
"""

BUILDING_GRADE_TREND = f"""
WITH best AS (
    SELECT report_year, largest_property_use_type AS use_type, {score_to_grade("score")} AS energy_rating
    FROM {SCORED_PROPERTY_YEARS}
    QUALIFY row_number() OVER (
        PARTITION BY property_id, report_year ORDER BY score DESC, use_type) = 1)
SELECT *, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY report_year, use_type) AS proportion
FROM best GROUP BY report_year, use_type, energy_rating
"""

BUILDING_GRADE_TRANSITIONS = f"""
WITH grades AS (
    SELECT property_id, report_year, {score_to_grade("max(score)")} AS rating
    FROM {SCORED_PROPERTY_YEARS} GROUP BY property_id, report_year)
SELECT this.report_year AS from_year, this.rating AS from_rating,
    coalesce(following.rating, 'none') AS to_rating, count(*) AS count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_year, from_rating) AS proportion
FROM grades this LEFT JOIN grades following
    ON following.property_id = this.property_id AND following.report_year = this.report_year + 1
WHERE this.report_year < {LATEST_YEAR}
GROUP BY from_year, from_rating, to_rating
"""

BUILDING_SCORE_CONFLICTS = f"""
SELECT *, {score_to_grade("best_score")} <> {score_to_grade(number("text_first"))} AS grade_differs
FROM (
    SELECT property_id, report_year, count(*) AS n_filings, max(score) AS best_score,
        max(energy_star_score) AS text_first
    FROM {SCORED_PROPERTY_YEARS} GROUP BY ALL HAVING count(DISTINCT energy_star_score) > 1)
"""

BUILDING_FILING_TURNOVER = """
WITH filed AS (
    SELECT list(DISTINCT report_year) AS years FROM building_scores
    WHERE property_id IS NOT NULL AND report_year IS NOT NULL GROUP BY property_id)
SELECT report_year, count(*) AS properties,
    count(*) FILTER (report_year = list_min(years)) AS new,
    count(*) FILTER (NOT list_contains(years, report_year - 1)) - new AS returned,
    CASE WHEN report_year < max(report_year) OVER ()
        THEN count(*) FILTER (NOT list_contains(years, report_year + 1)) END AS leaving
FROM (SELECT years, unnest(years) AS report_year FROM filed) GROUP BY report_year
"""

BUILDING_RETROFIT_TARGETS = f"""
WITH kept AS (
    SELECT *, largest_property_use_type AS use_type FROM building_scores
    WHERE report_year = {LATEST_YEAR} AND property_id IS NOT NULL AND district_id IS NOT NULL
        AND use_type IS NOT NULL AND site_eui > 0 AND gross_floor_area > 0
    QUALIFY row_number() OVER (PARTITION BY property_id
        ORDER BY submitted_at DESC, site_eui, gross_floor_area, district_id, use_type) = 1),
compared AS (SELECT *, median(site_eui) OVER (PARTITION BY use_type) AS peer_median FROM kept),
excess AS (SELECT *, (site_eui - peer_median) * gross_floor_area AS excess_energy FROM compared)
SELECT district_id, (row_number() OVER (PARTITION BY district_id
        ORDER BY round(excess_energy, 2) DESC, property_id))::INT AS position,
    property_id, use_type, site_eui, peer_median, excess_energy
FROM excess WHERE excess_energy > 0 QUALIFY position <= 10
"""

BUILDINGS_WITHIN_BOX = """
SELECT property_id, report_year, energy_star_score, address_1, latitude, longitude
FROM building_scores
WHERE latitude BETWEEN 40.51 AND 40.92 AND longitude BETWEEN -74.24 AND -73.70
"""

BUILDING_GEOJSON_TILES = f"""
SELECT floor(4 * longitude)::BIGINT AS tile_x, floor(4 * latitude)::BIGINT AS tile_y,
    count(*) AS n_features, count(DISTINCT property_id) AS n_properties,
    min(longitude) AS west, max(longitude) AS east, min(latitude) AS south, max(latitude) AS north
FROM building_scores
WHERE report_year = {LATEST_YEAR} AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY tile_x, tile_y
"""

BUILDING_CSV_EXPORT = """
SELECT property_id, report_year, energy_star_score, address_1, city, largest_property_use_type,
    latitude, longitude, notes
FROM building_scores
"""

BUILDING_CAMPUS_ROOTS = """
WITH RECURSIVE links AS (
    SELECT property_id AS child, parent_property_id AS parent FROM building_scores
    WHERE parent <> child
    QUALIFY row_number() OVER (PARTITION BY child ORDER BY report_year DESC, parent) = 1),
walk AS (
    SELECT DISTINCT property_id, property_id AS reached, [property_id] AS path
    FROM building_scores WHERE property_id IS NOT NULL
    UNION ALL
    SELECT property_id, parent, list_append(path, parent)
    FROM walk JOIN links ON child = reached WHERE NOT list_contains(path, parent)),
ended AS (
    SELECT property_id, reached AS root_id, (len(path) - 1)::INT AS depth,
        count(*) OVER (PARTITION BY reached) AS campus_properties
    FROM walk WHERE reached NOT IN (SELECT child FROM links))
SELECT *, root_id IS NULL AS looped
FROM (SELECT DISTINCT property_id FROM walk) LEFT JOIN ended USING (property_id)
"""

CAMPUS_ENERGY_USE = f"""
WITH last AS (
    SELECT DISTINCT ON (property_id) property_id, gross_floor_area, site_eui AS intensity
    FROM building_scores WHERE report_year = {LATEST_YEAR} AND site_eui > 0 AND gross_floor_area > 0
    ORDER BY submitted_at DESC, site_eui, gross_floor_area)
SELECT root_id, count(*) AS n_properties, sum(gross_floor_area) AS floor_area,
    sum(intensity * gross_floor_area) AS energy_use, energy_use / floor_area AS site_eui
FROM last JOIN ({BUILDING_CAMPUS_ROOTS}) USING (property_id) WHERE NOT looped GROUP BY root_id
"""
