"""DuckDB SQL equivalents of the charger jobs. Distances use brute-force pairwise comparison."""

from greentally.plans.buildings.sql import LATEST_YEAR
from greentally.plans.sql_fragments import IS_VALID_LOCATION

_HAVERSINE_DISTANCE_M = """2 * 6371000 * asin(least(1, sqrt(
    sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))"""

CHARGER_POINTS = """
SELECT agency, street, station_name, borough, community_district, type_of_charger, longitude AS x,
    CASE WHEN longitude IS NOT NULL THEN latitude END AS y
FROM chargers WHERE latitude IS NOT NULL
"""

CHARGER_NETWORK_SUMMARY = """
SELECT borough, type_of_charger, count(*) AS n_chargers,
    count(*) - count(latitude + longitude) AS n_unmapped, count(DISTINCT agency) AS n_agencies,
    coalesce(sum(no_of_plugs), 0)::BIGINT AS n_plugs,
    n_plugs / nullif(sum(n_plugs) OVER (PARTITION BY borough), 0) AS plug_share
FROM chargers GROUP BY borough, type_of_charger
"""

BUILDING_NEAREST_CHARGER = f"""
WITH properties AS (
    FROM building_scores
    WHERE report_year = {LATEST_YEAR} AND property_id IS NOT NULL AND {IS_VALID_LOCATION}
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY latitude, longitude) = 1),
near AS (
    SELECT property_id, station_name, {_HAVERSINE_DISTANCE_M} AS metres
    FROM properties a JOIN (FROM chargers WHERE {IS_VALID_LOCATION}) b ON {_HAVERSINE_DISTANCE_M} <= 500)
SELECT property_id, count(metres) AS n_chargers, min(metres) AS distance_m,
    first(station_name ORDER BY metres, station_name) AS station_name
FROM properties LEFT JOIN near USING (property_id) GROUP BY property_id
"""

CHARGER_SITE_CLUSTERS = f"""
WITH RECURSIVE spots AS (
    SELECT latitude, longitude, count(*) AS n, coalesce(sum(no_of_plugs), 0) AS plugs,
        row_number() OVER (ORDER BY latitude, longitude) AS id
    FROM chargers WHERE {IS_VALID_LOCATION} GROUP BY latitude, longitude),
links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM spots a JOIN spots b ON {_HAVERSINE_DISTANCE_M} <= 100),
reach (id, other) AS (
    SELECT id, id FROM spots UNION SELECT id, there FROM reach JOIN links ON here = other)
SELECT arg_min(latitude, id) AS site_latitude, arg_min(longitude, id) AS site_longitude,
    count(*) AS n_locations, sum(n)::BIGINT AS n_chargers, sum(plugs)::BIGINT AS n_plugs
FROM spots JOIN (SELECT id, min(other) AS site FROM reach GROUP BY id) USING (id) GROUP BY site
"""

UNSERVED_BUILDING_LOCATIONS = f"""
SELECT DISTINCT latitude, longitude
FROM (FROM building_scores WHERE report_year = {LATEST_YEAR} AND {IS_VALID_LOCATION}) a
ANTI JOIN (FROM chargers WHERE {IS_VALID_LOCATION}) b ON {_HAVERSINE_DISTANCE_M} <= 500
"""

CHARGER_DISTRICT_PLACEMENT = f"""
WITH stated AS (
    SELECT *, if(regexp_full_match(trim(community_district, ' '), '[0-9]{{1,18}}'),
        TRY_CAST(community_district AS BIGINT), NULL) AS own
    FROM chargers),
known AS (
    FROM (SELECT latitude, longitude, own AS district FROM stated
        UNION SELECT latitude, longitude, district_id FROM building_scores)
    WHERE district IS NOT NULL AND {IS_VALID_LOCATION}),
closest AS (
    SELECT a.latitude, a.longitude, district, {_HAVERSINE_DISTANCE_M} AS metres
    FROM (SELECT DISTINCT latitude, longitude FROM stated WHERE own IS NULL AND {IS_VALID_LOCATION}) a,
        known b
    QUALIFY metres <= min(metres) OVER (PARTITION BY a.latitude, a.longitude) + 0.001)
SELECT station_name, community_district, latitude, longitude, coalesce(own, near) AS district_id,
    if(own IS NOT NULL, 'stated', if(near IS NOT NULL, 'nearest', 'unplaced')) AS basis,
    if(own IS NULL, metres, NULL) AS distance_m
FROM stated LEFT JOIN (
    SELECT latitude, longitude, min(district) AS near, min(metres) AS metres
    FROM closest GROUP BY ALL) USING (latitude, longitude)
"""
