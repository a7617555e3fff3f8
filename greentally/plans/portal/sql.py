"""DuckDB SQL equivalents of the portal jobs."""

from greentally.plans.sql_fragments import number, timestamp


def _try_parse_json(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text}::JSON END)"


def _is_array_of(document: str, element_type: str) -> str:
    mismatched_types = f"list_filter(json_type({document}, '$[*]'), lambda kind: kind <> '{element_type}')"
    return f"(json_type({document}) = 'ARRAY' AND len({mismatched_types}) = 0)"


def _parse_header(column: str) -> str:
    return f"(CASE WHEN json_type({_try_parse_json(column)}) = 'ARRAY' THEN {_try_parse_json(column)} ->> '$[*]' END)"


_RESPONSES = f"(SELECT *, {_try_parse_json('body')} AS document FROM portal_pages)"
_IS_LATEST_ATTEMPT = (
    "row_number() OVER (PARTITION BY extract_id, page_no ORDER BY response_id DESC) = 1"
)


def select_pages(dataset_filter: str, every_try: bool = False) -> str:
    """Build a subquery of the usable responses that match `dataset_filter`.

    Keeps only the latest usable attempt per page unless `every_try` is set.
    """
    return f"""(
        FROM {_RESPONSES} WHERE {dataset_filter} AND status = 200 AND {_is_array_of("document", "OBJECT")}
        {"" if every_try else f"QUALIFY {_IS_LATEST_ATTEMPT}"})"""


def records(dataset_filter: str, every_try: bool = False) -> str:
    """Build a subquery that unnests the output of `select_pages` into one row per `record`."""
    return f"""(
        SELECT * EXCLUDE (body, document), unnest(document -> '$[*]') AS record,
            unnest(range(json_array_length(document)::INT))::INT AS record_no
        FROM {select_pages(dataset_filter, every_try)})"""


def declared_type(field: str) -> str:
    """Build an expression for the type that a response's headers declare for `field`."""
    field_names = _parse_header("fields_header")
    last_index = (
        f"len({field_names}) + 1 - list_position(list_reverse({field_names}), {field})"
    )
    return f"{_parse_header('types_header')}[{last_index}]"


IS_PAGINATED = "NOT starts_with(dataset, 'air_')"

PORTAL_TYPED_RECORDS = f"""
WITH fields AS (SELECT *, unnest(json_keys(record)) AS field FROM {records(IS_PAGINATED)}),
declared AS (
    SELECT *, record ->> ('/' || field) AS text, {declared_type("field")} AS declared_type
    FROM fields)
SELECT extract_id, page_no, record_no, field, dataset, declared_type,
    CASE WHEN declared_type = 'number' THEN {number("text")} END AS number_value,
    CASE WHEN declared_type IN ('floating_timestamp', 'fixed_timestamp')
        THEN {timestamp("text")} END AS time_value,
    CASE WHEN coalesce(declared_type, '') NOT IN ('number', 'floating_timestamp', 'fixed_timestamp')
        THEN text END AS text_value
FROM declared WHERE text IS NOT NULL
"""

PORTAL_RAW_RECORDS = f"""
SELECT extract_id, page_no, record_no, record ->> 'station_name' AS station_name,
    record ->> 'no_of_plugs' AS no_of_plugs, record ->> 'latitude' AS latitude,
    record ->> 'longitude' AS longitude, record ->> 'is_public' AS is_public,
    record ->> 'location' AS location
FROM {records("dataset = 'chargers'")}
"""


def _extract_air_value(key: str, json_types: str, sql_type: str) -> str:
    path = f"if(by_row, format('$[{{}}].{key}', record_no), format('$.{key}[{{}}]', record_no))"
    value = f"TRY_CAST(document ->> {path} AS {sql_type})"
    return f"CASE WHEN json_type(document, {path}) IN ({json_types}) THEN {value} END"


AIR_JSON_TABLES = f"""
WITH documents AS (
    SELECT *, json_type(document) = 'ARRAY' AS by_row FROM {_RESPONSES}
    WHERE starts_with(dataset, 'air_') AND status = 200 AND ({_is_array_of("document", "OBJECT")}
        OR json_type(document) = 'OBJECT'
            AND len(list_filter(json_type(document, '$.*'), lambda kind: kind <> 'ARRAY')) = 0)
    QUALIFY {_IS_LATEST_ATTEMPT}),
numbered AS (
    SELECT *, unnest(range(if(by_row,
        json_array_length(document), list_max(json_array_length(document, '$.*')))::INT))::INT
        AS record_no
    FROM documents)
SELECT extract_id, page_no, record_no, dataset,
    {_extract_air_value("MeasureID", "'BIGINT', 'UBIGINT'", "BIGINT")} AS measure_id,
    {_extract_air_value("GeoType", "'VARCHAR'", "VARCHAR")} AS geo_type,
    {_extract_air_value("GeoID", "'BIGINT', 'UBIGINT'", "BIGINT")} AS geo_id,
    {_extract_air_value("TimePeriodID", "'BIGINT', 'UBIGINT'", "BIGINT")} AS time_period_id,
    {_extract_air_value("Value", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")} AS value
FROM numbered
"""

PORTAL_SCHEMA_DRIFT = f"""
WITH used AS (
    SELECT *, {_parse_header("fields_header")} AS names, {_parse_header("types_header")} AS types,
        row_number() OVER (PARTITION BY dataset ORDER BY fetched_at DESC, response_id DESC) = 1
            AS is_latest
    FROM portal_pages WHERE status = 200 AND {_is_array_of(_try_parse_json("fields_header"), "VARCHAR")}
        AND {_is_array_of(_try_parse_json("types_header"), "VARCHAR")}),
pairs AS (
    SELECT *, names[place] AS field, types[place] AS declared_type
    FROM (SELECT *, unnest(generate_series(1, least(len(names), len(types)))) AS place FROM used)
    QUALIFY place = max(place) OVER (PARTITION BY response_id, field))
SELECT dataset, field, declared_type, count(*) AS n_responses, min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen, bool_or(is_latest) AS is_current,
    count(*) OVER (PARTITION BY dataset, field) > 1 AS type_changed
FROM pairs GROUP BY dataset, field, declared_type
"""

EXTRACT_SIZE_WARNINGS = f"""
WITH used AS (
    FROM {select_pages(IS_PAGINATED, every_try=True)}
    QUALIFY response_id = max(response_id) OVER (PARTITION BY extract_id, dataset, page_no))
SELECT extract_id, dataset, count(page_no) AS n_pages,
    coalesce(sum(json_array_length(document)), 0)::BIGINT AS n_records,
    CASE WHEN n_pages = 0 THEN 'failed' WHEN n_records = 0 THEN 'empty'
        WHEN n_records IN (1000, 1000000) THEN 'truncated' ELSE 'none' END AS warning,
    count(page_no) > count(*) FILTER (fields_header <> '' AND types_header <> '') AS untyped,
    collection, data_updated_at
FROM (SELECT DISTINCT extract_id, dataset FROM portal_pages WHERE {IS_PAGINATED})
LEFT JOIN used USING (extract_id, dataset) LEFT JOIN dataset_metadata USING (dataset)
GROUP BY extract_id, dataset, collection, data_updated_at
"""

PORTAL_REFETCH_LIST = f"""
WITH plan AS (
    SELECT extract_id, dataset, unnest(range(max(page_count)))::INT AS page_no FROM portal_pages
    GROUP BY extract_id, dataset)
SELECT extract_id, dataset, page_no, count(response_id) AS attempts,
    arg_max(status, response_id) AS last_status,
    CASE WHEN attempts = 0 THEN 'missing' WHEN last_status = 200 THEN 'bad_body'
        ELSE 'http_error' END AS reason
FROM plan LEFT JOIN {_RESPONSES} USING (extract_id, dataset, page_no)
GROUP BY extract_id, dataset, page_no
HAVING count(*) FILTER (status = 200 AND json_type(document) IN ('ARRAY', 'OBJECT')) = 0
"""
