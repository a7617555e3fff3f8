"""DuckDB SQL fragments shared by the `sql` modules, which hold reference queries for the tests.

The queries read the raw tables as views of the same name and assume the jobs' default parameters.
They share no code or constants with the jobs, so a bug there cannot also affect expected results.
"""

_NUMERIC_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:?\d\d)"
_ISO_TIMESTAMP_PATTERN = rf"\d\d\d\d-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?{_UTC_OFFSET_PATTERN}?)?"


def number(text: str) -> str:
    """Build SQL that parses `text` as a finite number, or null if invalid."""
    value = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    is_numeric = f"regexp_full_match(trim({text}, ' '), '{_NUMERIC_PATTERN}') AND isfinite({value})"
    return f"(CASE WHEN {is_numeric} THEN {value} END)"


def parse_integer(text: str) -> str:
    """Build SQL that parses `text` as a 64-bit integer, or null if invalid."""
    return f"(CASE WHEN {number(text)} % 1 = 0 THEN TRY_CAST(trim({text}, ' ') AS BIGINT) END)"


def timestamp(text: str, time_zone: str = "UTC") -> str:
    """Build SQL that parses ISO `text` as local time in `time_zone`, or null if invalid."""
    return f"""(CASE
        WHEN NOT regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}') THEN NULL
        WHEN regexp_matches({text}, 'T.*{_UTC_OFFSET_PATTERN}')
            THEN timezone('{time_zone}', TRY_CAST({text} AS TIMESTAMPTZ))
        ELSE TRY_CAST({text} AS TIMESTAMP) END)"""


UPDATE_DATE = f"{timestamp('data_updated_at', 'America/New_York')}::DATE"


def cutoff(dataset: str, end_month: int) -> str:
    """Build SQL for the last complete year, ending in `end_month`, as of `dataset`'s update."""
    return f"""(
        SELECT (year(day) - (month(day) <= {end_month})::INT)::INT
        FROM (SELECT {UPDATE_DATE} AS day FROM dataset_metadata WHERE dataset = '{dataset}'))"""


def all_rows_satisfy(condition: str, window: str = "") -> str:
    """Build SQL that checks `condition` on all rows of the result or `window`; null is false."""
    return f"bool_and(coalesce({condition}, false)) OVER ({window})"


IS_VALID_LOCATION = (
    "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)"
)
