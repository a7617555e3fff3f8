"""Helpers for JSON string columns: strict parsing, number literal preservation and casting."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from greentally.functions.numbers import to_number, to_whole_number
from greentally.functions.periods import to_timestamp

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Last key of the envelope used by `parse_json`. It is random so that input cannot spoof it.
_SENTINEL_KEY = uuid.uuid4().hex

# Unicode noncharacters, which are reserved for internal use by applications.
_NUMBER_MARKER = chr(0xFDD0) + chr(0xFDEF)
_MARKED_NUMBER_PATTERN = f'"?{_NUMBER_MARKER}([^"]*)"?'
# Matches the start of a number literal that Spark may reformat. Most payloads have none.
_UNQUOTED_DECIMAL_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
# Captures everything up to the next unquoted number, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*:)"
)

_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "string": lambda text: text,
    "double": to_number,
    "bigint": to_whole_number,
    "int": lambda text: to_whole_number(text).try_cast("int"),
    "boolean": lambda text: text.try_cast("boolean"),
    "timestamp_ntz": to_timestamp,
    "date": lambda text: to_timestamp(text).cast("date"),
}


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text` strictly, returning null unless it is exactly one JSON value matching `schema`.

    On its own, `from_json` ignores trailing content and returns partial results. To detect this,
    the text is wrapped in an envelope that must parse to exactly its two expected keys. Trailing
    content either adds a key, drops the sentinel key or causes a syntax error.
    """
    envelope = F.concat(
        F.lit('{"entries":{"value":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    parsed = F.from_json(
        envelope, f"entries map<string, {schema}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    def extract_value(result: Column) -> Column:
        has_expected_keys = F.map_keys(result["entries"]) == F.lit(
            ["value", _SENTINEL_KEY]
        )
        return F.when(
            has_expected_keys & result["corrupt"].isNull(), result["entries"]["value"]
        )

    return bind_once(parsed, extract_value)


def is_json_document(text: Column) -> Column:
    """Check whether `text` is one complete JSON array or object."""
    return parse_json(text, "string").isNotNull() & text.rlike(r"\A\s*[\[{]")


def parse_records(text: Column, record_schema: str) -> Column:
    """Parse a JSON array of objects into an array of `record_schema`; null for other input."""
    parsed = parse_json(text, f"array<{record_schema}>")
    return bind_once(
        parsed, lambda records: F.when(F.forall(records, F.isnotnull), records)
    )


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array of strings; null for other input, such as an array containing a number."""
    items = F.transform(parse_json(text, "array<variant>"), json_string)
    return bind_once(
        items, lambda strings: F.when(F.forall(strings, F.isnotnull), strings)
    )


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the variant's value as a double if it is a JSON number, otherwise null."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def protect_number_literals(text: Column) -> Column:
    """Mark the numbers in JSON `text` so `restore_number_literals` can recover them after parsing.

    Spark reformats the numbers it parses (`1.50` becomes `1.5`), so they are passed through the
    parser as strings with a marker prefix.
    """
    marked = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(text.rlike(_UNQUOTED_DECIMAL_PATTERN), marked).otherwise(text)


def parse_verbatim_records(text: Column) -> Column:
    """Parse a JSON array of objects into maps. Read the values with `restore_number_literals`."""
    records = parse_records(protect_number_literals(text), "map<string, string>")
    return F.transform(records, last_value_wins)


def restore_number_literals(value: Column) -> Column:
    """Strip the markers added by `protect_number_literals` from a parsed value.

    The result is the content of a JSON string, or compact JSON for any other type.
    """
    unmarked = F.regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1")
    return F.when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def zip_to_map(keys: Column, values: Column) -> Column:
    """Zip two arrays into a map. Duplicate keys keep their last value; extra keys map to null."""

    def deduplicate_entries(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return (
                F.array_position(
                    F.slice(entries["key"], index + 2, F.size(entries)), entry["key"]
                )
                == 0
            )

        return F.filter(entries, is_last_occurrence)

    zipped = F.zip_with(
        keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value"))
    )
    return F.map_from_entries(bind_once(zipped, deduplicate_entries))


def last_value_wins(record: Column) -> Column:
    """Keep the last value per key in a parsed JSON object. Spark's parser keeps duplicate keys."""
    keys = F.map_keys(record)
    return F.when(F.size(F.array_distinct(keys)) == F.size(record), record).otherwise(
        zip_to_map(keys, F.map_values(record))
    )


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`. Malformed values become null instead of raising."""
    if data_type.simpleString() not in _CONVERTERS:
        raise ValueError(f"Text cannot be converted to {data_type.simpleString()}")
    return _CONVERTERS[data_type.simpleString()](text)
