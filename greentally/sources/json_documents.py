"""Parse tables published as a single row-oriented or column-oriented JSON document."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from greentally.functions.json_text import (
    last_value_wins,
    parse_json,
    parse_records,
    bind_once,
)

# Maps each output column to its JSON key and the function that parses that key's values.
DocumentFields = Mapping[str, tuple[str, Callable[[Column], Column]]]


def parse_table_document(text: Column, fields: DocumentFields) -> Column:
    """Parse a JSON array of objects, or object of arrays, into an array of structs.

    Returns null for any other input. For an object of arrays, the longest array determines the
    record count.
    """

    def build_record(get_value: Callable[[str], Column]) -> Column:
        return F.struct(
            *(
                parse(get_value(key)).alias(name)
                for name, (key, parse) in fields.items()
            )
        )

    def parse_row(row: Column) -> Column:
        return build_record(lambda key: row[key])

    def build_schema(field_type: str) -> str:
        return "struct<{}>".format(
            ", ".join(f"`{key}`: {field_type}" for key, _ in fields.values())
        )

    def parse_columns(lengths: Column) -> Column:
        def zip_columns(columns: Column) -> Column:
            placeholders = F.array_repeat(
                F.lit(0), F.coalesce(F.array_max(lengths), F.lit(0))
            )
            records = F.transform(
                placeholders,
                lambda _, i: build_record(lambda key: F.get(columns[key], i)),
            )
            return F.when(columns.isNotNull(), records)

        selected_columns = parse_json(text, build_schema("array<variant>"))
        return F.when(
            F.forall(lengths, F.isnotnull), bind_once(selected_columns, zip_columns)
        )

    by_row = F.transform(parse_records(text, build_schema("variant")), parse_row)
    # Unselected columns only contribute their length, so their values can be of any type.
    arrays = F.map_values(
        bind_once(parse_json(text, "map<string, array<string>>"), last_value_wins)
    )
    by_column = bind_once(F.transform(arrays, F.array_size), parse_columns)
    return F.when(text.rlike(r"\A\s*\["), by_row).otherwise(by_column)
