"""Parse portal responses into records.

`responses` is any DataFrame with the `portal_pages` schema: the stored fetch log, or pages just
fetched by `greentally.sources.portal`. A page can be fetched multiple times, and an attempt can
fail or be truncated, so only successful responses that parse completely are used.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from greentally.functions.json_text import (
    try_cast_text,
    is_json_document,
    parse_json,
    parse_records,
    parse_verbatim_records,
    restore_number_literals,
    protect_number_literals,
    zip_to_map,
)
from greentally.functions.numbers import to_number
from greentally.functions.periods import to_timestamp
from greentally.operators.joins import broadcast_if_small
from greentally.operators.selection import first_row_per_key, descending

log = logging.getLogger(__name__)

BodyParser = Callable[[Column], Column]

HTTP_OK = 200
PAGE_KEY = ("extract_id", "page_no")
RECORD_KEY = (*PAGE_KEY, "record_no")

# Portal types that are cast to numbers or timestamps; all other types remain strings.
NUMBER_TYPES = ("number",)
TIME_TYPES = ("floating_timestamp", "fixed_timestamp")


def is_successful() -> Column:
    """Check whether a response has HTTP status 200."""
    return F.col("status") == HTTP_OK


def is_complete() -> Column:
    """Check whether a response succeeded and contains a complete JSON document."""
    return is_successful() & is_json_document(F.col("body"))


def is_untyped() -> Column:
    """Check whether a response is missing its fields header or types header."""
    return F.coalesce(
        (F.col("fields_header") == "") | (F.col("types_header") == ""), F.lit(True)
    )


def bare_records(body: Column) -> Column:
    """Parse `body` into empty structs, the cheapest way to validate and count its records."""
    return parse_records(body, "struct<>")


def parse_declared_types() -> Column:
    """Parse a response's headers into a map of field name to portal type."""
    fields = parse_json(F.col("fields_header"), "array<string>")
    types = parse_json(F.col("types_header"), "array<string>")
    return zip_to_map(fields, types)


def usable(responses: DataFrame, parser: BodyParser) -> DataFrame:
    """Return successful, parseable responses with the output of `parser` in a `records` column."""
    # Filtering on the parsed column would make Spark parse every body twice.
    records = F.explode(F.array_compact(F.array(parser(F.col("body")))))
    return responses.filter(is_successful()).withColumn("records", records)


def unusable(responses: DataFrame, parser: BodyParser = bare_records) -> DataFrame:
    """Return failed or unparseable responses with the reason in a `problem` column."""
    reason = F.when(is_successful(), "bad_body").otherwise("http_error")
    rejected = responses.filter(~is_successful() | parser(F.col("body")).isNull())
    return rejected.withColumn("problem", reason)


def latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest attempt for each page."""
    return first_row_per_key(parsed, PAGE_KEY, descending("response_id"))


def latest_usable(responses: DataFrame, parser: BodyParser) -> DataFrame:
    """Return the latest usable attempt for each page, with `records` parsed by `parser`.

    Few pages have multiple successful attempts. They are identified by key, and only their
    responses are shuffled for deduplication.
    """
    success_counts = responses.filter(is_successful()).groupBy(*PAGE_KEY).count()
    duplicate_keys = broadcast_if_small(
        success_counts.filter(F.col("count") > 1).drop("count")
    )
    unique, duplicated = (
        responses.join(duplicate_keys, list(PAGE_KEY), how) for how in ("anti", "semi")
    )
    return usable(unique, parser).unionByName(latest_pages(usable(duplicated, parser)))


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode `records` into one `record` per row, with its position in the page as `record_no`."""
    return parsed.select(
        "*", F.posexplode("records").alias("record_no", "record")
    ).drop("records")


def parse_raw_records(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract `fields` as raw strings from the records in each page's latest usable attempt."""
    records = explode_records(latest_usable(responses, parse_verbatim_records))
    return records.select(
        *RECORD_KEY,
        *(restore_number_literals(F.col("record")[f]).alias(f) for f in fields),
    )


def parse_typed_records(
    responses: DataFrame, schema: StructType, every_try: bool = False
) -> DataFrame:
    """Parse the records in each page's latest usable attempt and cast them to `schema`.

    Set `every_try` to include all usable attempts. All schema columns are present regardless of
    which fields a response contains. `n_junk` counts the failed casts in each record, and
    `response_id` and `fetched_at` identify its source response.
    """
    string_ddl = ", ".join(
        "`{}`: string".format(name.replace("`", "``")) for name in schema.names
    )
    select_responses = usable if every_try else latest_usable
    records = explode_records(
        select_responses(
            responses,
            lambda body: parse_records(
                protect_number_literals(body), f"struct<{string_ddl}>"
            ),
        )
    )
    raw, typed = F.col("record"), F.col("typed")
    values = [
        try_cast_text(restore_number_literals(raw[f.name]), f.dataType).alias(f.name)
        for f in schema
    ]
    cast_failures = [
        (raw[name].isNotNull() & typed[name].isNull()).cast("int")
        for name in schema.names
    ]
    return records.withColumn("typed", F.struct(*values)).select(
        *RECORD_KEY,
        "typed.*",
        sum(cast_failures, F.lit(0)).alias("n_junk"),
        "response_id",
        "fetched_at",
    )


def typed_values(responses: DataFrame) -> DataFrame:
    """Return one row per record and non-null field, cast to the type declared by its response.

    The long format lets one table hold multiple datasets, as well as fields whose type changes.
    """
    pages = latest_usable(responses, parse_verbatim_records)
    records = explode_records(pages.withColumn("types", parse_declared_types()))
    fields = (
        records.select("*", F.explode("record").alias("field", "text"))
        .filter(F.col("text").isNotNull())
        .withColumn("text", restore_number_literals(F.col("text")))
        .withColumn("declared_type", F.try_element_at("types", "field"))
    )
    text = F.col("text")
    declared_type = F.col("declared_type")
    return fields.select(
        *RECORD_KEY,
        "field",
        "dataset",
        "declared_type",
        F.when(declared_type.isin(*NUMBER_TYPES), to_number(text)).alias(
            "number_value"
        ),
        F.when(declared_type.isin(*TIME_TYPES), to_timestamp(text)).alias("time_value"),
        F.when(declared_type.isin(*NUMBER_TYPES, *TIME_TYPES), None)
        .otherwise(text)
        .alias("text_value"),
    )


def get_declared_schema(responses: DataFrame) -> StructType:
    """Return the schema declared by the latest successful response with complete headers.

    If there is none, fall back to a string column for every field found in the records.
    """
    all_typed = F.forall("fields", lambda field: field["value"].isNotNull())
    latest_fields = (
        responses.filter(is_successful())
        .withColumn("fields", F.map_entries(parse_declared_types()))
        .filter(all_typed & (F.size("fields") > 0))
        .agg(F.max_by("fields", F.struct("fetched_at", "response_id")))
    )
    fields = latest_fields.first()[0]
    if fields is None:
        log.warning("No response declares its types, so all values stay text")
        records = explode_records(usable(responses, parse_verbatim_records))
        names = records.select(F.explode(F.map_keys("record"))).distinct()
        fields = [(name, None) for (name,) in sorted(names.collect())]
    spark_types = dict.fromkeys(NUMBER_TYPES, DoubleType())
    spark_types |= dict.fromkeys(TIME_TYPES, TimestampNTZType())
    return StructType(
        [
            StructField(n, spark_types.get(portal_type, StringType()))
            for n, portal_type in fields
        ]
    )
