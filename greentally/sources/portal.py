"""Read a table from an open-data portal using parallel paginated requests."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greentally.sources.responses import (
    RECORD_KEY,
    get_declared_schema,
    is_complete,
    parse_typed_records,
)
from greentally.sources.tables import SCHEMAS
from greentally.sources.web import HttpClient, fetch
from greentally.storage import materialize

log = logging.getLogger(__name__)


class IncompleteExtractError(RuntimeError):
    """Raised when some of the requested data could not be fetched."""


class Extract(NamedTuple):
    """A subset of a portal table. `select` and `where` use the portal's query language."""

    portal_url: str
    table_id: str
    select: str = "*"
    where: str = ""
    page_size: int = 20_000

    def query_url(self, select: str, suffix: Column) -> Column:
        """Build a query URL for this extract, appending `suffix` after any WHERE clause."""
        base_query = (
            f"SELECT {select} WHERE {self.where}" if self.where else f"SELECT {select}"
        )
        base_url = (
            f"{self.portal_url.rstrip('/')}/resource/{self.table_id}.json?$query="
        )
        return F.concat(
            F.lit(base_url), F.url_encode(F.concat(F.lit(base_query), suffix))
        )

    def metadata_url(self) -> Column:
        """Build the table's metadata URL."""
        return F.lit(
            f"{self.portal_url.rstrip('/')}/api/views/metadata/v1/{self.table_id}"
        )


def read_portal_table(
    spark: SparkSession,
    extract: Extract,
    client: HttpClient,
    schema: StructType | None = None,
) -> DataFrame:
    """Read all rows of `extract` using `schema`, which defaults to the portal's declared schema."""
    n_rows = count_rows(spark, extract, client)
    return build_table_from_pages(
        fetch_pages(spark, extract, client, n_rows), n_rows, schema
    )


def count_rows(spark: SparkSession, extract: Extract, client: HttpClient) -> int:
    """Fetch the expected row count of `extract`, so its pages can be requested in parallel."""
    response = fetch_document(
        spark, extract.query_url("count(*) AS n", F.lit("")), client
    )
    return int(response.select(F.get_json_object("body", "$[0].n")).first()[0])


def fetch_pages(
    spark: SparkSession,
    extract: Extract,
    client: HttpClient,
    n_rows: int,
    extract_id: int = 0,
    first_response_id: int = 0,
) -> DataFrame:
    """Fetch the pages covering `n_rows` rows of `extract`; return one fetch log row per attempt."""
    page_count = max(math.ceil(n_rows / extract.page_size), 1)
    page_no = F.col("id")
    page_size = F.lit(extract.page_size)
    pagination = F.format_string(
        " ORDER BY :id LIMIT %d OFFSET %d", page_size, page_no * page_size
    )
    requests = spark.range(page_count).withColumn(
        "url", extract.query_url(extract.select, pagination)
    )
    responses = fetch(requests, client).withColumns(
        {
            "response_id": page_no
            + F.col("try_no").cast("long") * page_count
            + first_response_id,
            "extract_id": F.lit(extract_id),
            "dataset": F.lit(extract.table_id),
            "page_no": page_no,
            "page_count": F.lit(page_count),
        }
    )
    return responses.to(StructType.fromDDL(SCHEMAS["portal_pages"]))


def build_table_from_pages(
    responses: DataFrame, n_expected: int, schema: StructType | None = None
) -> DataFrame:
    """Parse one extract's responses into a table. Raises if it has fewer than `n_expected` rows."""
    schema = schema or get_declared_schema(responses)
    records = materialize(parse_typed_records(responses, schema))
    n_received, n_cast_failures = records.agg(F.count("*"), F.sum("n_junk")).first()
    if n_received < n_expected:
        raise IncompleteExtractError(
            f"Only {n_received} of {n_expected} rows could be read"
        )
    if n_cast_failures:
        log.warning(
            "%d values do not fit their column's type and are read as null",
            n_cast_failures,
        )
    return records.drop(*RECORD_KEY, "n_junk", "response_id", "fetched_at")


def fetch_update_time(
    spark: SparkSession, extract: Extract, client: HttpClient
) -> str | None:
    """Fetch the source table's last update time as the raw string reported by the portal."""
    metadata = fetch_document(spark, extract.metadata_url(), client)
    return metadata.select(F.get_json_object("body", "$.dataUpdatedAt")).first()[0]


def fetch_document(spark: SparkSession, url: Column, client: HttpClient) -> DataFrame:
    """Fetch `url` and return its `body` as one row. Raises if no attempt returns complete JSON."""
    attempts = fetch(spark.range(1, numPartitions=1).select(url.alias("url")), client)
    if attempts.filter(is_complete()).isEmpty():
        last = attempts.orderBy(F.desc("try_no")).first()
        raise IncompleteExtractError(
            f"{last.url} gave status {last.status}: {last.body!r:.200}"
        )
    return attempts.filter(is_complete()).select("body")
