"""Fetch a DataFrame of URLs on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greentally.operators.reshape import union_all
from greentally.sources.responses import HTTP_OK, is_complete
from greentally.storage import materialize

# Portal headers for the app token and for the names and types of the returned fields.
TOKEN_HEADER = "X-App-Token"
FIELDS_HEADER = "X-SODA2-Fields"
TYPES_HEADER = "X-SODA2-Types"
# Sentinel status recorded when no response was received.
NO_RESPONSE_STATUS = 0

_RESPONSE_SCHEMA = """
    fetched_at timestamp_ntz, status int, fields_header string, types_header string, body string
"""


class HttpResponse(NamedTuple):
    """The status, schema headers and body of an HTTP response."""

    status: int
    fields_header: str | None = None
    types_header: str | None = None
    body: str | None = None


def http_get(url: str, headers: Mapping[str, str], timeout_s: float) -> HttpResponse:
    """Send a GET request. Failures are returned as responses so they can be logged and retried."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            schema_headers = (
                response.headers[name] for name in (FIELDS_HEADER, TYPES_HEADER)
            )
            return HttpResponse(
                response.status or HTTP_OK,
                *schema_headers,
                response.read().decode("utf-8-sig"),
            )
    except (OSError, HTTPException, UnicodeDecodeError) as error:
        return HttpResponse(NO_RESPONSE_STATUS, body=str(error))


@dataclass(frozen=True)
class HttpClient:
    """HTTP settings: up to `connections` concurrent requests and `tries` attempts per request."""

    token: str | None = field(default=None, repr=False)
    timeout_s: float = 300
    connections: int = 8
    tries: int = 3
    pause_s: float = 5
    get: Callable[[str, Mapping[str, str], float], HttpResponse] = http_get


def fetch(requests: DataFrame, client: HttpClient) -> DataFrame:
    """Fetch each row's `url`, retrying failed or incomplete responses with exponential backoff.

    Returns one row per attempt with the input columns, a zero-based `try_no`, `fetched_at` and the
    `HttpResponse` fields. Responses are eagerly checkpointed to shared storage so that executor
    loss does not trigger another download. Executors must be able to import this package.
    """
    headers = {TOKEN_HEADER: client.token} if client.token else {}

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, url in enumerate(batch["url"]):
                response = client.get(url, headers, client.timeout_s)
                now = datetime.now(UTC).replace(tzinfo=None)
                yield batch.iloc[[i]].assign(fetched_at=now, **response._asdict())

    attempts, pending = [], requests
    while True:
        attempt_df = pending.repartition(client.connections).withColumn(
            "try_no", F.lit(len(attempts))
        )
        schema = f"{attempt_df.schema.toDDL()}, {_RESPONSE_SCHEMA}"
        attempts.append(materialize(attempt_df.mapInPandas(fetch_partition, schema)))
        pending = attempts[-1].where(~is_complete()).select(*requests.columns)
        if len(attempts) >= client.tries or pending.isEmpty():
            return union_all(attempts)
        time.sleep(client.pause_s * 2 ** (len(attempts) - 1))
