"""Tests for portal ingestion, using a fake HTTP handler or local files as the source."""

import io
import json
import re
import shutil
from dataclasses import dataclass
from datetime import datetime
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from greentally.plans.air.latest import air_quality_latest
from greentally.plans.portal.audit import portal_refetch_list
from greentally.plans.portal.pull import (
    PORTAL_TABLES,
    pull_air_tables,
    pull_all_tables,
    pull_table,
)
from greentally.plans.portal.records import portal_typed_records
from greentally.plans.solar.capacity import solar_by_year
from greentally.sources.portal import (
    Extract,
    IncompleteExtractError,
    fetch_pages,
    read_portal_table,
)
from greentally.sources.tables import read_table
from greentally.sources.web import (
    NO_RESPONSE_STATUS,
    TOKEN_HEADER,
    HttpClient,
    HttpResponse,
    http_get,
)
from greentally.streaming.totals import stream_solar_by_month
from tests.comparing import assert_same_rows

# Dummy URL and token, used only in tests.
PORTAL_URL = "https://portal.example"
TOKEN = "not-a-real-token"
TYPES = {
    "project_id": "number",
    "interconnection_date": "floating_timestamp",
    "county": "text",
    "estimated_pv_system_size": "number",
}


@dataclass
class FakePortal:
    """Serve `n_rows` projects, truncating the page at offset 2 the first `bad_tries` times."""

    journal: Path
    table_id: str = "abcd-1234"
    n_rows: int = 5
    bad_tries: int = 0
    page_cap: int = 1000

    def __call__(self, url, headers, timeout_s):
        if headers.get(TOKEN_HEADER) != TOKEN:
            return HttpResponse(403, body="no token")
        if self.table_id not in url:
            return HttpResponse(404)
        if url == f"{PORTAL_URL}/api/views/metadata/v1/{self.table_id}":
            return HttpResponse(
                200, body='{"dataUpdatedAt": "2021-02-03T04:05:06+0000"}'
            )
        query = parse_qs(urlsplit(url).query)["$query"][0]
        with self.journal.open("a") as query_log:
            query_log.write(f"{query}\n")
        if query.startswith("SELECT count(*)"):
            return HttpResponse(200, body=f'[{{"n": "{self.n_rows}"}}]')
        pagination = re.search(r"ORDER BY :id LIMIT (\d+) OFFSET (\d+)$", query)
        limit, offset = map(int, pagination.groups())
        rows = [
            (str(n), "2020-01-02T00:00:00.000", "Kings", "1000")
            for n in range(self.n_rows)
        ]
        page = rows[offset : offset + min(limit, self.page_cap)]
        body = json.dumps([dict(zip(TYPES, row)) for row in page])
        if offset == 2 and self.queries().count(query) <= self.bad_tries:
            body = body[:30]
        return HttpResponse(
            200, json.dumps(list(TYPES)), json.dumps(list(TYPES.values())), body
        )

    def queries(self):
        return self.journal.read_text().splitlines()

    def client(self):
        return HttpClient(TOKEN, connections=2, tries=2, pause_s=0, get=self)


@pytest.fixture
def portal(tmp_path):
    return FakePortal(tmp_path / "queries.txt")


def pull(spark, data, portal, dataset="solar_projects"):
    options = {"portal_url": PORTAL_URL, "table_id": "abcd-1234", "page_size": 2}
    return pull_table(spark, data.path, portal.client(), dataset=dataset, **options)


@pytest.mark.parametrize("n_rows", [0, 4, 5])
def test_fetches_each_page_once_and_casts_to_declared_types(spark, portal, n_rows):
    portal.n_rows = n_rows
    extract = Extract(
        PORTAL_URL, "abcd-1234", where="county LIKE '%s & é'", page_size=2
    )
    df = read_portal_table(spark, extract, portal.client())
    assert df.columns == list(TYPES)
    expected = [
        (float(n), datetime(2020, 1, 2), "Kings", 1000.0) for n in range(n_rows)
    ]
    assert_same_rows(df.collect(), expected)
    assert len(set(portal.queries())) == len(portal.queries())
    assert all("WHERE county LIKE '%s & é'" in query for query in portal.queries())


def test_retries_only_the_failed_page(spark, portal, out_dir):
    portal.bad_tries = 1
    extract = Extract(PORTAL_URL, "abcd-1234", page_size=2)
    responses_df = fetch_pages(spark, extract, portal.client(), portal.n_rows)
    assert [row.page_no for row in sorted(responses_df.collect())] == [0, 1, 2, 1]
    assert portal_typed_records(
        spark, "unused", out_dir, responses_df
    ).count() == 5 * len(TYPES)


def test_http_error_includes_status_without_leaking_token(spark, portal):
    client = HttpClient("wrong-token", tries=1, get=portal)
    with pytest.raises(IncompleteExtractError, match="403") as exc_info:
        read_portal_table(spark, Extract(PORTAL_URL, "abcd-1234"), client)
    assert "wrong-token" not in f"{exc_info.value} {client}"


def test_downstream_job_reads_latest_pull(spark, data, portal):
    pull(spark, data, portal)
    portal.n_rows = 3
    pull(spark, data, portal)
    assert solar_by_year(spark, data.path).collect() == [(2020, 3.0)]
    log_df = read_table(spark, data.path, "portal_pages").select(
        "response_id", "extract_id"
    )
    assert sorted(log_df.collect()) == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2)]
    assert read_table(spark, data.path, "dataset_metadata").count() == 1


def test_incomplete_pull_preserves_table_and_logs_missing_pages(spark, data, portal):
    pull(spark, data, portal)
    portal.bad_tries = 99
    with pytest.raises(IncompleteExtractError, match="3 of 5 rows"):
        pull(spark, data, portal)
    assert read_table(spark, data.path, "solar_projects").count() == 5
    pages_to_refetch = portal_refetch_list(spark, data.path).collect()
    assert pages_to_refetch == [(2, "solar_projects", 1, 2, 200, "bad_body")]


def test_pull_raises_when_portal_caps_page_size(spark, data, portal):
    portal.page_cap = 1
    with pytest.raises(IncompleteExtractError, match="3 of 5 rows"):
        pull(spark, data, portal)


def test_missing_columns_raise_if_published_and_warn_otherwise(
    spark, data, portal, caplog
):
    pull(spark, data, portal)
    assert "lacks zip, developer" in caplog.text
    with pytest.raises(
        IncompleteExtractError, match="lacks vin, record_type, fuel_type"
    ):
        pull(spark, data, portal, "vehicles")


def test_pull_appends_to_single_file_fetch_log(spark, data, portal, sample_dir):
    data.root.mkdir()
    shutil.copyfile(
        f"{sample_dir}/portal_pages.parquet", data.root / "portal_pages.parquet"
    )
    pull(spark, data, portal)
    before, after = (
        read_table(spark, d, "portal_pages").count() for d in (sample_dir, data.path)
    )
    assert after == before + 3


def test_stream_resets_after_new_pull(spark, data, portal, out_dir):
    for n_rows in (5, 3):
        portal.n_rows = n_rows
        pull(spark, data, portal)
        assert (
            stream_solar_by_month(spark, data.path, out_dir).first().n_projects
            == n_rows
        )


def test_pull_all_tables_isolates_failures(spark, data, portal):
    portal.table_id = PORTAL_TABLES["solar_projects"][1]
    client = HttpClient(TOKEN, connections=1, tries=1, get=portal)
    urls = dict.fromkeys(["city_url", "state_url", "air_url"], PORTAL_URL)
    counts = dict(pull_all_tables(spark, data.path, client, **urls).collect())
    assert counts == dict.fromkeys([*PORTAL_TABLES, "air_values"]) | {
        "solar_projects": 5
    }


def test_air_pull_loads_valid_json_and_preserves_tables_on_invalid_layout(
    spark, data, tmp_path
):
    columns = {
        "MeasureID": [1425],
        "GeoType": ["CD"],
        "GeoID": [101],
        "TimePeriodID": [4],
    }
    measure = {
        "MeasureID": 1425,
        "MeasureName": "Dust",
        "DisplayType": "ppb",
        "Other": 1,
    }
    documents = {
        "data/2023.json": columns | {"Value": [7.5]},
        "metadata/TimePeriods.json": [
            {"TimePeriodID": 4, "TimeType": "year", "TimePeriod": 2023}
        ],
        "metadata/metadata.json": [{"Measures": [measure]}, {"Measures": None}],
    }
    for name, document in documents.items():
        (tmp_path / "site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "site" / name).write_text(json.dumps(document))
    base_url = (tmp_path / "site").as_uri()
    client = HttpClient(connections=1)
    pull_air_tables(spark, data.path, client, base_url=base_url, indicator_ids=[2023])
    published = air_quality_latest(spark, data.path).collect()
    assert published == [("PM25", 101, "2023", 7.5, "ppb", "Dust", True)]

    (tmp_path / "site/data/2023.json").write_text('{"error": "moved"}')
    (tmp_path / "site/metadata/TimePeriods.json").write_text("[]")
    with pytest.raises(Exception, match="expected layout"):
        pull_air_tables(
            spark, data.path, client, base_url=base_url, indicator_ids=[2023]
        )
    assert air_quality_latest(spark, data.path).collect() == published


def test_http_error_returns_response_even_if_body_read_times_out(monkeypatch):
    class TimeoutBody(io.BytesIO):
        def read(self):
            raise TimeoutError("timed out")

    bodies = [io.BytesIO(b"busy"), TimeoutBody()]

    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, 503, "busy", Message(), bodies.pop(0))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get(PORTAL_URL, {}, 1) == HttpResponse(503, body="busy")
    assert http_get(PORTAL_URL, {}, 1) == HttpResponse(
        NO_RESPONSE_STATUS, body="timed out"
    )


def test_unreachable_url_returns_no_response_status(tmp_path):
    assert http_get((tmp_path / "absent").as_uri(), {}, 1).status == NO_RESPONSE_STATUS
