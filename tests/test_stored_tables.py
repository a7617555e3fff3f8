"""Test jobs that persist tables: out-of-order merges, idempotent replays and quarantined rows."""

from datetime import date, datetime
from pathlib import Path

import pytest

from greentally.plans.emissions.analysis import emissions_tidy_table
from greentally.plans.portal.audit import extract_size_warnings
from greentally.plans.portal.records import air_json_tables, portal_typed_records
from greentally.plans.solar.feed import portal_solar_landing, solar_projects_upsert
from greentally.plans.solar.sql import SOLAR_PROJECTS_UPSERT
from greentally.plans.vehicles.register import (
    open_register_table,
    vehicle_register_merge,
)
from greentally.plans.vehicles.sql import VEHICLE_REGISTER_MERGE
from greentally.plans.waste.restatements import (
    diversion_restatements,
    merge_reports,
    compute_restatements,
)
from greentally.plans.waste.screening import tonnage_quarantine
from greentally.plans.waste.sql import DIVERSION_RESTATEMENTS
from greentally.plans.waste.tonnage import read_reports
from greentally.sources.tables import read_table
from greentally.views.portal import dataset_as_declared
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import report, make_response


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (solar_projects_upsert, SOLAR_PROJECTS_UPSERT),
        (vehicle_register_merge, VEHICLE_REGISTER_MERGE),
    ],
    ids=["solar", "vehicles"],
)
def test_merge_is_idempotent_across_batch_counts(spark, odd_dir, out_dir, job, sql):
    job(spark, odd_dir, out_dir, batches=3)
    assert_matches_sql(job(spark, odd_dir, out_dir, batches=1), sql, odd_dir)


def test_solar_upsert_inserts_updates_and_ignores_stale_records(spark, data, out_dir):
    first_batch = [
        {"project_id": n, "updated_at": "2020-01-01", "county": "old"} for n in "123"
    ]
    data.write("portal_pages", [make_response(1, first_batch)])
    solar_projects_upsert(spark, data.path, out_dir)
    second_batch = [
        {"project_id": "1.0", "updated_at": "2021-01-01"},
        {"project_id": "2", "updated_at": "2019-01-01", "county": "stale"},
        {"project_id": "4", "county": "new"},
        {"project_id": "?", "county": "nameless"},
    ]
    data.write("portal_pages", [make_response(2, second_batch)])
    current_df = solar_projects_upsert(spark, data.path, out_dir).select(
        "project_id", "county"
    )
    assert dict(current_df.collect()) == {1: None, 2: "old", 3: "old", 4: "new"}
    rejected_df = spark.read.parquet(f"{out_dir}/solar_projects/rejected")
    assert [row.county for row in rejected_df.collect()] == ["nameless"]


def test_late_registration_only_updates_first_valid_date(spark, data, out_dir):
    data.write(
        "vehicles", [{"vin": "1", "county": "new", "reg_valid_date": date(2024, 1, 1)}]
    )
    vehicle_register_merge(spark, data.path, out_dir)
    late = {"vin": "1", "county": "old", "reg_valid_date": date(2020, 1, 1)}
    data.write("vehicles", [late, {"county": "nameless"}])
    vehicle_register_merge(spark, data.path, out_dir)
    (row,) = open_register_table(spark, out_dir).read().collect()
    assert (row.county, row.first_valid_date) == ("new", date(2020, 1, 1))
    assert (
        spark.read.parquet(f"{out_dir}/vehicle_register/rejected").first().county
        == "nameless"
    )


def test_replayed_batch_of_late_reports_is_counted_once(spark, data, out_dir):
    base_report = {"month": "2020 / 01", "borough": "North", "refusetonscollected": 3.0}
    on_time = base_report | {
        "papertonscollected": 1.0,
        "reported_at": datetime(2020, 7, 31),
    }
    late = base_report | {
        "papertonscollected": 3.0,
        "reported_at": datetime(2020, 8, 1),
    }
    data.write("tonnage", [on_time])
    merge_reports(read_reports(spark, data.path), out_dir, "july")
    data.write("tonnage", [late])
    for _ in range(2):
        totals = merge_reports(read_reports(spark, data.path), out_dir, "august")
        assert compute_restatements(totals).collect() == [
            (2020, "North", 0.25, 0.4, 1, 6.0)
        ]


def test_late_batches_accumulate_and_preserve_original_rate(spark, data, out_dir):
    on_time = report("2020 / 01") | {"reported_at": datetime(2020, 2, 1)}
    late = report("2020 / 01", refuse=0.0, paper=50.0)
    data.write("tonnage", [on_time])
    diversion_restatements(spark, data.path, out_dir)
    data.write("tonnage", [late])
    for batch_id in ("", "september", "september"):
        merged_rows = diversion_restatements(
            spark, data.path, out_dir, batch=batch_id
        ).collect()
    data.write("tonnage", [on_time, late, late])
    assert merged_rows == diversion_restatements(spark, data.path).collect()
    assert merged_rows == [(2020, "North", 0.2, 0.6, 2, 100.0)]


def test_rejected_rows_persist_across_runs_without_duplicates(spark, data, out_dir):
    for county in ("first", "second", "second"):
        data.write("vehicles", [{"county": county}])
        vehicle_register_merge(spark, data.path, out_dir)
    rejected_rows = spark.read.parquet(f"{out_dir}/vehicle_register/rejected").collect()
    assert sorted(row.county for row in rejected_rows) == ["first", "second"]


def test_landing_preserves_precision_of_unquoted_json_numbers(spark, data):
    body = '[{"project_id":9007199254740993.0, "county":1.50}, {"project_id":1.0000000000000001}]'
    data.write("portal_pages", [make_response(1, body)])
    landed_df = portal_solar_landing(spark, data.path).select(
        "project_id", "county", "n_junk"
    )
    assert_same_rows(
        landed_df.collect(), [(9007199254740993, "1.50", 0), (None, None, 1)]
    )


def test_restatements_are_idempotent(spark, odd_dir, out_dir):
    diversion_restatements(spark, odd_dir, out_dir)
    rerun_df = diversion_restatements(spark, odd_dir, out_dir)
    assert_matches_sql(rerun_df, DIVERSION_RESTATEMENTS, odd_dir)


def test_clean_and_quarantine_tables_preserve_all_input_rows(spark, odd_dir, out_dir):
    for _ in range(2):
        tonnage_quarantine(spark, odd_dir, out_dir)
    clean_rows, quarantined_rows = (
        spark.read.parquet(f"{out_dir}/screened_tonnage/table={name}")
        .drop("verdict")
        .collect()
        for name in ("clean", "quarantine")
    )
    assert len(set(clean_rows)) == len(clean_rows) > 0
    assert_same_rows(
        clean_rows + quarantined_rows, read_table(spark, odd_dir, "tonnage").collect()
    )


def test_tidy_emissions_have_one_partition_per_year_in_current_schema(
    spark, sample_dir, odd_dir, out_dir
):
    emissions_tidy_table(spark, sample_dir, out_dir)
    emissions_tidy_table(spark, odd_dir, out_dir)
    partitions = sorted(
        path.name for path in Path(out_dir, "emissions_tidy_table").glob("year=*")
    )
    assert partitions == ["year=2005", "year=2012", "year=2025"]


@pytest.mark.parametrize(
    ("job", "dataset", "folder"),
    [
        (portal_solar_landing, "solar_projects", "solar_landing/rejected"),
        (portal_typed_records, "chargers", "rejected_responses"),
        (air_json_tables, "air_1", "rejected_air_documents"),
    ],
)
def test_failed_and_truncated_responses_are_rejected(
    spark, data, out_dir, job, dataset, folder
):
    responses = [
        make_response(1, [{"a": "1"}]),
        make_response(2, '[{"a'),
        make_response(3, [], status=500),
    ]
    data.write("portal_pages", [row | {"dataset": dataset} for row in responses])
    assert job(spark, data.path, out_dir).count() == 1
    rejected_df = spark.read.parquet(f"{out_dir}/{folder}").select(
        "response_id", "problem"
    )
    assert dict(rejected_df.collect()) == {2: "bad_body", 3: "http_error"}


def test_untyped_pages_log_warning_and_default_to_strings(spark, data, caplog):
    data.write("portal_pages", [make_response(1, [{"b": "1", "a": "2"}, {"a": "2"}])])
    rows = portal_typed_records(spark, data.path).collect()
    assert {row.text_value for row in rows} == {"1", "2"}
    assert "1 responses declare no types" in caplog.text
    dataset_df = dataset_as_declared(spark, data.path, dataset="solar_projects")
    assert dataset_df.dtypes[3:] == [("a", "string"), ("b", "string")]


def test_dataset_schema_uses_latest_complete_headers(spark, data):
    def make_typed_page(response_id, types):
        record = {"n": "1", "at.utc": "2020-01-01", "extra": "x"}
        return make_response(
            response_id, [record], fields_header='["n", "at.utc"]', types_header=types
        )

    headers = ['["text", "text"]', '["number", "fixed_timestamp"]', '["text"]', None]
    data.write(
        "portal_pages",
        [make_typed_page(idx, header) for idx, header in enumerate(headers)],
    )
    rows = dataset_as_declared(spark, data.path, dataset="solar_projects").collect()
    assert_same_rows(rows, [(idx, 0, 0, 1.0, datetime(2020, 1, 1)) for idx in range(4)])


def test_size_warnings_flag_only_empty_and_truncated_extracts(spark, data):
    data.updated("solar_projects", None)
    data.write(
        "portal_pages",
        [make_response(size, [{}] * size) for size in (0, 999, 1000, 1001)],
    )
    warnings_df = extract_size_warnings(spark, data.path).select("n_records", "warning")
    assert dict(warnings_df.collect()) == {
        0: "empty",
        999: "none",
        1000: "truncated",
        1001: "none",
    }
