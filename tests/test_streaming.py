"""Test streaming jobs for mid-batch failure recovery and incremental file ingestion."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from greentally.catalog import JOB_GROUPS
from greentally.sinks.merged_table import MergedTable
from greentally.sources.responses import latest_pages
from greentally.streaming import sql
from greentally.streaming.follow import Pace
from greentally.streaming.totals import (
    stream_air_latest,
    stream_diversion_rate,
    stream_vehicle_fuel_counts,
)
from greentally.streaming.upserts import stream_portal_landing
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_edge_case_tables
from tests.tables import make_response

ONE_FILE_PER_TRIGGER = Pace(max_files=1)


def stop_in_second_batch(monkeypatch, fail_after_merge: bool):
    original_merge = MergedTable.merge

    def failing_merge(table, changes, batch_id):
        if batch_id != "1" or fail_after_merge:
            original_merge(table, changes, batch_id)
        if batch_id == "1":
            raise OSError("power cut")

    monkeypatch.setattr(MergedTable, "merge", failing_merge)


@pytest.mark.parametrize("job", JOB_GROUPS["streams"])
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, data, out_dir, monkeypatch, job
):
    write_edge_case_tables(data, seed=3, n_files=3)
    for fail_after_merge in (False, True):
        with monkeypatch.context() as patch:
            stop_in_second_batch(patch, fail_after_merge)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, data.path, out_dir, pace=ONE_FILE_PER_TRIGGER)
    result_df = job(spark, data.path, out_dir, pace=ONE_FILE_PER_TRIGGER)
    assert_matches_sql(result_df, getattr(sql, job.__name__.upper()), data.path)


def test_vehicles_are_deduplicated_across_runs(spark, data, out_dir):
    def ingest_and_count(*vins):
        base_record = {"record_type": "VEH", "county": "KINGS", "fuel_type": "GAS"}
        data.append("vehicles", [base_record | {"vin": vin} for vin in vins])
        return (
            stream_vehicle_fuel_counts(spark, data.path, out_dir).first().vehicle_count
        )

    assert [
        ingest_and_count("a", "a", "b"),
        ingest_and_count("b", "c"),
        ingest_and_count("a"),
    ] == [2, 3, 3]


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, odd_dir, out_dir
):
    original_conf = spark.conf.getAll
    stream_vehicle_fuel_counts(spark, odd_dir, out_dir)
    offset_file = Path(
        out_dir, "stream_vehicle_fuel_counts", "checkpoint", "offsets", "0"
    )
    assert "RocksDB" in offset_file.read_text()
    assert spark.conf.getAll == original_conf


def test_processing_time_trigger_ingests_files_until_stopped(spark, data, out_dir):
    data.append("tonnage", [{"month": "2020 / 01"}])
    with ThreadPoolExecutor() as pool:
        trigger = Pace(every="100 milliseconds")
        future = pool.submit(
            stream_diversion_rate, spark, data.path, out_dir, pace=trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data.append("tonnage", [{"month": "2020 / 02"}])
            while not list(Path(out_dir).glob("*/table/*-1")):
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().n_rows == 2


def test_single_file_is_split_into_micro_batches(spark, sample_dir, out_dir):
    stream_diversion_rate(spark, sample_dir, out_dir, pace=Pace(batches=4))
    rerun_df = stream_diversion_rate(spark, sample_dir, out_dir)
    parts = sorted(Path(out_dir, "stream_diversion_rate", "table").glob("0*"))
    assert [int(part.name.partition("-")[0]) for part in parts] == [3, 4]
    assert_matches_sql(rerun_df, sql.STREAM_DIVERSION_RATE, sample_dir)


def test_new_file_with_old_modification_time_is_processed(spark, data, out_dir):
    data.append("tonnage", [{"month": "2020 / 01"}])
    stream_diversion_rate(spark, data.path, out_dir)
    data.append("tonnage", [{"month": "2020 / 02"}])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(data.root / "tonnage.parquet/part-1.parquet", (one_year_ago, one_year_ago))
    assert stream_diversion_rate(spark, data.path, out_dir).first().n_rows == 2


def test_empty_source_directory_returns_no_rows(spark, data):
    (data.root / "tonnage.parquet").mkdir(parents=True)
    assert stream_diversion_rate(spark, data.path).collect() == []


def test_invalid_months_are_rejected(spark, data, out_dir):
    data.append("tonnage", [{"month": "2020 / 01"}, {"month": "January"}])
    data.append("tonnage", [{"month": None}])
    stream_diversion_rate(spark, data.path, out_dir)
    rejected_df = spark.read.parquet(f"{out_dir}/stream_diversion_rate/rejected")
    assert {row.month for row in rejected_df.collect()} == {"January", None}


def test_air_values_are_included_once_matching_period_arrives(spark, data, out_dir):
    record = {
        "indicator_id": 2023,
        "measure_id": 1425,
        "geo_type": "CD",
        "time_period_id": 1,
    }
    data.write("air_periods", [])
    data.append("air_values", [record])
    assert stream_air_latest(spark, data.path, out_dir).collect() == []
    data.write(
        "air_periods",
        [{"time_period_id": 1, "time_type": "year", "time_period": "2024"}],
    )
    data.append("air_values", [record | {"value": 5.0}])
    rows = stream_air_latest(spark, data.path, out_dir).collect()
    assert rows == [("PM25", 1, "2024", 2, 1, False, True)]


def test_portal_landing_keeps_latest_valid_response_per_page(spark, data, out_dir):
    for response_id, body in [
        (2, '[{"a": "1"}]'),
        (3, '[{"a": "2"}]'),
        (1, "[]"),
        (4, '[{"a'),
    ]:
        data.append("portal_pages", [make_response(response_id, body, extract_id=7)])
    stream_portal_landing(spark, data.path, out_dir, pace=ONE_FILE_PER_TRIGGER)
    job_dir = f"{out_dir}/stream_portal_landing"
    stored_df = MergedTable(spark, f"{job_dir}/table", latest_pages).read()
    assert [(row.response_id, row.body) for row in stored_df.collect()] == [
        (3, '[{"a": "2"}]')
    ]
    assert [
        row.response_id for row in spark.read.parquet(f"{job_dir}/rejected").collect()
    ] == [4]
