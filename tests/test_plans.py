"""Test the physical plan properties that jobs need to scale to much larger tables."""

import re

import pytest
from pyspark.sql import functions as F

from greentally.catalog import JOBS
from greentally.operators.joins import join_null_safe
from tests.comparing import get_physical_plan


def get_scanned_columns(plan: str, table: str) -> set[str]:
    scans = re.findall(rf"{table}\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for scan in scans for field in scan.split(",")}


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(JOBS["vehicle_fuel_conflicts"](spark, sample_dir))
    assert "EqualTo(record_type,VEH)" in plan and "In(county" in plan
    expected_columns = {"vin", "record_type", "county", "fuel_type", "reg_valid_date"}
    assert get_scanned_columns(plan, "vehicles") == expected_columns


def test_emissions_change_scans_only_two_year_columns(spark, sample_dir):
    plan = get_physical_plan(JOBS["transport_emissions_change"](spark, sample_dir))
    assert (
        sum(
            name.startswith("cy_")
            for name in get_scanned_columns(plan, "ghg_inventory")
        )
        == 2
    )


def test_schema_drift_does_not_scan_body_column(spark, sample_dir):
    columns = get_scanned_columns(
        get_physical_plan(JOBS["portal_schema_drift"](spark, sample_dir)),
        "portal_pages",
    )
    assert "fields_header" in columns and "body" not in columns


@pytest.mark.parametrize(
    "name, routes", [("portal_raw_records", 2), ("extract_size_warnings", 1)]
)
def test_body_is_parsed_once_per_plan_branch(spark, sample_dir, name, routes):
    assert (
        get_physical_plan(JOBS[name](spark, sample_dir)).count("from_json(") == routes
    )


@pytest.mark.parametrize(
    "name", ["portal_typed_records", "portal_raw_records", "air_json_tables"]
)
def test_pages_with_one_successful_attempt_are_not_shuffled(spark, sample_dir, name):
    plan_tree = get_physical_plan(JOBS[name](spark, sample_dir)).partition("\n\n")[0]
    unshuffled_plan, _, retry_plan = plan_tree.partition("- Exchange")
    assert (
        "BroadcastHashJoin LeftAnti" in unshuffled_plan and "LeftAnti" not in retry_plan
    )
    assert "BroadcastHashJoin LeftSemi" in retry_plan and "- Exchange" not in retry_plan


@pytest.mark.parametrize(
    "name",
    [
        "air_failure_samples",
        "best_filing_ever",
        "building_grade_trend",
        "building_map_sample",
        "building_retrofit_targets",
        "portal_raw_records",
    ],
)
def test_rows_per_key_are_limited_before_the_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


def test_newest_registrations_avoid_global_sort(spark, sample_dir):
    plan = get_physical_plan(JOBS["newest_ev_registrations"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10**6, True), (10, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, sample_dir, configure, monkeypatch, max_bytes, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("greentally.sources.tables.MAX_LOOKUP_BYTES", max_bytes)
    plan = get_physical_plan(JOBS["air_pollutants_wide"](spark, sample_dir))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_full_refresh_spark_job_count_is_bounded(spark, sample_dir, out_dir):
    sc = spark.sparkContext
    sc.setJobGroup("refresh", "a full refresh")
    try:
        assert (
            len(JOBS["refresh_all_indicators"](spark, sample_dir, out_dir).collect())
            == 10
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 10 < len(sc.statusTracker().getJobIdsForGroup("refresh")) <= 70


def test_bounding_box_query_avoids_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["buildings_within_box"](spark, sample_dir))
    assert "Exchange" not in plan and "GreaterThanOrEqual(latitude" in plan


def test_aqe_splits_skewed_partition_when_joining_group_counts(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    df = spark.range(200_000, numPartitions=8).withColumn("key", key)
    joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"])
    summary = joined_df.agg(F.sum("id"), F.max("count"))
    assert summary.collect()[0][1] == 133_334
    assert "skew=true" in get_physical_plan(summary)
