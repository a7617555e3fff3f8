"""Compare every SQL-expressible job and view with DuckDB on sample, edge-case and empty tables."""

import importlib

import pytest

from greentally.catalog import JOBS, JOB_GROUPS
from tests.comparing import assert_matches_sql

# Tested in their own modules, against brute force, known answers or held-out data.
WITHOUT_SQL = {
    "approx_building_eui_quantiles",
    "approx_vehicle_counts",
    "building_map_sample",
    "building_score_estimates",
    "charger_siting_centers",
    "dashboard_files",
    "dataset_as_declared",
    "pull_air_tables",
    "pull_all_tables",
    "pull_table",
    "query_table",
    "refuse_forecast",
    "solar_goal_outlook",
    "vehicle_electric_estimates",
}
WITH_SQL = [name for name in JOBS if name not in WITHOUT_SQL]


def get_reference_sql(job_name: str) -> str:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper())


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in WITH_SQL if JOBS[name] not in JOB_GROUPS["views"]]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), get_reference_sql(name), empty_dir)
