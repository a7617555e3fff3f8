"""Boundary values for each job, which sample and random tables rarely cover."""

from datetime import date

import pytest

from greentally.catalog import JOBS
from greentally.plans.vehicles.electric_model import fit_electric_model
from tests.comparing import assert_same_rows
from tests.tables import make_air_value, make_reading, report, make_response


@pytest.mark.parametrize(
    ("text", "published"), [("-0.1", False), ("0", True), ("99999.9", True)]
)
def test_yearly_indicator_allows_zero(spark, data, text, published):
    data.updated("agency_indicators", "2022-01-01")
    data.write("agency_indicators", [make_reading(1, 2020, text)])
    assert JOBS["yearly_indicator"](spark, data.path).first().published == published


def test_reconciliation_tolerance_is_inclusive(spark, data):
    date_field = {"valuedate": date(2019, 7, 1)}
    data.write(
        "agency_indicators",
        [make_reading(1, 2020, text) | date_field for text in ("0.005", "0.006")],
    )
    assert (
        JOBS["indicator_ytd_reconciliation"](spark, data.path).first().n_mismatches == 1
    )


def test_diversion_rate_of_100_percent_fails_validation(spark, data):
    data.updated("tonnage", "2019-06-30")
    data.write("tonnage", [report("2016 / 07", refuse=0.0)])
    assert JOBS["waste_diversion_rate"](spark, data.path).collect() == [
        (2017, "North", 1.0, False)
    ]


def test_district_missing_a_comparison_year_is_not_ranked(spark, data):
    data.updated("tonnage", "2020-07-01")
    months = {1: "2016 / 07", 2: "2018 / 01"}
    data.write(
        "tonnage", [report(month) | {"district_id": d} for d, month in months.items()]
    )
    ranked = JOBS["district_diversion_change"](spark, data.path).collect()
    assert ranked == [(1, 0.2, None, None, None)]


def test_home_borough_ignores_null_names(spark, data):
    reports = [
        report("2016 / 07", name) | {"district_id": 1} for name in ("North", None, None)
    ]
    data.write("tonnage", reports)
    repaired = JOBS["home_borough_diversion_rate"](spark, data.path).collect()
    assert repaired == [(2017, "North", 0.2, 2)]


def test_outliers_require_positive_median_and_out_of_bounds_ratio(spark, data):
    tons = {
        1: [4.0, 5.0, 10.0, 20.0, 21.0, None],
        2: [-1.0, -1.0, 50.0],
        3: [0.0, 0.0, 50.0],
    }
    reports = [
        report(f"2020 / {month}", refuse=refuse) | {"district_id": district}
        for district, amounts in tons.items()
        for month, refuse in enumerate(amounts, start=1)
    ]
    data.write("tonnage", reports)
    outliers = JOBS["tonnage_outliers"](spark, data.path).select("district_id", "tons")
    assert_same_rows(outliers.collect(), [(1, 4.0), (1, 21.0)])


def test_forecast_ignores_holdout_year_and_null_refuse_months(spark, data):
    refuse = {2020: 100.0, 2021: 100.0, 2022: 900.0, 2023: None}
    reports = [
        report(f"{year} / {month}", refuse=tons) | {"district_id": 1}
        for year, tons in refuse.items()
        for month in range(1, 13)
    ]
    data.write("tonnage", [*reports, reports[35] | {"refusetonscollected": -899.0}])
    rows = sorted(JOBS["refuse_forecast"](spark, data.path).collect())
    assert [row[2:] for row in rows] == [(900, 100)] * 11 + [(1, 100)]


@pytest.mark.parametrize(
    ("small", "schools", "published"),
    [(0, 0, True), (4_999_999, 9_999, True), (5_000_000, 1, False), (1, 10_000, False)],
)
def test_organics_count_range_includes_zero_and_excludes_cap(
    spark, data, small, schools, published
):
    counts = {"number_of_1_9_unit_buildings": small, "number_of_schools": schools}
    data.write("organics", [counts | {"number_of_10_unit_buildings": 10**9}])
    assert (
        JOBS["organics_participation"](spark, data.path).first().published == published
    )


def test_fuel_total_minimum_is_inclusive(spark, data):
    base_row = {
        "sectors_sector": "Stationary Energy",
        "inventory_type": "GPC",
        "category_label": "All",
    }
    totals = {"Steam": 10_000.0, "Coal": 9_999.0}
    rows = [
        base_row | {"source_label": s, "cy_2025_tco2e_100_yr_gwp": t}
        for s, t in totals.items()
    ]
    data.write("ghg_inventory", rows)
    checks = JOBS["emissions_publish"](spark, data.path).collect()
    assert ("building_fuel", 2, 1, False, False) in checks


def test_first_solar_goal_year_is_included_once_complete(spark, data):
    data.updated("solar_projects", "2015-01-01")
    data.write("solar_projects", [])
    rows = JOBS["solar_cumulative_by_county"](spark, data.path).collect()
    assert [row[1:] for row in rows] == [(2014, 0, 0, 0)] * 5


def test_scorecard_excludes_missing_value_sentinels(spark, data):
    data.write("tonnage", [{"district_id": 1}])
    data.write("building_scores", [])
    data.write("chargers", [])
    data.write(
        "air_periods",
        [{"time_period_id": 1, "time_type": "year", "time_period": "2023"}],
    )
    data.write(
        "air_values",
        [make_air_value((2023, 1425), 1, value) for value in (8.0, -999.0)],
    )
    assert JOBS["district_scorecard"](spark, data.path).collect() == [
        (1, None, None, 8.0, 0)
    ]


def test_registration_ties_are_broken_by_newest_model_year(spark, data):
    electric = {"record_type": "VEH", "fuel_type": "ELECTRIC"}
    data.write(
        "vehicles", [electric | {"model_year": year} for year in (2020, None, 2024)]
    )
    rows = sorted(JOBS["newest_ev_registrations"](spark, data.path).collect())
    assert [row.model_year for row in rows] == [2024, 2020, None]


def test_numeric_make_is_not_treated_as_model_year(spark):
    feature_schema = "make string, model_year int, body_type string, unladen_weight int"
    schema = f"{feature_schema}, is_electric boolean"
    rows = [("3000", 2020, None, None, True), ("Other", 2020, None, None, False)]
    model = fit_electric_model(spark.createDataFrame(rows, schema))
    assert model.newest_model_year == 2020
    unseen_df = spark.createDataFrame([("2020", 3000, None, None, None)], schema)
    assert [row.p_electric for row in model.estimate(unseen_df).collect()] == [0.5]


def test_dataset_schema_comes_only_from_successful_pages(spark, data, caplog):
    numeric_headers = {"fields_header": '["n"]', "types_header": '["number"]'}
    responses = [
        make_response(1, [{"n": "1"}], **numeric_headers),
        make_response(2, [], fields_header="[]", types_header="[]"),
        make_response(
            3, [], status=500, fields_header='["error"]', types_header='["text"]'
        ),
        make_response(4, [], status=500),
        make_response(5, []),
    ]
    data.write("portal_pages", responses)
    df = JOBS["dataset_as_declared"](spark, data.path, dataset="solar_projects")
    assert df.dtypes[3:] == [("n", "double")]
    JOBS["portal_typed_records"](spark, data.path)
    assert "1 responses declare no types" in caplog.text
