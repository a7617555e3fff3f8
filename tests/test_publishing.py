"""End-to-end publishing tests, including that invalid data never overwrites valid output."""

import logging
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from greentally.plans.agencies import yearly
from greentally.plans.air.latest import air_csv_republish, air_quality_latest
from greentally.plans.buildings.grades import building_score_points
from greentally.plans.chargers.network import charger_points
from greentally.plans.citywide.refresh import refresh_all_indicators
from greentally.plans.emissions.results import emissions_publish
from greentally.plans.solar.capacity import (
    solar_cumulative_by_county,
    solar_goal_progress,
)
from greentally.plans.vehicles.fuel import ev_stock_by_year, vehicle_fuel_shares
from greentally.plans.waste.diversion import (
    district_diversion_change,
    waste_diversion_rate,
)
from greentally.sinks.publish import CsvOutput, Files
from tests.comparing import assert_same_rows
from tests.odd_tables import write_edge_case_tables
from tests.tables import (
    make_air_value,
    read_csv_rows,
    read_geojson_features,
    make_reading,
    report,
)


def read_published_files(directory):
    """Return file contents keyed by path, excluding the `_rejected` reports."""
    paths = (
        path for path in Path(directory).rglob("*") if "_rejected" not in path.parts
    )
    return {path: path.read_bytes() for path in paths if path.is_file()}


def test_diversion_rate_is_published_sorted_for_complete_years(spark, data, out_dir):
    data.updated("tonnage", "2019-06-30")
    months = ["2018 / 07", "2018 / 6", "2016 / 07", "2016 / 06"]
    data.write("tonnage", [*map(report, months), report("2017 / 01", None, 50.0, 50.0)])
    assert all(
        row.published
        for row in waste_diversion_rate(spark, data.path, out_dir).collect()
    )
    assert read_csv_rows(out_dir, "waste_diversion_rate") == [
        {"fy": "2017", "borough": "North", "diversion_rate": "0.2"},
        {"fy": "2017", "borough": "", "diversion_rate": "0.5"},
        {"fy": "2018", "borough": "North", "diversion_rate": "0.2"},
    ]


@pytest.mark.parametrize(
    "bad_reports",
    [
        [report("2016 / 07"), report("July")],
        [report("2016 / 07"), report(None)],
        [report("2016 / 07", paper=0.0)],
        [report("2016 / 07", refuse=0.0, paper=0.0)],
        [],
    ],
)
def test_invalid_tonnage_preserves_previous_output(
    spark, data, out_dir, caplog, bad_reports
):
    data.updated("tonnage", "2019-06-30")
    data.write("tonnage", [report("2016 / 08")])
    waste_diversion_rate(spark, data.path, out_dir)
    before = read_published_files(out_dir)
    data.write("tonnage", bad_reports)
    rows = waste_diversion_rate(spark, data.path, out_dir).collect()
    assert [row.published for row in rows] == [False] * bool(bad_reports)
    assert read_published_files(out_dir) == before
    assert "Last rows of waste_diversion_rate" in caplog.text


def test_diversion_rate_is_null_when_tonnage_nets_to_zero(spark, data):
    data.updated("tonnage", "2019-06-30")
    tons = [(0.1, 0.2), (-0.1, None), (None, -0.2)]
    data.write("tonnage", [report("2016 / 07", "North", *pair) for pair in tons])
    assert waste_diversion_rate(spark, data.path).collect() == [
        (2017, "North", None, False)
    ]


def test_jobs_return_no_rows_when_update_timestamp_is_invalid(spark, data, out_dir):
    write_edge_case_tables(data, seed=2)
    data.updated("tonnage", "2025-02-30")
    for job in (
        waste_diversion_rate,
        yearly.lane_miles,
        yearly.fleet_size,
        solar_goal_progress,
    ):
        assert job(spark, data.path, out_dir).collect() == []
    for job in (
        district_diversion_change,
        ev_stock_by_year,
        solar_cumulative_by_county,
    ):
        assert job(spark, data.path).collect() == []
    assert not read_published_files(out_dir)


def test_validates_only_latest_year_of_series(spark, data, out_dir):
    data.updated("agency_indicators", "2017-07-01")
    readings = [
        (2016, "NA"),
        (2017, "9"),
        (2017, "40"),
        (2017, "30"),
        (2018, "1e9"),
        (None, "5"),
    ]
    data.write(
        "agency_indicators", [make_reading(12393, *reading) for reading in readings]
    )
    rows = yearly.parking_spaces(spark, data.path, out_dir).collect()
    assert_same_rows(rows, [(2016, None, True), (2017, 40.0, True)])
    assert [row["bike_parking_spaces"] for row in read_csv_rows(out_dir)] == [
        "",
        "40.0",
    ]
    assert (
        not yearly.parking_spaces(spark, data.path, out_dir, bounds=(0, 39))
        .first()
        .published
    )


def test_missing_protected_lane_miles_do_not_default_to_zero(spark, data, out_dir):
    data.updated("agency_indicators", "2017-07-01")
    total = {"id": 2851, "indicator": yearly.ALL_LANES_LABEL, "fiscalyear": 2017}
    data.write("agency_indicators", [total | {"acceptedvalue": 5.0}])
    rows = yearly.lane_miles(spark, data.path, out_dir).collect()
    assert_same_rows(
        rows, [(2017, "protected", None, False), (2017, "unprotected", None, False)]
    )


def test_indicators_are_validated_independently(spark, data, out_dir, caplog):
    data.updated("agency_indicators", "2022-01-01")
    data.write(
        "agency_indicators", [make_reading(series, 2019, "1") for series in (1, 2, 3)]
    )
    yearly.yearly_indicator(spark, data.path, out_dir)
    data.write(
        "agency_indicators",
        [make_reading(1, 2020, "2"), make_reading(2, 2020, "100000")],
    )
    yearly.yearly_indicator(spark, data.path, out_dir)
    published = [
        tuple(row.values()) for row in read_csv_rows(out_dir, "yearly_indicator")
    ]
    assert published == [
        ("1", "2020", "2.0"),
        ("2", "2019", "1.0"),
        ("3", "2019", "1.0"),
    ]
    assert "'id': 2" in caplog.text and "'id': 1" not in caplog.text
    assert yearly.yearly_indicator(spark, data.path, out_dir, ids=[2]).count() == 1


def test_reports_all_rejected_indicators_and_updates_named_file(spark, data, out_dir):
    options = Files({"yearly_indicator": "series.csv"}, {"id": "Code"})
    data.updated("agency_indicators", "2022-01-01")
    data.write("agency_indicators", [make_reading(0, 2019, "1")])
    yearly.yearly_indicator(spark, data.path, out_dir, files=options)
    data.write(
        "agency_indicators", [make_reading(n, 2020, str(n - 30)) for n in range(31)]
    )
    yearly.yearly_indicator(spark, data.path, out_dir, files=options)
    assert [row["Code"] for row in read_csv_rows(out_dir, "series.csv")] == ["0", "30"]
    rejected_df = spark.read.parquet(f"{out_dir}/_rejected/yearly_indicator")
    assert sorted(row.id for row in rejected_df.collect()) == list(range(30))


def test_counts_distinct_vehicles_per_fuel_group(spark, data, out_dir):
    fuels = [
        ("1", "GAS"),
        ("1", "DIESEL"),
        ("2", "GAS"),
        ("2", "ELECTRIC"),
        (None, "GAS"),
    ]
    base_row = {"record_type": "VEH", "county": "KINGS"}
    data.write(
        "vehicles", [base_row | {"vin": vin, "fuel_type": fuel} for vin, fuel in fuels]
    )
    rows = vehicle_fuel_shares(spark, data.path, out_dir).collect()
    assert_same_rows(
        rows, [("ELECTRIC", 1, 1 / 3, True), ("GAS_AND_DIESEL", 2, 2 / 3, True)]
    )


def test_building_layer_and_grade_shares_are_published_together(spark, data, out_dir):
    filing = {"property_id": 1, "report_year": 2024, "latitude": 1.0, "longitude": 2.0}
    data.write(
        "building_scores",
        [filing | {"energy_star_score": s} for s in ("100", "99", "9")],
    )
    assert (
        not building_score_points(spark, data.path, out_dir, grade_count_cap=1)
        .first()
        .published
    )
    assert not read_published_files(out_dir)
    assert (
        building_score_points(spark, data.path, out_dir, scores_as_text=True)
        .first()
        .score
        == 99
    )
    building_score_points(spark, data.path, out_dir)
    (feature,) = read_geojson_features(out_dir, "building_score_points")
    assert (feature["properties"]["score"], feature["geometry"]["coordinates"]) == (
        100,
        [2, 1],
    )
    shares = read_csv_rows(out_dir, "building_grade_shares")
    assert shares == [{"energy_rating": "A", "count": "1", "proportion": "1.0"}]


def test_empty_charger_result_preserves_previous_layer(spark, data, out_dir):
    data.write("chargers", [{"agency": "Parks", "latitude": 1.0}])
    assert charger_points(spark, data.path, out_dir).first()[-2:] == (None, None)
    before = read_published_files(out_dir)
    data.write("chargers", [{"agency": "Parks", "longitude": 1.0}])
    assert charger_points(spark, data.path, out_dir).collect() == []
    assert read_published_files(out_dir) == before


def write_inventory(data, waste_tonnes):
    totals = {"Stationary Energy": 3e7, "Transportation": 1e7, "Waste": waste_tonnes}
    labels = {
        "inventory_type": "GPC",
        "category_label": "All",
        "source_label": "#4 fuel oil",
    }
    columns = ("cy_2005_tco2e_100_yr_gwp", "cy_2012_tco2e", "cy_2025_tco2e_100_yr_gwp")
    rows = [
        labels | {"sectors_sector": s} | dict.fromkeys(columns, t)
        for s, t in totals.items()
    ]
    data.write("ghg_inventory", rows)


def test_emissions_are_published_only_if_all_checks_pass(spark, data, out_dir):
    write_inventory(data, waste_tonnes=1e6)
    assert all(
        row.published for row in emissions_publish(spark, data.path, out_dir).collect()
    )
    assert len(list(Path(out_dir).glob("[a-z]*"))) == 4
    (change,) = read_csv_rows(out_dir, "transport_emissions_change")
    assert list(change) == ["category_label", "total_2005", "total_2025", "pct_change"]
    before = read_published_files(out_dir)
    write_inventory(data, waste_tonnes=1.0)
    checks = emissions_publish(spark, data.path, out_dir).collect()
    assert [row.rule for row in checks if not row.passed] == ["Waste"]
    assert read_published_files(out_dir) == before
    assert len(list(Path(out_dir).glob("_rejected/[a-z]*"))) == 4
    sectors = spark.read.parquet(f"{out_dir}/_rejected/emissions_by_sector").collect()
    assert len(sectors) == 9 and (2005, "Waste", 1.0) in sectors


def test_single_write_failure_publishes_no_outputs(spark, data, out_dir, monkeypatch):
    original_write = CsvOutput.write

    def fail_one_write(output, path, files):
        if output.name == "building_emissions_change":
            raise OSError("disk full")
        original_write(output, path, files)

    monkeypatch.setattr(CsvOutput, "write", fail_one_write)
    write_inventory(data, waste_tonnes=1e6)
    with pytest.raises(OSError, match="disk full"):
        emissions_publish(spark, data.path, out_dir)
    assert list(Path(out_dir).glob("[a-z]*")) == []


def test_solar_progress_cutoff_is_start_of_last_day(spark, data, out_dir):
    data.updated("solar_projects", "2025-01-01")
    timestamps = [
        datetime(2013, 5, 1),
        datetime(2024, 12, 31),
        datetime(2024, 12, 31, 12),
    ]
    project = {"county": "KINGS", "estimated_pv_system_size": 100_000.0}
    data.write(
        "solar_projects", [project | {"interconnection_date": ts} for ts in timestamps]
    )
    progress = solar_goal_progress(spark, data.path, out_dir).collect()
    assert progress == [(100, 900, 150, date(2024, 12, 31), "2025 - 2030", True)]
    assert read_csv_rows(out_dir, "solar_by_year")[-1] == {
        "year": "2024",
        "total_installed_mw": "200.0",
    }
    expected_run_rate = {"period": "2025 - 2030", "annual_needed_to_meet_goal": "150.0"}
    assert read_csv_rows(out_dir, "solar_goal_run_rate") == [expected_run_rate]
    data.updated("solar_projects", "2031-01-01")
    assert (
        solar_goal_progress(spark, data.path).first().annual_needed_to_meet_goal is None
    )


def test_solar_progress_is_published_when_goal_is_met_exactly(spark, data):
    data.updated("solar_projects", "2025-01-01")
    sizes = {2020: 103_100.0, 2021: 415_300.0, 2022: 481_600.0}
    projects = [
        {"county": "Bronx", "interconnection_date": datetime(year, 1, 1)}
        | {"estimated_pv_system_size": size}
        for year, size in sizes.items()
    ]
    data.write("solar_projects", projects)
    progress = solar_goal_progress(spark, data.path).first()
    assert (progress.remaining, progress.published) == (0, True)


@pytest.fixture
def air(data):
    labels = {9: "2022", 3: "2023"}
    periods = [
        {"time_period_id": i, "time_type": "year", "time_period": labels[i]}
        for i in labels
    ]
    data.write("air_periods", periods)
    measures = [{"measure_id": measure_id} for measure_id in (1425, 1428, 1435)]
    data.write(
        "dataset_metadata",
        [{"dataset": "air", "collection": "air", "measures": measures}],
    )
    return data


DUST = (2023, 1425)
SOOT = (2024, 1428)
OZONE = (2027, 1435)


def test_pollutants_are_validated_independently(spark, air, out_dir, caplog):
    air.write(
        "air_values", [make_air_value(series, 9, 1.0) for series in (DUST, SOOT, OZONE)]
    )
    air_quality_latest(spark, air.path, out_dir)
    caplog.clear()
    old_row = make_air_value(DUST, 9, 1.0, district=2)
    new_row = make_air_value(DUST, 3, 2.0)
    air.write("air_values", [old_row, new_row, make_air_value(SOOT, 3, 101.0)])
    air_quality_latest(spark, air.path, out_dir)
    values = {
        name: [
            row["value"]
            for row in read_csv_rows(out_dir, "air_quality_latest", f"pollutant={name}")
        ]
        for name in ("PM25", "BC", "O3")
    }
    assert values == {"PM25": ["2.0"], "BC": ["1.0"], "O3": ["1.0"]}
    assert "Not publishing O3" in caplog.text and "101.0" in caplog.text


def test_logs_only_last_rows_of_rejected_pollutant(spark, air, caplog):
    soot_rows = [make_air_value(SOOT, 3, None, district) for district in range(30)]
    air.write("air_values", [make_air_value(DUST, 3, 1.0), *soot_rows])
    air_quality_latest(spark, air.path)
    logged = re.findall(r"'pollutant': '(\w+)', 'geo_id': (\d+)", caplog.text)
    assert sorted(logged) == [("BC", str(district)) for district in range(10, 30)]


def test_outputs_use_custom_file_names_and_headers(spark, sample_dir, out_dir):
    headers = {"geo_id": "Area", "energy_rating": "Grade"}
    options = Files({"air_quality_latest/BC": "soot.csv"}, headers)
    air_quality_latest(spark, sample_dir, out_dir, bounds=(-999, 999), files=options)
    building_score_points(spark, sample_dir, out_dir, files=options)
    assert "Area" in read_csv_rows(out_dir, "air_quality_latest/pollutant=PM25")[0]
    assert "Area" in read_csv_rows(out_dir, "soot.csv")[0]
    assert (
        "Grade"
        in read_csv_rows(out_dir, "building_grade_shares/building_grade_shares.csv")[0]
    )
    assert (
        "Grade"
        in read_geojson_features(out_dir, "building_score_points")[0]["properties"]
    )


@pytest.mark.parametrize("files", [Files(), Files({"air_measures/1425": "dust.csv"})])
def test_invalid_latest_period_falls_back_to_previous_period(
    spark, air, out_dir, files
):
    dust_rows = [make_air_value(DUST, 9, 1.0), make_air_value(DUST, 3, None)]
    soot_rows = [make_air_value(SOOT, 9, -999.0), make_air_value(SOOT, 3, 2.0)]
    air.write("air_values", [*dust_rows, *soot_rows, make_air_value(OZONE, 3, 101.0)])
    rows = air_csv_republish(spark, air.path, out_dir, files=files).collect()
    assert_same_rows(rows, [(1425, 9, "2022", 1, 1.0), (1428, 3, "2023", 1, 2.0)])


def test_rerun_does_not_revert_measure_to_earlier_period(spark, air, out_dir):
    air.write(
        "air_values", [make_air_value(DUST, 9, 1.0), make_air_value(DUST, 3, 2.0)]
    )
    air_csv_republish(spark, air.path, out_dir)
    air.append("air_values", [make_air_value(DUST, 3, None)])
    assert air_csv_republish(spark, air.path, out_dir).collect() == [
        (1425, 3, "2023", 1, 2.0)
    ]


def test_refresh_continues_when_tables_are_missing(spark, data, out_dir, caplog):
    data.updated("tonnage", "2019-06-30")
    data.write("tonnage", [report("2016 / 07")])
    data.write("organics", [{"fiscal_year": 2020}])
    rows = refresh_all_indicators(spark, data.path, out_dir).collect()
    outcomes = {job: outcome for job, *outcome in rows}
    assert outcomes.pop("waste_diversion_rate") == ["published", 1, 1]
    assert outcomes.pop("organics_participation") == ["rejected", 3, 0]
    assert list(outcomes.values()) == [["error", None, None]] * 8
    errors = [record for record in caplog.records if record.levelno == logging.ERROR]
    assert any(record.getMessage() == "lane_miles could not run" for record in errors)


def test_refresh_is_idempotent(spark, sample_dir, out_dir):
    def refresh():
        outcomes = refresh_all_indicators(spark, sample_dir, out_dir).collect()
        dirs = sorted(Path(out_dir).glob("[a-z]*"))
        return outcomes, {
            d.name: (read_csv_rows(d), read_geojson_features(d)) for d in dirs
        }

    assert refresh() == refresh()


def test_refresh_passes_settings_to_jobs(spark, data, out_dir):
    data.updated("tonnage", "2019-06-30")
    data.write("tonnage", [report("2016 / 07")])
    settings = {"waste_diversion_rate": {"open_bounds": (0.5, 1)}}
    outcomes_df = refresh_all_indicators(spark, data.path, out_dir, settings=settings)
    assert ("waste_diversion_rate", "rejected", 1, 0) in outcomes_df.collect()
    with pytest.raises(ValueError, match="typo"):
        refresh_all_indicators(spark, data.path, out_dir, settings={"typo": {}})
