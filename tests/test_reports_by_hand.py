"""Tests for audit, trend and distance reports against hand-computed results on small tables."""

import pytest

from greentally.catalog import JOBS
from greentally.plans.air.values import POLLUTANTS
from tests.tables import make_air_value, make_filing, report

PM25 = POLLUTANTS["PM25"]


def make_inventory_row(sector, tonnes, district=1, **labels):
    """Build a `ghg_inventory` row. `tonnes` holds the emissions for 2005, 2012 and 2025."""
    year_columns = (
        "cy_2005_tco2e_100_yr_gwp",
        "cy_2012_tco2e",
        "cy_2025_tco2e_100_yr_gwp",
    )
    row = {"sectors_sector": sector, "inventory_type": "GPC", "district_id": district}
    return row | dict(zip(year_columns, tonnes)) | labels


def period(period_id, label, time_type="year"):
    return {"time_period_id": period_id, "time_type": time_type, "time_period": label}


def make_air_metadata(*measures):
    fields = ("measure_id", "measure_name", "display_type")
    return {
        "dataset": "air",
        "measures": [dict(zip(fields, measure)) for measure in measures],
    }


def make_point(latitude, **columns):
    """Build a point at a fixed longitude, where 0.001 degrees of latitude is 111.2 m."""
    return {"latitude": latitude, "longitude": -74.0} | columns


def test_stream_shares_treat_null_tons_as_zero_and_skip_invalid_months(spark, data):
    north_rows = [
        report("2023 / 07"),
        report("2024 / 06", refuse=100.0, paper=None),
        report("soon"),
    ]
    data.write(
        "tonnage", [*north_rows, report("2024 / 07", "South", refuse=0.0, paper=0.0)]
    )
    rows = JOBS["waste_stream_shares"](spark, data.path).collect()
    nonzero_rows = sorted(
        (row.fy, row.borough, row.tons, row.share) for row in rows if row.tons
    )
    assert nonzero_rows == [(2024, "North", 20.0, 0.1), (2024, "North", 180.0, 0.9)]
    assert [(row.fy, row.share) for row in rows if row.borough == "South"] == [
        (2025, None)
    ] * 8


def test_score_conflicts_flag_grades_changed_by_lexicographic_order(data, assert_gives):
    scores = {
        1: ["100", "9", "9"],
        2: ["86", "90"],
        3: ["70", "70"],
        4: ["50", "Not Available"],
    }
    scores[None] = ["1", "2"]
    rows = [
        make_filing(id_, energy_star_score=score)
        for id_, values in scores.items()
        for score in values
    ]
    data.write("building_scores", rows)
    expected = [(1, 2024, 3, 100.0, "9", True), (2, 2024, 2, 90.0, "90", False)]
    assert_gives("building_score_conflicts", expected)


def test_turnover_separates_new_from_returning_and_has_null_churn_in_last_year(
    data, assert_gives
):
    years = {
        1: [2022, 2022, 2023, 2024],
        2: [2022, 2024],
        3: [2023, None],
        None: [2025],
    }
    data.write(
        "building_scores",
        [make_filing(id_, year) for id_ in years for year in years[id_]],
    )
    expected = [(2022, 2, 2, 0, 1), (2023, 2, 1, 0, 1), (2024, 2, 0, 1, None)]
    assert_gives("building_filing_turnover", expected)


def test_campus_roots_use_latest_parent_and_flag_cycles(data, assert_gives):
    edges = [(1, 2024, 1), (2, 2023, 9), (2, 2024, 1), (3, 2024, 2), (3, 2024, 8)]
    cycle = [(4, 2024, 5), (5, 2024, 4), (6, 2024, 5)]
    rows = [
        make_filing(id_, year, parent_property_id=parent)
        for id_, year, parent in edges + cycle
    ]
    data.write("building_scores", rows)
    expected_campus = [(1, 1, 0, 3, False), (2, 1, 1, 3, False), (3, 1, 2, 3, False)]
    expected_cyclic = [(id_, None, None, None, True) for id_ in (4, 5, 6)]
    assert_gives("building_campus_roots", expected_campus + expected_cyclic)


def test_building_emissions_group_fuel_oils_and_exclude_fugitive_and_biofuel(
    data, assert_gives
):
    def make_row(source, tonnes, category="Homes", **labels):
        labels |= {"category_label": category, "source_label": source}
        return make_inventory_row(
            "Stationary Energy", (1000.0, 1000.0, tonnes), **labels
        )

    included = [
        make_row("#2 fuel oil", 1.0),
        make_row("#6 fuel oil", 2.0),
        make_row("Steam", None),
    ]
    excluded = [
        make_row("Biofuel", 4.0),
        make_row("Gas", 8.0, "Fugitive"),
        make_row(None, 16.0),
    ]
    data.write(
        "ghg_inventory",
        [*included, *excluded, make_row("Gas", 32.0, inventory_type="Own")],
    )
    expected = [("Homes", "Fuel oil", 3.0), ("Homes", "Steam", None)]
    assert_gives("building_emissions_by_fuel", expected)


def test_trend_is_fitted_to_yearly_totals_and_requires_two_years(data, assert_gives):
    declining = [
        make_inventory_row("Waste", (60.0, 86.0, 30.0)),
        make_inventory_row("Waste", (40.0, None, 30.0)),
    ]
    excluded = [
        make_inventory_row("Total", (1.0, 1.0, 1.0)),
        make_inventory_row("Waste", (1.0, 1.0, 1.0), None),
    ]
    data.write(
        "ghg_inventory",
        [*declining, *excluded, make_inventory_row("Waste", (5.0, None, None), 2)],
    )
    expected = [(1, "Waste", 3, -2.0, 50.0), (2, "Waste", 1, None, None)]
    assert_gives("emissions_trend_projection", expected)


def test_total_gaps_are_reported_only_above_tolerance(data, assert_gives):
    sectors = [
        make_inventory_row("Waste", (400.0, 400.0, 0.0)),
        make_inventory_row("Transportation", (600.0, 600.0, 0.0)),
    ]
    without_total = make_inventory_row("Waste", (1.0, 1.0, 1.0), 2)
    data.write(
        "ghg_inventory",
        [*sectors, without_total, make_inventory_row("Total", (1001.0, 900.0, 5.0))],
    )
    expected = [("GPC", 1, 2012, 900.0, 1000.0, -0.1), ("GPC", 1, 2025, 5.0, 0.0, None)]
    assert_gives("emissions_total_gaps", expected)


def test_latest_air_period_is_selected_by_label_not_id(data, assert_gives):
    periods = [
        period(9, "2022"),
        period(1, "2023"),
        period(2, "2024"),
        period(3, "W", "season"),
    ]
    data.write("air_periods", periods)
    data.write("dataset_metadata", [make_air_metadata((PM25[1], "Mean", "ug"))])
    values = [
        make_air_value(PM25, 9, 1.0, 2),
        make_air_value(PM25, 1, None),
        make_air_value(PM25, 3, 3.0),
    ]
    data.write(
        "air_values",
        [*values, make_air_value(PM25, 77, 4.0), make_air_value((1, 1), 2, 5.0)],
    )
    latest = [("year", "2023", 1, None), ("season", "W", 1, 3.0)]
    assert_gives(
        "air_latest_all_measures",
        [(PM25[1], "CD", *row, "ug", "Mean") for row in latest],
    )


def test_air_change_compares_first_and_last_valid_year_per_district(data, assert_gives):
    data.write("air_periods", [period(3, "2020"), period(2, "2021"), period(1, "2022")])
    values = [(3, 8.0, 1), (3, 12.0, 1), (2, 5.0, 1), (1, -999.0, 1), (1, 100.0, 2)]
    values += [(3, 0.0, 3), (1, 4.0, 3)]
    data.write("air_values", [make_air_value(PM25, *value) for value in values])
    expected = [
        ("PM25", 1, "2020", "2021", 10.0, 5.0, 2, -0.5),
        ("PM25", 2, "2022", "2022", 100.0, 100.0, 1, None),
        ("PM25", 3, "2020", "2022", 0.0, 4.0, 2, None),
    ]
    assert_gives("air_change_by_district", expected)


def test_measure_coverage_reports_unlisted_unused_and_duplicate_measures(
    data, assert_gives
):
    data.write("air_periods", [period(1, "2023")])
    data.write(
        "dataset_metadata",
        [make_air_metadata((1, "B", "u"), (1, "A", "u"), (2, "C", "u"))],
    )
    keys = [(1, 1), (1, 1), (1, 7), (1, None), (3, 1), (None, 1)]
    data.write(
        "air_values",
        [
            make_air_value((0, measure_id), period_id, 1.0)
            for measure_id, period_id in keys
        ],
    )
    expected = [(1, 2, "A", 4, 1, 2), (2, 1, "C", 0, 0, 0), (3, 0, None, 1, 1, 0)]
    assert_gives("air_measure_coverage", expected)


def test_network_summary_computes_plug_share_per_borough(data, assert_gives):
    def make_charger(borough, charger_type, agency, n_plugs, latitude=40.7):
        labels = {"borough": borough, "type_of_charger": charger_type, "agency": agency}
        return make_point(latitude, no_of_plugs=n_plugs, **labels)

    slow_chargers = [
        make_charger("N", "slow", "a", 1),
        make_charger("N", "slow", "a", None, None),
    ]
    data.write(
        "chargers",
        [
            *slow_chargers,
            make_charger("N", "fast", None, 3),
            make_charger(None, "fast", "b", 0),
        ],
    )
    expected = [
        ("N", "slow", 2, 1, 1, 1, 0.25),
        ("N", "fast", 1, 0, 0, 3, 0.75),
        (None, "fast", 1, 0, 1, 0, None),
    ]
    assert_gives("charger_network_summary", expected)


def test_site_clusters_are_transitive_and_keyed_by_southernmost_point(
    data, assert_gives
):
    cluster = [
        make_point(latitude, no_of_plugs=2)
        for latitude in (40.7016, 40.7008, 40.7008, 40.7)
    ]
    data.write(
        "chargers", [*cluster, make_point(40.7026), make_point(None, no_of_plugs=9)]
    )
    assert_gives(
        "charger_site_clusters", [(40.7, -74.0, 3, 4, 8), (40.7026, -74.0, 1, 1, 0)]
    )


def test_nearest_charger_breaks_ties_by_name_and_is_null_outside_radius(spark, data):
    data.write(
        "building_scores",
        [make_filing(1, **make_point(40.7)), make_filing(2, **make_point(40.8))],
    )
    stations = {"B": 40.701, "A": 40.701, "inside": 40.6956, "outside": 40.7046}
    data.write(
        "chargers",
        [make_point(lat, station_name=name) for name, lat in stations.items()],
    )
    rows = sorted(
        map(tuple, JOBS["building_nearest_charger"](spark, data.path).collect())
    )
    assert rows == [(1, 3, pytest.approx(111.2, abs=0.01), "A"), (2, 0, None, None)]
