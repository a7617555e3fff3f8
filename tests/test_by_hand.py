"""Tests for ties, nulls and boundaries, using small tables with hand-computed results."""

from datetime import date, datetime

from tests.tables import (
    make_air_value,
    make_filing,
    make_reading,
    report,
    make_response,
)


def make_monthly_report(district, month, refuse=80.0, paper=20.0):
    return report(month, refuse=refuse, paper=paper) | {"district_id": district}


def test_retrofit_targets_use_latest_filing_and_break_ties_by_lowest_id(
    data, assert_gives
):
    def make_office(property_id, eui, area, **columns):
        values = {"site_eui": eui, "gross_floor_area": area, "district_id": 1}
        return (
            make_filing(property_id, largest_property_use_type="Office")
            | values
            | columns
        )

    refiled = [
        make_office(6, 1.0, 1.0),
        make_office(6, 45.0, 5.0, submitted_at=datetime(2025, 1, 1)),
    ]
    below_median = [
        make_office(1, 10.0, 9.0),
        make_office(2, 20.0, 9.0),
        make_office(3, 30.0, 9.0, district_id=2),
    ]
    excluded = [
        make_office(7, 99.0, 0.0),
        make_office(8, 99.0, 1.0, report_year=2023),
        make_office(None, 9.0, 9.0),
    ]
    above_median = [
        make_office(4, 40.0, 1.0),
        make_office(5, 60.0, 2.0),
        make_office(5, 60.0, 2.0),
    ]
    data.write("building_scores", refiled + below_median + excluded + above_median)
    expected = [(1, 5, 60.0, 50.0), (2, 6, 45.0, 50.0), (3, 4, 40.0, 5.0)]
    assert_gives(
        "building_retrofit_targets",
        [
            (1, rank, id_, "Office", eui, 35.0, excess)
            for rank, id_, eui, excess in expected
        ],
    )


def test_grade_transitions_compare_consecutive_years(data, assert_gives):
    scores = [
        *[(1, 2022, "85"), (1, 2022, "9"), (1, 2023, " 84.9 ")],
        *[(2, 2022, "100"), (2, 2023, "Not Available"), (2, 2024, "90")],
        *[(3, 2023, "junk"), (3, 2024, "0"), (None, 2022, "90")],
    ]
    data.write(
        "building_scores",
        [make_filing(*key, energy_star_score=score) for *key, score in scores],
    )
    from_2022 = [(2022, "A", "B", 1, 0.5), (2022, "A", "none", 1, 0.5)]
    from_2023 = [(2023, "B", "none", 1, 1.0), (2023, "na", "D", 1, 1.0)]
    assert_gives("building_grade_transitions", from_2022 + from_2023)


def test_campus_intensity_is_area_weighted_and_excludes_cycles(data, assert_gives):
    def make_property(property_id, parent_id, eui, area):
        return make_filing(
            property_id,
            parent_property_id=parent_id,
            site_eui=eui,
            gross_floor_area=area,
        )

    campus = [
        make_property(1, None, 10.0, 300.0),
        make_property(2, 1, 0.0, 50.0),
        make_property(3, 2, 50.0, 100.0),
    ]
    data.write(
        "building_scores",
        [*campus, make_property(8, 9, 1.0, 1.0), make_property(9, 8, 1.0, 1.0)],
    )
    assert_gives("campus_energy_use", [(1, 2, 400.0, 8000.0, 20.0)])


def test_rolling_rate_window_spans_twelve_calendar_months(data, assert_gives):
    reports = [
        make_monthly_report(1, "2020 / 01"),
        make_monthly_report(1, "2020 / 1"),
        make_monthly_report(1, "2020 / 12", 0.0, None),
    ]
    reports += [
        make_monthly_report(1, "2021 / 01", 10.0, 30.0),
        make_monthly_report(None, "2020 / 01"),
    ]
    data.write("tonnage", reports)
    assert_gives(
        "district_diversion_rolling",
        [
            (1, date(2020, 1, 1), 0.2, 0.2, 1),
            (1, date(2020, 12, 1), None, 0.2, 2),
            (1, date(2021, 1, 1), 0.75, 0.75, 2),
        ],
    )


def test_diversion_rate_handles_near_zero_tonnage(data, assert_gives):
    data.write("tonnage", [report("2020 / 01", refuse=4e-10, paper=1e-10)])
    assert_gives("citywide_diversion_rate", [(2020, 0.2)])


def test_reporting_gaps_exclude_months_before_first_district_report(data, assert_gives):
    reports = [(1, "2019 / 11"), (1, "2020 / 2"), (1, "2020 / 02")]
    reports += [(2, "2020 / 03"), (3, "2020 / 13")]
    data.write(
        "tonnage", [make_monthly_report(*entry, None, None) for entry in reports]
    )
    winter_gap = (date(2019, 12, 1), date(2020, 1, 1))
    march = date(2020, 3, 1)
    assert_gives(
        "tonnage_reporting_gaps",
        [(1, *winter_gap, 2, False), (1, march, march, 1, True)],
    )


def test_schema_drift_uses_latest_valid_headers(data, assert_gives):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    responses = [
        (9, early, 200, '["a", "b", "c"]', '["text", "text"]'),
        (1, late, 200, '["a"]', '["text"]'),
        (2, late, 200, '["a", "a"]', '["text", "number"]'),
        (3, late, 500, '["z"]', '["text"]'),
        (4, late, 200, '["z", 1]', '["text", "text"]'),
    ]
    columns = ("fetched_at", "status", "fields_header", "types_header")
    data.write(
        "portal_pages",
        [
            make_response(n, [], **dict(zip(columns, values)))
            for n, *values in responses
        ],
    )
    expected = [
        ("a", "text", 2, early, late, False, True),
        ("a", "number", 1, late, late, True, True),
        ("b", "text", 1, early, early, False, False),
    ]
    assert_gives("portal_schema_drift", [("solar_projects", *row) for row in expected])


def test_drilldown_distinguishes_null_labels_from_subtotals(data, assert_gives):
    def make_row(sector, category, baseline, latest, inventory_type="GPC"):
        labels = {
            "sectors_sector": sector,
            "category_label": category,
            "inventory_type": inventory_type,
        }
        emissions = {
            "cy_2005_tco2e_100_yr_gwp": baseline,
            "cy_2025_tco2e_100_yr_gwp": latest,
        }
        return labels | emissions | {"cy_2025_tco2e": 999.0}

    excluded = [
        make_row("Total", "All", 1.0, 1.0),
        make_row("Waste", "Tips", 1.0, 1.0, "Municipal"),
    ]
    included = [make_row("Waste", None, 8.0, None), make_row("Waste", "Tips", 0.0, 6.0)]
    data.write("ghg_inventory", included + excluded)
    assert_gives(
        "emissions_drilldown",
        [
            (0, None, None, None, 2025, 8.0, 6.0, -0.25),
            (1, "Waste", None, None, 2025, 8.0, 6.0, -0.25),
            *((level, "Waste", None, None, 2025, 8.0, None, None) for level in (2, 3)),
            *((level, "Waste", "Tips", None, 2025, 0.0, 6.0, None) for level in (2, 3)),
        ],
    )


def test_yearly_change_requires_consecutive_years(data, assert_gives):
    data.updated("agency_indicators", "2022-06-30")
    readings = [(2016, "NA"), (2017, "4"), (2017, "10"), (2018, "0"), (2019, "5")]
    readings += [(2021, "20"), (2022, "1")]
    data.write("agency_indicators", [make_reading(1, *entry) for entry in readings])
    expected = [
        (2016, None, None, None),
        (2017, 10.0, None, 0.0),
        (2018, 0.0, -1.0, -1.0),
        (2019, 5.0, None, -0.5),
        (2021, 20.0, None, 1.0),
    ]
    assert_gives(
        "indicator_yearly_change",
        [(1, None, *row[:3], 2017, row[3]) for row in expected],
    )


def test_undercount_separates_uncounted_from_double_counted_vehicles(
    data, assert_gives
):
    registrations = [
        ("A", "KINGS"),
        ("a ", "KINGS"),
        ("A", "kings"),
        ("B", "Kings "),
        (None, "KINGS"),
    ]
    base_row = {"record_type": "VEH", "fuel_type": "GAS"}
    data.write(
        "vehicles",
        [base_row | {"vin": vin, "county": county} for vin, county in registrations],
    )
    assert_gives("vehicle_code_undercount", [("GAS_AND_DIESEL", 2, 1, 1, 2)])


def test_run_rate_history_includes_years_without_installs_and_ends_at_published_rate(
    data, assert_gives
):
    data.updated("solar_projects", "2019-01-01")
    timestamps = [
        datetime(2014, 12, 31),
        datetime(2015, 12, 31, 9),
        datetime(2018, 12, 31, 9),
    ]
    project = {"county": "Kings", "estimated_pv_system_size": 200_000.0}
    data.write(
        "solar_projects", [project | {"interconnection_date": ts} for ts in timestamps]
    )
    rates = [800 / 16, 800 / 15, 600 / 14, 600 / 13, 600 / 12]
    assert_gives("run_rate_history", enumerate(rates, 2014))
    assert_gives("solar_goal_run_rate", [("2019 - 2030", 50.0)])


def test_range_check_fails_for_pollutant_without_values(data, assert_gives):
    data.write("air_values", [make_air_value((2023, 1425), 1, 100.0)])
    failed_checks = [
        (name, "value_in_range", 0, 0, False) for name in ("BC", "NO", "NO2", "O3")
    ]
    assert_gives(
        "check_air_values", [("PM25", "value_in_range", 1, 0, True), *failed_checks]
    )


def test_dataset_is_stale_when_all_fetches_failed(data, assert_gives):
    data.updated("solar_projects", "2020-01-01")
    data.write("portal_pages", [make_response(1, [], status=503)])
    updated_at = datetime(2020, 1, 1)
    assert_gives(
        "dataset_freshness", [("solar_projects", "city", None, updated_at, True)]
    )
