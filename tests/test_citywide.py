"""The dashboard's files, past releases, column profiles and the placing of chargers."""

from datetime import date, datetime
from pathlib import Path

import pytest

from greentally.plans.air.sql import AIR_QUALITY_LATEST
from greentally.plans.chargers.placement import charger_district_placement
from greentally.plans.citywide.dashboard import FILE_NAMES, dashboard_files
from greentally.plans.citywide.profile import raw_table_profile
from greentally.plans.citywide.releases import (
    indicator_release_backfill,
    open_releases_table,
)
from tests.comparing import assert_same_rows, run_sql
from tests.tables import read_csv_rows, read_geojson_documents, report


def test_dashboard_files_are_flat_sorted_and_read_back_by_cell(
    spark, sample_dir, out_dir
):
    cells = dashboard_files(spark, sample_dir, out_dir).collect()
    files = list(Path(out_dir).glob("[A-Za-z]*"))
    assert all(file.is_file() and file.name in FILE_NAMES.values() for file in files)
    written = {
        (file.name, row_no, column_no, header): text
        for file in files
        if file.suffix == ".csv"
        for row_no, row in enumerate(read_csv_rows(file))
        for column_no, (header, text) in enumerate(row.items())
    }
    assert len(cells) == len(written)
    for cell in cells:
        text = written[cell[:4]]
        assert cell[4:] == (None, text or None) or cell[4:] == (float(text), None)

    query = f"FROM ({AIR_QUALITY_LATEST}) WHERE pollutant = 'PM25' ORDER BY geo_id, year, value"
    dust = read_csv_rows(out_dir, "PM25_by_CD.csv")
    assert list(dust[0]) == ["", "GeoID", "Year", "Value", "Unit", "MeasureName"]
    found = [(int(row[""]), float(row["Value"])) for row in dust]
    assert found == list(enumerate(row[3] for row in run_sql(query, sample_dir)[1]))
    assert list(read_csv_rows(out_dir, "solar_annual_to_meet_goal.csv")[0])[0] == ""
    assert (
        list(read_csv_rows(out_dir, "solar_installed_mw_by_year.csv")[0])[0] == "year"
    )
    buildings, chargers = read_geojson_documents(out_dir)
    assert (
        "ENERGY_STAR_Score" in buildings["features"][0]["properties"]
        and chargers["features"]
    )


def test_a_failing_dashboard_job_keeps_its_file_under_the_chosen_name(
    spark, data, out_dir
):
    data.updated("tonnage", "2019-06-30")
    chosen = {
        "file_names": {"waste_diversion_rate": "waste.csv"},
        "headers": {"fy": "Year, July"},
    }
    for paper in (1.0, 0.0):
        data.write("tonnage", [report("2016 / 07", None, 99_999.0, paper)])
        cells = dashboard_files(spark, data.path, out_dir, **chosen).collect()
        assert [cell[4:] for cell in sorted(cells)] == [
            (2017, None),
            (None, None),
            (1e-5, None),
        ]
    text = Path(out_dir, "waste.csv").read_text()
    assert text == '"Year, July",borough,diversion_rate\n2017,,0.00001\n'


def test_releases_are_added_run_by_run_and_old_ones_expire(spark, data, out_dir):
    def arriving(day, paper):
        return report("2020 / 01", None, 0.0, paper) | {
            "reported_at": datetime(2021, 1, day)
        }

    first = report("2020 / 01", None) | {"reported_at": datetime(2020, 2, 1)}
    unseen = report("2020 / 01", None, paper=9_000.0)
    data.write(
        "tonnage",
        [first, unseen, arriving(2, -20.0), arriving(3, 80.0), arriving(4, 40.0)],
    )
    data.write("building_scores", [])
    table = open_releases_table(spark, out_dir, "waste_diversion_rate")
    folder = Path(out_dir, "releases")

    def run(days):
        dates = [f"2021-01-0{day}" for day in days]
        rows = indicator_release_backfill(
            spark, data.path, out_dir, release_dates=dates, keep=2
        )
        return sorted((row.release_date.day, *row[-2:]) for row in rows.collect())

    assert run([1, 2, 3, 4]) == [(2, 0.2, 0.2), (4, 0.5, 0.2)]
    assert not list(folder.rglob("*2021-01-01*"))
    kept = table.read(date(2021, 1, 4)).inputFiles()
    assert run([1, 2, 3, 4, 5]) == run([1, 5]) == [(4, 0.5, 0.2), (5, 0.6, 0.5)]
    assert table.read(date(2021, 1, 4)).inputFiles() == kept
    assert [path.parent.name for path in folder.rglob("*2021-01-02*")] == ["_expired"]
    rejected = spark.read.parquet(
        f"{out_dir}/_rejected/releases/waste_diversion_rate"
    ).collect()
    assert [row[:4] for row in rejected] == [(date(2021, 1, 3), 2020, None, 0.0)]


def test_profile_of_text_numbers_and_dates(spark, data):
    day = date(2020, 2, 29)
    rows = [
        ("1", 0.0, day),
        (" 1e1 ", -0.0, None),
        ("", 2.5, None),
        ("1", None, None),
        (None,) * 3,
    ]
    table = spark.createDataFrame(rows, "`a.b` string, x double, day date").coalesce(1)
    table.write.parquet(f"{data.path}/trees.parquet")
    midnight = datetime(2020, 2, 29)
    assert_same_rows(
        raw_table_profile(spark, data.path, tables=["trees"]).collect(),
        [
            ("trees", "a.b", 5, 1, 3, 2, 3, 1.0, 10.0, None, None),
            ("trees", "x", 5, 2, 2, 2, 3, 0.0, 2.5, None, None),
            ("trees", "day", 5, 4, 1, 1, 0, None, None, midnight, midnight),
        ],
    )


def test_chargers_are_placed_by_the_nearest_known_point_however_far(spark, data):
    def at(latitude, longitude, **rest):
        return {"latitude": latitude, "longitude": longitude} | rest

    # Half a millimetre farther still ties, and ten do not.
    offsets = {7: 0.001, 5: -0.001 - 5e-9, 3: 0.001 + 1e-7}
    filings = [
        at(10 + north, 20.0, district_id=district)
        for district, north in offsets.items()
    ]
    data.write("building_scores", [*filings, at(10.0, 20.0)])
    chargers = {
        "stated": at(50.0, 20.0, community_district=" 012 "),
        "tied": at(10.0, 20.0, community_district="n/a"),
        "far": at(50.0, -160.0),
        "nowhere": at(0.0, 0.0, community_district="-1"),
    }
    data.write(
        "chargers", [row | {"station_name": name} for name, row in chargers.items()] * 2
    )
    rows = charger_district_placement(spark, data.path).collect()
    assert len(rows) == 8 and {row.station_name: row[-3:] for row in rows} == {
        "stated": (12, "stated", None),
        "tied": (5, "nearest", pytest.approx(111.19493)),
        "far": (12, "nearest", pytest.approx(80 * 111_194.93)),
        "nowhere": (None, "unplaced", None),
    }
