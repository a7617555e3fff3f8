"""Validate sketches, samples and models against exact results or holdout data."""

import bisect
import logging
import math
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from greentally.operators.selection import global_max
from greentally.plans.buildings.energy_use import (
    QUANTILES,
    approx_building_eui_quantiles,
)
from greentally.plans.buildings.maps import building_map_sample
from greentally.plans.buildings.score_model import building_score_estimates
from greentally.plans.solar.capacity import solar_by_year
from greentally.plans.solar.outlook import solar_goal_outlook
from greentally.plans.solar.projects import CapacityGoal
from greentally.plans.vehicles.electric_model import vehicle_electric_estimates
from greentally.plans.vehicles.sketches import approx_vehicle_counts
from greentally.plans.waste.forecast import forecast_last_year, refuse_forecast
from greentally.plans.waste.sql import REPORTS
from greentally.plans.waste.tonnage import read_district_reports, compute_monthly_refuse
from greentally.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql, sample_data


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_vehicle_counts_are_within_tolerance_at_every_rollup_level(
    spark, any_dir
):
    vins_by_group = defaultdict(list)
    for row in read_table(spark, any_dir, "vehicles").collect():
        if row.record_type == "VEH" and row.vin is not None:
            for group in [
                (0, None, None),
                (1, row.fuel_type, None),
                (2, row.fuel_type, row.zip),
            ]:
                vins_by_group[group].append(row.vin)
    estimates = {
        row[:3]: row[3:] for row in approx_vehicle_counts(spark, any_dir).collect()
    }
    assert estimates == {
        group: (len(vins), pytest.approx(len(set(vins)), rel=0.05))
        for group, vins in vins_by_group.items()
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, any_dir):
    groups = defaultdict(list)
    for row in read_table(spark, any_dir, "building_scores").collect():
        if row.report_year is not None and (row.site_eui or 0) > 0:
            bisect.insort(
                groups[row.report_year, row.largest_property_use_type], row.site_eui
            )
    rows = approx_building_eui_quantiles(spark, any_dir).collect()
    assert {row[:2]: row.n_filings for row in rows} == {
        k: len(v) for k, v in groups.items()
    }
    for row in rows:
        for name, quantile in QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(groups[row[:2]], 1)
                if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * row.n_filings) for rank in ranks)
                <= 1 + row.n_filings / 100
            )


def test_map_sample_is_unbiased_weighted_and_deterministic(spark, data):
    cell_sizes = {cell: 1 + cell % 40 for cell in range(200)}
    filings = [
        {
            "property_id": 100 * cell + n,
            "report_year": 1,
            "latitude": 1.0,
            "longitude": -cell / 64,
        }
        for cell, size in cell_sizes.items()
        for n in range(size)
    ]
    relocated = [filing | {"latitude": 2.0} for filing in filings]
    zero_coords = {
        "property_id": -1,
        "report_year": 1,
        "latitude": 0.0,
        "longitude": 0.0,
    }
    data.write(
        "building_scores",
        [*relocated, *filings, zero_coords, filings[0] | {"property_id": None}],
    )
    sample = sorted(building_map_sample(spark, data.path).collect())

    slots = [
        (-c, 64, slot)
        for c, size in cell_sizes.items()
        for slot in range(1, min(size, 5) + 1)
    ]
    assert [row[:3] for row in sample] == sorted(slots)
    assert len({row.property_id for row in sample}) == len(sample)
    assert all(row.property_id // 100 == -row.cell_x for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(filings))
    relative_ranks = [
        (row.property_id % 100 + 0.5) / row.cell_properties for row in sample
    ]
    assert abs(statistics.mean(relative_ranks) - 0.5) < 1 / math.sqrt(len(sample))
    data.write("building_scores", filings[::-1])
    assert sorted(building_map_sample(spark, data.path).collect()) == sample


def test_score_estimates_beat_median_baseline_on_holdout_year(
    spark, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "greentally")
    rows = (
        building_score_estimates(spark, sample_dir)
        .dropna(subset="actual_score")
        .collect()
    )
    median = statistics.median(row.actual_score for row in rows)
    error = statistics.mean(abs(row.estimated_score - row.actual_score) for row in rows)
    assert error < 0.5 * statistics.mean(abs(median - row.actual_score) for row in rows)
    assert "mean_baseline_error" in caplog.text


def test_every_latest_year_filing_gets_a_score_in_range(spark, any_dir):
    filings = read_table(spark, any_dir, "building_scores").collect()
    year_counts = Counter(row.report_year for row in filings)
    rows = building_score_estimates(spark, any_dir).collect()
    assert len(rows) == year_counts[max(filter(None, year_counts), default=0)]
    assert all(0 <= row.estimated_score <= 100 for row in rows)


def test_holdout_year_scores_do_not_leak_into_training(spark, data):
    def estimate(*training_rows):
        latest = {"report_year": 2, "site_eui": 50.0, "energy_star_score": "1"}
        data.write(
            "building_scores",
            [latest, *(latest | {"report_year": 1} | row for row in training_rows)],
        )
        return building_score_estimates(spark, data.path).first().estimated_score

    assert estimate() is None
    assert estimate({"energy_star_score": "80"}) == 80
    assert estimate({"energy_star_score": "70", "site_eui": None}) == 70


def test_electric_estimates_meet_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    rows = (
        vehicle_electric_estimates(spark, sample_dir)
        .dropna(subset="is_electric")
        .collect()
    )
    probs, is_electric = (
        np.array([row[n] for row in rows]) for n in ("p_electric", "is_electric")
    )
    assert (probs[is_electric][:, None] > probs[~is_electric]).mean() > 0.85
    assert abs(probs.mean() - is_electric.mean()) < 0.03


def test_every_unlabelled_or_recent_registration_gets_a_probability(spark, any_dir):
    expected = Counter(
        (row.vin, row.reg_valid_date)
        for row in read_table(spark, any_dir, "vehicles")
        .filter("record_type = 'VEH'")
        .collect()
        if row.fuel_type is None or (row.reg_valid_date or date.min) >= date(2025, 1, 1)
    )
    rows = vehicle_electric_estimates(spark, any_dir).collect()
    assert Counter(row[:2] for row in rows) == expected
    assert all(0 <= row.p_electric <= 1 for row in rows)


def test_electric_estimates_with_minimal_training_data(spark, data):
    def estimate(*fuels):
        data.write(
            "vehicles", [{"record_type": "VEH", "fuel_type": f} for f in (None, *fuels)]
        )
        return vehicle_electric_estimates(spark, data.path).first().p_electric

    assert estimate() is None
    assert estimate("GAS") < 0.5 < estimate(" electric ")


def test_refuse_forecast_beats_mean_baseline_on_holdout_months(spark, sample_dir):
    rows = refuse_forecast(spark, sample_dir).collect()
    assert set(Counter(row.district_id for row in rows).values()) == {12}
    means_sql = f"""
        SELECT district_id, sum(refusetonscollected) / count(DISTINCT month_start) FROM {REPORTS}
        WHERE month_start < '{min(row.month_start for row in rows)}' GROUP BY district_id"""
    means = dict(run_sql(means_sql, sample_dir)[1])
    observed = [row for row in rows if row.actual_tons is not None]
    error = statistics.median(
        abs(row.forecast_tons - row.actual_tons) for row in observed
    )
    assert error < 0.5 * statistics.median(
        abs(means[r.district_id] - r.actual_tons) for r in observed
    )


def test_refuse_forecast_fits_trend_and_seasonality_from_history_only(spark, data):
    def make_report(district, month, tons):
        month_text = f"{2018 + month // 12} / {month % 12 + 1}"
        return {
            "district_id": district,
            "month": month_text,
            "refusetonscollected": float(tons),
        }

    def expected_tons(month):
        return 500 + 2 * month + 30 * (month % 12)

    seasonal = [make_report(1, month, expected_tons(month)) for month in range(48)]
    outlier = make_report(1, 20, 9_000)
    holdout = make_report(1, 59, 1e9)
    declining = [
        make_report(2, month, 240 - 10 * month) for month in range(27) if month % 12
    ]
    short_history = [make_report(3, month, 5) for month in range(23)]
    data.write(
        "tonnage",
        [*seasonal, outlier, holdout, *declining, *short_history, {"district_id": 1}],
    )
    rows = sorted(refuse_forecast(spark, data.path).collect())
    assert [row.forecast_tons for row in rows] == [
        *map(expected_tons, range(48, 60)),
        *[0] * 12,
    ]
    assert [row.actual_tons for row in rows[:12]] == [None] * 11 + [1e9]


def test_holdout_months_do_not_affect_forecast(spark, sample_dir):
    monthly_df = compute_monthly_refuse(read_district_reports(spark, sample_dir))
    is_holdout = F.add_months("month_start", 12) > global_max(monthly_df, "month_start")
    doubled_df = monthly_df.withColumn(
        "tons", F.col("tons") * F.when(is_holdout, 2).otherwise(1)
    )
    baseline, perturbed = (
        forecast_last_year(df, 24).drop("actual_tons")
        for df in (monthly_df, doubled_df)
    )
    assert_same_rows(baseline.collect(), perturbed.collect())


def test_refuse_forecast_stays_finite(spark, data):
    months = [
        f"{year} / {month}" for year in (2020, 2021, 2022) for month in range(1, 13)
    ]
    reports = [
        {"district_id": 1, "month": month, "refusetonscollected": 100.0}
        for month in months
    ]
    data.write(
        "tonnage", [*reports, *[reports[2] | {"refusetonscollected": 1e308}] * 2]
    )
    assert [
        row.forecast_tons for row in refuse_forecast(spark, data.path).collect()
    ] == [100] * 12


@pytest.mark.parametrize("job", [refuse_forecast, solar_goal_outlook])
@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_forecast_is_empty_with_insufficient_history(spark, request, job, tables):
    assert job(spark, request.getfixturevalue(tables)).collect() == []


def test_solar_outlook_recovers_a_known_adoption_curve(spark, data):
    def cumulative_projects(year):
        return int(4000 * math.exp(-6 * math.exp(-0.12 * (year - 2005))))

    projects = [
        {
            "county": "Kings",
            "zip": zip_code,
            "interconnection_date": datetime(year, 6, 1),
        }
        | {"estimated_pv_system_size": 10.0}
        for zip_code in ("1", "2", None)
        for year in range(2000, 2021)
        for _ in range(cumulative_projects(year) - cumulative_projects(year - 1))
    ]
    data.write("solar_projects", projects)
    data.updated("solar_projects", "2021-03-01")
    goal = CapacityGoal(
        megawatts=0.015 * (cumulative_projects(2026) + cumulative_projects(2027)),
        first_year=2000,
    )
    by_year = {
        row.year: row
        for row in solar_goal_outlook(spark, data.path, goal=goal).collect()
    }
    assert by_year[2020].low_mw == pytest.approx(0.03 * cumulative_projects(2020))
    assert (
        by_year[2030].low_mw < 0.03 * cumulative_projects(2030) < by_year[2030].high_mw
    )
    assert by_year[2030].high_mw < 1.1 * by_year[2030].low_mw
    assert by_year[2030].likely_goal_year == 2027


def test_solar_outlook_handles_empty_years_and_size_outliers(spark, data):
    counts = {2014: 200, 2015: 1, 2016: 10, 2017: 100}
    entries = [
        (2005, 1e8),
        *((year, 5.0) for year, n in counts.items() for _ in range(n)),
    ]
    projects = [
        {"county": "Kings", "interconnection_date": datetime(year, 6, 1)}
        | {"estimated_pv_system_size": size}
        for year, size in entries
    ]
    data.write("solar_projects", projects)
    data.updated("solar_projects", "2025-01-01")
    outlook = sorted(solar_goal_outlook(spark, data.path).collect())
    assert outlook[5].median_mw == pytest.approx(311 * 0.005, rel=0.05)


def test_solar_outlook_prediction_intervals_cover_holdout_years(spark, data):
    filename = "solar_projects.parquet"
    data.updated("solar_projects", "2025-01-01")
    (data.root / filename).symlink_to(f"{sample_data('sf0.1')}/{filename}")
    mw_by_year = dict(solar_by_year(spark, data.path).collect())
    covered = []
    for cutoff in (2016, 2018, 2020, 2022):
        data.updated("solar_projects", f"{cutoff + 1}-01-01")
        outlook = sorted(solar_goal_outlook(spark, data.path).collect())
        assert all(row.low_mw <= row.median_mw <= row.high_mw for row in outlook)
        assert [row.p_goal_met for row in outlook] == sorted(
            row.p_goal_met for row in outlook
        )
        for row in outlook[1 : 2025 - cutoff]:
            actual = sum(mw_by_year[year] for year in range(2014, row.year + 1))
            assert row.median_mw == pytest.approx(actual, rel=0.25)
            covered.append(row.low_mw <= actual <= row.high_mw)
    assert len(covered) == 20 and 14 <= sum(covered) <= 19


def test_solar_outlook_reports_actual_year_when_goal_is_already_met(spark, data):
    project = {"county": "Kings", "estimated_pv_system_size": 1_000.0}
    dates = (datetime(year, 6, 1) for year in range(2012, 2025))
    data.write(
        "solar_projects", [project | {"interconnection_date": day} for day in dates]
    )
    data.updated("solar_projects", "2025-01-01")
    outlook = solar_goal_outlook(
        spark, data.path, goal=CapacityGoal(megawatts=5)
    ).collect()
    assert {row[-3:] for row in outlook} == {(2018, 2018, 2018)}
