"""Tests for the command-line interface."""

import pytest

from greentally.catalog import JOBS
from greentally.cli import EXIT_NOT_PUBLISHED, build_parser, main
from greentally.plans.solar.projects import CapacityGoal
from tests.tables import read_csv_rows


def test_job_publishes_and_prints_results(spark, sample_dir, out_dir, capsys):
    assert main(["vehicle_fuel_shares", "--data", sample_dir, "--out", out_dir]) == 0
    assert len(read_csv_rows(out_dir, "vehicle_fuel_shares")) == 2
    assert "GAS_AND_DIESEL" in capsys.readouterr().out


def test_failed_check_returns_not_published_exit_code(spark, sample_dir, out_dir):
    args = ["vehicle_fuel_shares", "--data", sample_dir, "--out", out_dir]
    assert main([*args, "--bounds", "[0, 1]"]) == EXIT_NOT_PUBLISHED


@pytest.mark.parametrize(
    "job", ["lane_miles", "charger_points", "refresh_all_indicators"]
)
def test_empty_input_returns_not_published_exit_code(spark, empty_dir, out_dir, job):
    assert main([job, "--data", empty_dir, "--out", out_dir]) == EXIT_NOT_PUBLISHED


def test_save_option_writes_results_to_parquet(spark, sample_dir, out_dir):
    args = [
        "newest_ev_registrations",
        "--data",
        sample_dir,
        "--cap",
        "7",
        "--save",
        out_dir,
    ]
    assert main(args) == 0
    assert spark.read.parquet(out_dir).count() == 7


def test_structured_options_are_parsed_as_json():
    args = ["solar_goal_run_rate", "--data", "x", "--goal", '{"megawatts": 5}']
    assert build_parser().parse_args(args).goal == CapacityGoal(megawatts=5)
    with pytest.raises(SystemExit):
        build_parser().parse_args([*args[:-1], '{"watts": 5}'])


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [["--help"], *([name, "--help"] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(args)
        assert exc_info.value.code == 0 and capsys.readouterr().out
