"""Tests for running jobs from the CLI with job-specific parameters."""

import pytest

from meterloom.cli import EXIT_CHECK_FAILED, CLI_COMMANDS, build_parser, main
from tests.tables import make_archive_tables, hourly_readings, collect_sorted_rows


@pytest.mark.parametrize("name", CLI_COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0
    assert "data_dir" in capsys.readouterr().out


def test_passes_options_to_job_and_prints_result(spark, tables, capsys):
    data_dir = tables(readings=hourly_readings(quiet=[1, 0, 0, 0, 1]))
    main(["zero_runs", data_dir])
    assert "quiet" not in capsys.readouterr().out
    main(["zero_runs", data_dir, "--max-normal-zeros", "2"])
    assert "quiet" in capsys.readouterr().out


def test_saves_array_columns_as_csv_and_refuses_to_overwrite(
    spark, tables, out_dir, capsys
):
    data_dir = tables(
        buses=[("s", 3), ("a", 1)],
        branches=[{"f_bus": "a", "t_bus": "s", "br_status": 1}],
    )
    command = ["supply_paths", data_dir, "--save", out_dir, "--format", "csv"]
    main(command)
    with pytest.raises(SystemExit) as exc_info:
        main(command)
    assert exc_info.value.code == 2
    assert "exists already" in capsys.readouterr().err
    assert collect_sorted_rows(
        spark.read.csv(out_dir, header=True, escape='"'), "path"
    ) == [('["s","a"]',), ('["s"]',)]


def test_streaming_job_accepts_files_per_batch_option(spark, tables, out_dir, capsys):
    data_dir = tables(readings=hourly_readings(live=[1]))
    main(
        ["stream_node_status", data_dir, "--out-dir", out_dir, "--files-per-batch", "1"]
    )
    assert "live" in capsys.readouterr().out


def test_missing_table_error_includes_table_name(spark, data_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["spike_readings", data_dir])
    assert exc_info.value.code == 2
    assert "readings.parquet is missing" in capsys.readouterr().err


def test_rejects_invalid_date_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["daily_quality_run", "anywhere", "--run-date", "2024-02-30"])
    assert "invalid iso_date" in capsys.readouterr().err


def test_invalid_parameter_prints_validation_error(spark, empty_dir, capsys):
    with pytest.raises(SystemExit):
        main(["rolling_spike_queue", empty_dir, "--days", "1"])
    assert "at least two days" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("lines", "status"), [(["id,name"], 0), ([], EXIT_CHECK_FAILED)]
)
def test_exit_code_reflects_check_result(spark, tables, lines, status):
    assert (
        main(
            [
                "topology_file_check",
                tables(**make_archive_tables({"G1_node.csv": lines})),
            ]
        )
        == status
    )
