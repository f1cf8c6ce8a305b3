"""End-to-end tests from meter file ingestion to the quality report. Malformed lines and error pages are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from meterloom.jobs import archive, scan
from meterloom.plans import report as views
from tests.tables import (
    make_archive_tables,
    at,
    make_meter_file,
    collect_sorted_rows,
    read_stored_rows,
    summary,
    write_tables,
)

ERROR_PAGE = ["<html>", "Page not found", "</html>"]
METER_FILES = {
    "clean.txt": make_meter_file("clean", [1, 0, 0, 0, 0, 0, 0, 2]),
    "everything.txt": [
        *make_meter_file("everything", [1] * 20 + [100, -1] + [0] * 7),
        "everything;02.01.2024 08:00;1",
    ],
    "off_the_hour.txt": [
        "header",
        *(f"n;{at(hour):%d.%m.%Y %H:%M};1" for hour in (0, 1, 1, 2.5, 4)),
    ],
    "split_zeros.txt": make_meter_file("split_zeros", [0] * 4 + [None] + [0] * 4),
    "two_forms.txt": [
        "header",
        "n;01.01.2024;1",
        *make_meter_file("n", [1] * 23, at(1))[1:],
        "n;02.01.2024;1",
    ],
    "wide.txt": ["header", "n;01.01.2024;1", "n;02.01.2024;1;"],
    "page.txt": ERROR_PAGE,
    "empty.txt": [],
    "clean.txt.bak": make_meter_file("clean", [-1]),
}


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("archive"), **make_archive_tables(METER_FILES)
    )


@pytest.fixture(scope="module")
def scanned_dir(spark, archive_dir, tmp_path_factory):
    """Return a scan output directory that previously held the results for a different archive."""
    out_dir = str(tmp_path_factory.mktemp("scanned"))
    old_archive_dir = write_tables(
        tmp_path_factory.mktemp("earlier"),
        **make_archive_tables({"old.txt": make_meter_file("old", [-1])}),
    )
    scan.anomaly_scan(spark, old_archive_dir, out_dir)
    scan.anomaly_scan(spark, archive_dir, out_dir)
    return out_dir


def read_json_lines(directory: str) -> list[dict]:
    return [
        json.loads(line)
        for file in Path(directory).glob("*.json")
        for line in file.read_text().splitlines()
    ]


def test_ingest_accepts_or_rejects_each_line_idempotently(spark, tables, out_dir):
    valid_lines = ["n;01.01.2024;9", " n ; 01.03.2019 ; 1 234,25", ";01.03.2019 01:00"]
    lines = [*valid_lines, "  ", "n", "n;Time;kWh", "n;01.03.2019;1;"]
    data_dir = tables(**make_archive_tables({"a.txt.txt": lines, "a.TXT": lines}))
    archive.meter_file_ingest(spark, data_dir, out_dir)
    assert collect_sorted_rows(archive.meter_file_ingest(spark, data_dir, out_dir)) == [
        ("a.txt", 2, "n", datetime(2019, 3, 1), 1234.25),
        ("a.txt", 3, None, datetime(2019, 3, 1, 1), None),
    ]
    rejected = read_stored_rows(out_dir, "rejected_lines", "line_no", "reason")
    assert rejected == [(5, "missing_time"), (6, "bad_time"), (7, "too_many_fields")]
    assert summary(out_dir, "meter_file_ingest") == {"accepted": 2, "rejected": 3}


def test_landing_audit_flags_invalid_files_for_refetch_and_stores_error_pages(
    spark, archive_dir, out_dir
):
    archive.landing_audit(spark, archive_dir, out_dir)
    assert read_stored_rows(out_dir, "files_to_refetch", "file_name") == [
        ("empty.txt",),
        ("page.txt",),
    ]
    assert read_stored_rows(out_dir, "error_pages", "line_no", "line") == list(
        enumerate(ERROR_PAGE, 1)
    )


def test_anomaly_report_is_written_as_nested_json(scanned_dir):
    report = {
        entry.pop("node"): entry
        for entry in read_json_lines(f"{scanned_dir}/anomaly_report/nodes")
    }
    parse_error_entry = {
        "status": "ERROR",
        "error": "no line with a readable time",
        "findings": [],
    }
    assert report == {
        "clean": {"status": "OK", "records": 8, "findings": []},
        "everything": {
            "status": "ANOMALY",
            "records": 30,
            "findings": [
                {"type": "missing_timestamps", "count": 3},
                {"type": "negative_values", "count": 1},
                {
                    "type": "spikes",
                    "count": 1,
                    "max_kwh": 100.0,
                    "timestamps": ["2024-01-01 20:00"],
                },
                {"type": "extended_zero_consumption", "count": 1},
            ],
        },
        "off_the_hour": {
            "status": "ANOMALY",
            "records": 5,
            "findings": [{"type": "missing_timestamps", "count": 2}],
        },
        "split_zeros": {"status": "OK", "records": 9, "findings": []},
        "two_forms": {"status": "OK", "records": 25, "findings": []},
        "wide": {
            "status": "ERROR",
            "error": "line 3 has too many fields",
            "findings": [],
        },
        "page": parse_error_entry,
        "empty": parse_error_entry,
    }


def test_scan_writes_negative_value_positions_and_summary_metrics(scanned_dir):
    positions = read_json_lines(f"{scanned_dir}/anomaly_report/negative_positions")
    assert [(entry["node"], entry["line_no"]) for entry in positions] == [
        ("everything", 23)
    ]
    metrics = summary(scanned_dir, "anomaly_scan")
    assert [
        metrics[name]
        for name in ("ok_nodes", "anomaly_nodes", "error_nodes", "findings")
    ] == [3, 2, 3, 5]


def test_quality_report_publishes_all_tables(spark, archive_dir, scanned_dir):
    scan.quality_report(spark, archive_dir, scanned_dir)
    nodes_df = scan.quality_report(spark, archive_dir, scanned_dir)
    assert [row.node for row in nodes_df.collect()] == sorted(
        name[:-4] for name in METER_FILES if name.endswith(".txt")
    )
    assert read_stored_rows(scanned_dir, "quality_report/headline") == [(8, 2, 1, 2)]
    assert read_stored_rows(scanned_dir, "quality_report/type_histogram") == [
        (0, 6),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    assert read_stored_rows(scanned_dir, "quality_report/status_split") == [
        ("ANOMALY", 2, 40),
        ("OK", 3, 60),
    ]
    assert (
        dict(read_stored_rows(scanned_dir, "quality_report/type_counts"))[
            "missing_timestamps"
        ]
        == 2
    )
    series = read_stored_rows(
        scanned_dir, "quality_report/worst_spike_series", "is_spike", "kwh"
    )
    assert len(series) == 30 and series[-2:] == [(False, 1), (True, 100)]
    ranking = read_stored_rows(
        scanned_dir, "quality_report/missing_hours_ranking", "position", "node"
    )
    assert len(ranking) == 8 and ranking[:3] == [
        (1, "everything"),
        (2, "off_the_hour"),
        (3, "clean"),
    ]


def test_views_use_stored_report_without_reading_archive(spark, scanned_dir, data_dir):
    assert collect_sorted_rows(scan.scan_summary(spark, data_dir, scanned_dir)) == [
        (3, 2, 3, 40, 5, 2, 3, 100, "everything")
    ]


def test_single_format_parser_reports_false_gaps(spark, archive_dir):
    loss_df = archive.single_format_loss(spark, archive_dir).filter("lost > 0")
    assert collect_sorted_rows(loss_df) == [("two_forms", "date", 25, 2, 23, 0, 23)]
    report_df = scan.single_format_scan(spark, archive_dir).filter("node = 'two_forms'")
    assert collect_sorted_rows(report_df, "status", "records", "missing_hours") == [
        ("ANOMALY", 2, 23)
    ]


def test_severity_colours_change_only_above_thresholds(spark):
    counts = [
        ("a", 1, 20, 0, 0),
        ("b", 1, 21, 1, 1),
        ("c", 1, 100, 5, 9),
        ("d", 1, 101, 6, 0),
        ("e", *[None] * 4),
    ]
    report_df = spark.createDataFrame(
        counts,
        "node string, records long, missing_hours long, spikes long, zero_runs long",
    )
    assert collect_sorted_rows(
        views.build_node_table(report_df),
        "position",
        "missing_class",
        "spike_class",
        "zero_class",
    ) == [
        (1, "green", "green", "green"),
        (2, "orange", "orange", "orange"),
        (3, "orange", "orange", "orange"),
        (4, "red", "red", "green"),
        (5, "green", "green", "green"),
    ]


def test_ranking_rounds_missing_days_half_to_even_and_breaks_ties_by_node(spark):
    report_df = spark.createDataFrame(
        [("b", 36), ("B", 36), ("c", 12), ("d", 60)], "node string, missing_hours long"
    )
    ranking = collect_sorted_rows(
        views.rank_by_missing_hours(report_df), "position", "node", "missing_days"
    )
    assert ranking == [(1, "d", 2), (2, "B", 2), (3, "b", 2), (4, "c", 0)]


@pytest.mark.parametrize(
    ("other_files", "success"), [({}, True), ({"G1_load_data.csv": ERROR_PAGE}, False)]
)
def test_topology_check_succeeds_only_if_all_files_are_tabular(
    spark, tables, out_dir, other_files, success
):
    data_dir = tables(
        **make_archive_tables(
            {"G1_node.csv": ["", "id,name", "1,a", "2", "3,c,extra"], **other_files}
        )
    )
    assert collect_sorted_rows(archive.topology_file_check(spark, data_dir, out_dir))[
        -1
    ] == ("G1_node.csv", "ok", ",", 2, 2, 1)
    assert summary(out_dir, "topology_file_check")["success"] is success
    assert bool(read_stored_rows(out_dir, "topology_error_pages")) is not success


def test_topology_ingest_applies_schema_by_column_position(spark, tables, out_dir):
    files = {
        "G1_bus.csv": [";" * 12, "a;3;0;0;0;0;7;1;0;22;1;1.05;0.95", ";" * 13],
        "G1_branch.csv": [";" * 20, "a; b ;2.5E-04;1,5;0;12;0;0;0;0;1"],
        "G2_branch.csv": ERROR_PAGE[:1],
    }
    branches_df = archive.topology_file_ingest(
        spark, tables(**make_archive_tables(files)), out_dir
    )
    assert collect_sorted_rows(branches_df) == [
        ("G1_branch.csv", 2, "a", "b", 0.00025, None, 12, 1)
    ]
    assert read_stored_rows(
        out_dir, "exported_buses", "bus_i", "bus_type", "bus_area", "vmin"
    ) == [("a", 3, 7, 0.95)]
    rejected = read_stored_rows(
        out_dir, "rejected_topology_lines", "file_name", "reason"
    )
    assert rejected == [("G1_bus.csv", "too_many_fields"), ("G2_branch.csv", "html")]
