"""Tests for landing downloaded files in the input tables. All files, including the error page, are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from meterloom.jobs import archive, integration, landing, live, scan
from meterloom.sources.tables import read_table
from tests.faults import SimulatedCrash, stopping_at
from tests.tables import make_forecast_body, collect_sorted_rows, read_stored_rows


@pytest.fixture
def download(tmp_path):
    """Return a function that writes a file to the download directory with an mtime of noon UTC on a July 2023 day."""

    def write_file(name: str, content: bytes, day: int = 1) -> str:
        path = tmp_path / "downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        mtime = datetime(2023, 7, day, 12, tzinfo=UTC).timestamp()
        os.utime(path, (mtime, mtime))
        return str(tmp_path / "downloads")

    return write_file


def test_line_numbers_are_preserved_across_input_splits(
    spark, configure, download, data_dir
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [
        f"line {number};{'ø' * (number % 7)}" if number % 10 else ""
        for number in range(1, 901)
    ]
    download("short.txt", b"only line")
    landing.land_archive(
        spark, download("long.txt", "\n".join([*lines, ""]).encode()), data_dir
    )
    assert collect_sorted_rows(read_table(spark, data_dir, "file_lines")) == [
        *(("long.txt", number, line) for number, line in enumerate(lines, 1)),
        ("short.txt", 1, "only line"),
    ]


def test_landing_rerun_appends_only_new_files(spark, download, data_dir):
    landing.land_archive(spark, download("a b+c 100%.txt", b"header\n"), data_dir)
    landed_files = landing.land_archive(
        spark, download("later.txt", b"header\n"), data_dir
    )
    local_noon = datetime(2023, 7, 1, 14)
    assert collect_sorted_rows(landed_files) == [
        ("a b+c 100%.txt", None, local_noon),
        ("later.txt", None, local_noon),
    ]
    assert collect_sorted_rows(
        read_table(spark, data_dir, "file_lines"), "file_name"
    ) == collect_sorted_rows(landed_files, "file_name")


def test_redownloaded_file_replaces_corrupt_version_and_is_rescanned(
    spark, download, data_dir, out_dir
):
    landing.land_archive(
        spark, download("n.txt", b"<html>\nNot found\n</html>\n"), data_dir
    )
    scan.incremental_anomaly_scan(spark, data_dir, out_dir)
    download_dir = download("n.txt", b"header\nn;01.03.2021;1\n", day=2)
    manifest = Path(out_dir, "manifest.csv")
    manifest.write_text("name,size\nn.txt,22\n")
    with stopping_at(
        landing, "append_to_table", lambda _, name, rows: name == "landed_files"
    ), pytest.raises(SimulatedCrash):
        landing.land_archive(spark, download_dir, data_dir, str(manifest))
    for _ in range(2):
        landed_files = landing.land_archive(
            spark, download_dir, data_dir, str(manifest)
        )
    assert collect_sorted_rows(landed_files) == [
        ("n.txt", 22, datetime(2023, 7, 2, 14))
    ]
    assert collect_sorted_rows(archive.landing_audit(spark, data_dir)) == [
        ("n.txt", 2, 22, 22, "ok")
    ]
    scan.incremental_anomaly_scan(spark, data_dir, out_dir)
    assert read_stored_rows(out_dir, "standing_report", "status") == [("OK",)]


def test_streaming_ingest_counts_only_latest_file_version(
    spark, download, data_dir, out_dir
):
    download("kept.txt", b"header\nkept;01.03.2021;7\n")
    download("emptied.txt", b"header\nemptied;01.03.2021;8\n")
    landing.land_archive(
        spark, download("n.txt", b"header\nn;01.03.2021;1\nn;02.03.20"), data_dir
    )
    assert landing.streamed_readings(spark, data_dir, out_dir).isEmpty()
    live.stream_file_ingest(spark, data_dir, out_dir)
    download("emptied.txt", b"", day=2)
    landing.land_archive(
        spark,
        download("n.txt", b"header\nn;01.03.2021;1\nn;02.03.2021;2\n", day=2),
        data_dir,
    )
    for run_out_dir in (out_dir, None):
        records = live.stream_file_ingest(spark, data_dir, run_out_dir)
        file_stats = collect_sorted_rows(
            records, "file_name", "accepted", "rejected", "total_kwh"
        )
        assert file_stats == [("kept.txt", 1, 0, 7), ("n.txt", 2, 0, 3)]
    readings = landing.streamed_readings(spark, data_dir, out_dir)
    assert collect_sorted_rows(readings, "file_node", "kwh") == [
        ("kept", 7),
        ("n", 1),
        ("n", 2),
    ]


def test_landing_audit_classifies_download_failures(
    spark, download, data_dir, tmp_path
):
    bom_crlf_content = "\ufeffNode;Time;kWh\r\nn;01.03.2021;1,5".encode()
    download("whole.txt", bom_crlf_content)
    download("cut.txt", bom_crlf_content[:-4])
    download("page.csv", b"<html></html>\n")
    download_dir = download("empty.txt", b"")
    manifest = tmp_path / "manifest.csv"
    manifest.write_text(
        "name,size\n"
        + "".join(
            f"{name}.txt,{len(bom_crlf_content)}\n" for name in ("whole", "cut", "lost")
        )
    )

    landing.land_archive(spark, download_dir, data_dir, str(manifest))
    assert dict(
        collect_sorted_rows(
            archive.landing_audit(spark, data_dir), "file_name", "status"
        )
    ) == {
        "whole.txt": "ok",
        "cut.txt": "size_mismatch",
        "page.csv": "html",
        "empty.txt": "empty",
        "lost.txt": "empty",
    }


def test_forecast_landing_is_idempotent_and_preserves_area(spark, download, data_dir):
    body = make_forecast_body(
        {"2023-07-01T13:00:00Z": {"air_temperature": 21.5}}
    ).encode()
    download("area=7/today.json", body)
    download_dir = download("area=8/today.json", body)
    landing.land_forecasts(spark, download_dir, data_dir)
    payloads = landing.land_forecasts(spark, download_dir, data_dir)
    assert collect_sorted_rows(payloads, "area", "fetched_at") == [
        (7, datetime(2023, 7, 1, 12)),
        (8, datetime(2023, 7, 1, 12)),
    ]
    assert collect_sorted_rows(
        integration.weather_forecast_ingest(spark, data_dir), "area", "air_temp_c"
    ) == [(7, 21.5), (8, 21.5)]


def test_national_balance_is_landed_as_whole_file(spark, download, data_dir):
    landing.land_national_balances(
        spark, download("balance.csv", b",Import 2021,Import 2022\n,5,6\n"), data_dir
    )
    assert collect_sorted_rows(
        integration.national_balance_ingest(spark, data_dir)
    ) == [("Import", 2021, 5), ("Import", 2022, 6)]
