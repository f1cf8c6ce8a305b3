"""Test helpers for building small input tables and reading results as plain tuples."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from meterloom.sources.tables import SCHEMAS

START = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float, start: datetime = START) -> datetime:
    """Return the timestamp ``hours`` hours after ``start``."""
    return start + timedelta(hours=hours)


def append_to_table(
    data_dir: str | Path, name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append one Parquet file to a table. Rows are dicts or tuples in column order; omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: str | Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_to_table(data_dir, name, tables.pop(name, []))
    assert not tables, f"no such tables: {sorted(tables)}"
    return str(data_dir)


def hourly_readings(
    start: datetime = START, **values_by_node: Sequence[float | None]
) -> list[tuple]:
    """Build feed rows with one reading per node per hour, each received five minutes after its event time."""
    points = [
        (node, hour, kwh)
        for node, values in values_by_node.items()
        for hour, kwh in enumerate(values)
    ]
    return feed_rows(points, start)


def feed_rows(points: Iterable[tuple], start: datetime = START) -> list[tuple]:
    """Build feed rows from ``(node, hour, kwh)`` points, assigning sequential reading IDs in input order."""
    return [
        (reading_id, node, at(hour, start), kwh, at(hour, start) + timedelta(minutes=5))
        for reading_id, (node, hour, kwh) in enumerate(points, 1)
    ]


def make_archive_tables(
    files: Mapping[str, Sequence[str]], landed_at: datetime = START
) -> dict[str, list[tuple]]:
    """Build ``file_lines`` and ``landed_files`` rows from a mapping of file names to lines."""
    return {
        "file_lines": [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "landed_files": [
            (name, sum(len(line.encode()) + 1 for line in lines), landed_at)
            for name, lines in files.items()
        ],
    }


def make_meter_file(
    node: str, values: Sequence[float | None], start: datetime = START
) -> list[str]:
    """Build the lines of a meter file with one reading per hour."""
    formatted = (
        "" if kwh is None else f"{kwh:.3f}".replace(".", ",") for kwh in values
    )
    return [
        "Node;Time;kWh",
        *(
            f"{node};{at(hour, start):%d.%m.%Y %H:%M};{kwh}"
            for hour, kwh in enumerate(formatted)
        ),
    ]


def make_forecast_body(details_by_time: Mapping[str, dict | None]) -> str:
    """Build the JSON body of a forecast response."""
    entries = [
        {"time": time, "data": {"instant": {"details": details}}}
        for time, details in details_by_time.items()
    ]
    return json.dumps({"properties": {"timeseries": entries}}, indent=1)


def summary(out_dir: str, name: str) -> dict:
    """Read the summary metrics written by a job."""
    return json.loads((Path(out_dir) / f"{name}.json").read_text())


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def list_stored_files(out_dir: str, name: str) -> set[Path]:
    """Return the Parquet files in the slots listed in a table's latest manifest, or all if there is no manifest."""
    table_dir = Path(out_dir) / name
    assert table_dir.is_dir(), f"{name} was not written"
    manifests = [
        json.loads(file.read_text()) for file in table_dir.glob("_manifest-?.json")
    ]
    if not manifests:
        return set(table_dir.rglob("*.parquet"))
    latest = max(manifests, key=lambda manifest: manifest["version"])
    slot_dirs = (
        table_dir / f"{latest['partition']}={value}" / f"slot={slot}"
        for value, slot in latest["slots"].items()
    )
    return {file for slot_dir in slot_dirs for file in slot_dir.glob("*.parquet")}


def read_stored_rows(out_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read an output table without Spark, returning sorted tuples like ``collect_sorted_rows``."""
    files = [str(file) for file in list_stored_files(out_dir, name)]
    if not files:
        return []
    dataset = ds.dataset(
        files, partitioning="hive", partition_base_dir=f"{out_dir}/{name}"
    )
    table = dataset.to_table(columns=list(columns or pq.read_schema(files[0]).names))
    return _sort_rows(row.values() for row in table.to_pylist())
