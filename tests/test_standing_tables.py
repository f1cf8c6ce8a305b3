"""Incrementally updated tables stay consistent no matter where a job fails."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, substring

from meterloom.rules import InvalidParameterError
from meterloom.sources.standing import BatchLog, IncrementalTable, create_sharded_table
from meterloom.sources.store import Store
from tests.faults import SimulatedCrash, stopping_at
from tests.tables import collect_sorted_rows, list_stored_files, read_stored_rows

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


@pytest.fixture
def table(spark, out_dir):
    """Return a function that opens a table partitioned by the first letter of its keys."""
    return lambda: IncrementalTable(
        Store(spark, out_dir), "table", SCHEMA, "letter", substring("key", 1, 1)
    )


def test_upsert_rewrites_only_affected_partitions(table, rows, out_dir):
    table().upsert(rows(a1=1, a2=2, b1=3), ["key"])
    files_before = list_stored_files(out_dir, "table")
    table().upsert(rows(a2=20, c1=4), ["key"])
    assert dict(collect_sorted_rows(table().read())) == {
        "a1": 1,
        "a2": 20,
        "b1": 3,
        "c1": 4,
    }
    assert {
        file.parts[-3] for file in files_before & list_stored_files(out_dir, "table")
    } == {"letter=b"}


def test_swap_can_empty_partition(table, rows):
    table().replace(rows(a1=1, b1=2, c1=3))
    table().swap(rows(a1=1, b1=2), rows(b2=5))
    assert collect_sorted_rows(table().read()) == [("b2", 5), ("c1", 3)]


def test_interrupted_write_is_atomic(table, rows, out_dir):
    table().replace(rows(a1=0, b1=0))
    table().upsert(rows(a1=1, b1=1), ["key"])
    with stopping_at(IncrementalTable, "_publish"), pytest.raises(SimulatedCrash):
        table().upsert(rows(a1=2, b1=2, c1=2), ["key"])
    assert read_stored_rows(out_dir, "table") == [("a1", 1), ("b1", 1)]

    # Simulate the same upsert crashing between partition writes or while writing the manifest.
    for file in Path(out_dir, "table", "letter=a", "slot=0").iterdir():
        file.unlink()
    Path(out_dir, "table", "._manifest-1.json.crc").unlink(missing_ok=True)
    Path(out_dir, "table", "_manifest-1.json").write_text(
        '{"version": 3, "slots": {"a"'
    )
    assert collect_sorted_rows(table().read()) == [("a1", 1), ("b1", 1)]

    table().swap(rows(b1=1), rows(a2=3))
    assert read_stored_rows(out_dir, "table") == [("a1", 1), ("a2", 3)]


def test_replayed_batch_is_accumulated_once(spark, rows, out_dir):
    totals = create_sharded_table(
        Store(spark, out_dir), "totals", f"{SCHEMA}, batch bigint", "key", shards=3
    )
    for batch_id, batch_df in (
        (0, rows(a=1, b=1)),
        (1, rows(b=2, c=2)),
        (1, rows(b=2, c=2)),
    ):
        totals.accumulate(
            batch_id,
            batch_df,
            ["key"],
            {"value": lambda col_name: F.sum(col_name).cast("int")},
        )
    assert collect_sorted_rows(totals.read(), "key", "value") == [
        ("a", 1),
        ("b", 3),
        ("c", 2),
    ]
    with pytest.raises(InvalidParameterError, match="shard_of_3"):
        create_sharded_table(
            Store(spark, out_dir), "totals", SCHEMA, "key", shards=4
        ).read()


def test_batch_log_append_is_idempotent(spark, rows, out_dir):
    log = BatchLog(
        Store(spark, out_dir), "log", SCHEMA, format_string("2024-%02d", "value")
    )
    assert collect_sorted_rows(log.read()) == []
    log.append(0, rows(a=1, b=2))
    log.append(1, rows(c=2))
    log.append(1, rows(c=2))
    assert collect_sorted_rows(log.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_sorted_rows(log.read(["2024-02", "2024-03"], before_batch=1)) == [
        ("b", 2)
    ]
