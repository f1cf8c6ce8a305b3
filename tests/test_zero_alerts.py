"""Compare zero-run alerts against a pure-Python reference implementation after each batch."""

from itertools import groupby
from random import Random

from meterloom.sources.store import Store
from meterloom.sources.tables import read_table
from meterloom.streaming.zero_alerts import ZeroRunAlertHandler
from tests.tables import at, collect_sorted_rows, write_tables

MAX_NORMAL_ZERO_RUN = 3


def reference_alerts(readings):
    latest_kwh = {(node, ts): kwh for _, node, ts, kwh, _ in sorted(readings)}
    for node, node_keys in groupby(sorted(latest_kwh), lambda key: key[0]):
        node_keys = list(node_keys)
        for is_zero, run in groupby(node_keys, lambda key: latest_kwh[key] == 0):
            timestamps = [ts for _, ts in run]
            if is_zero and len(timestamps) > MAX_NORMAL_ZERO_RUN:
                yield node, timestamps[0], timestamps[MAX_NORMAL_ZERO_RUN], timestamps[
                    -1
                ], len(timestamps), timestamps[-1] == node_keys[-1][1]


def test_alerts_match_reference_after_out_of_order_and_replayed_batches(
    spark, tmp_path, out_dir
):
    rng = Random(3)
    all_rows = []
    handler = ZeroRunAlertHandler(Store(spark, out_dir), MAX_NORMAL_ZERO_RUN)
    for batch_id, first_hour in enumerate([0, 60, 1000, 700, 1030]):
        batch_rows = []
        for reading_id in range(len(all_rows), len(all_rows) + 1500):
            ts = at(first_hour + 3 * rng.randrange(20))
            kwh = rng.choice([0.0] * 8 + [1.0, None])
            batch_rows.append(
                (reading_id, f"n{int(400 * rng.random() ** 2)}", ts, kwh, ts)
            )
        all_rows += batch_rows
        batch_df = read_table(
            spark,
            write_tables(tmp_path / str(batch_id), readings=batch_rows),
            "readings",
        )
        for _ in range(2 if batch_id == 3 else 1):
            handler(batch_df, batch_id)
        assert sorted(collect_sorted_rows(handler.table.read())) == list(
            reference_alerts(all_rows)
        )
