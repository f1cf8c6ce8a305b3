"""Helpers for comparing Spark results with DuckDB reference results computed from the same tables."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterloom.jobs.catalog import JOBS
from meterloom.sources.tables import SCHEMAS


def load_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has no SQL equivalent."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each input table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    }
    rounded_columns = {
        field.name: pc.round(table[field.name], 6)
        for field in table.schema
        if pa.types.is_floating(field.type)
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _mismatch_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    null_mismatch = pc.not_equal(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        return null_mismatch | ~np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    if pa.types.is_nested(actual.type):
        return np.array(
            [
                left != right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ],
            dtype=bool,
        )
    return null_mismatch | pc.not_equal(actual, expected).fill_null(False).to_numpy()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} is not {expected_field}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(_mismatch_mask(actual[name], expected[name]))
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, such as\n"
            f"{actual.take(mismatch_indices[:3]).to_pylist()}\ninstead of\n{expected.take(mismatch_indices[:3]).to_pylist()}"
        )
