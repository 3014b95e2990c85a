"""Test helpers for configuring sessions, running reference SQL queries and comparing results."""

import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from quarterhouse import definitions
from quarterhouse.config import PREFIX

# Low thresholds let small inputs exercise the code paths for hot keys, large lookup tables and large files.
LARGE_SCALE_SETTINGS = {"hotKeyRows": 2, "broadcastBytes": 0, "wholeFileBytes": 60}


def configure(spark: SparkSession, **settings: object) -> SparkSession:
    """Apply library settings to the session and return it."""
    for name, value in settings.items():
        spark.conf.set(PREFIX + name, str(value))
    return spark


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so downstream jobs do not need Python workers to read it."""
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table([*zip(*rows)] or [[]] * len(names), names=names), schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def supplied(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(query))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB."""
    return run_duckdb_query(definitions.statement(name), data_dir)


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted ascending with nulls first, selecting only ``columns`` if given."""
    table = _to_arrow_table(result)
    table = table.select(columns) if columns else table
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as :func:`rows_of`."""
    return sorted(rows, key=lambda row: [*map(_sort_key, row)])


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame matches the expected rows, ignoring row order and float rounding error."""
    actual = [
        tuple(pytest.approx(x, abs=1e-9) if isinstance(x, float) else x for x in row)
        for row in rows_of(result)
    ]
    assert actual == sort_rows(expected), actual


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in sort_columns]
    min_rows = min(actual.num_rows, expected.num_rows)
    actual_sorted, expected_sorted = (
        table.sort_by(sort_keys).slice(0, min_rows) for table in (actual, expected)
    )
    for i in np.flatnonzero(
        ~np.all(
            [*map(_values_match, actual_sorted.columns, expected_sorted.columns)],
            axis=0,
        )
    ):
        raise AssertionError(
            f"{actual_sorted.slice(i, 1).to_pylist()} instead of {expected_sorted.slice(i, 1).to_pylist()}"
        )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(found: pa.ChunkedArray, wanted: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(found.type):
        same_values = np.isclose(
            found.to_numpy(), wanted.to_numpy(), rtol=1e-12, atol=1e-6, equal_nan=True
        )
    else:
        same_values = pc.equal(found, wanted).fill_null(True).to_numpy()
    return same_values & pc.equal(found.is_null(), wanted.is_null()).to_numpy()
