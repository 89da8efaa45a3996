"""Helpers for reading job output and comparing it with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wagescope.sources.results import ResultFolder


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and tolerating floating-point summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by `sort_cols` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def read_report(folder: ResultFolder, name: str) -> pd.DataFrame:
    """Read a job's summary report, which must be a single CSV file."""
    (csv_path,) = Path(folder.path(name)).glob("*.csv")
    return pd.read_csv(csv_path, float_precision="round_trip")


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
