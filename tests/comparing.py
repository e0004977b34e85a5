"""Helpers for running reference SQL in DuckDB and comparing tables regardless of row order."""

import math

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.plans.sql import get_expected_sql
from hazeline.sources.tables import SCHEMAS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() - {"archive_files"}:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(get_expected_sql(name)).to_arrow_table()


def run_reference_sql_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    return run_reference_sql(name, data_dir).to_pandas()


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing for floating-point error."""
    actual_table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual_table), _to_tuples(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    row_pairs = zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))
    mismatches = [
        (a, b) for a, b in row_pairs if a != b and not all(map(_is_close, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[str]:
    dtypes = table.schema.types
    return [
        f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)
        for dtype in dtypes
    ]


def _sort_key(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 5) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
