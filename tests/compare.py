"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from outyears.definitions import build_sql_definition
from outyears.operators.columns import clear_of_derived
from outyears.schema import TABLE_SCHEMAS


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns, or of all columns by default."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return list(zip(*values))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in ["ledger_lines", *TABLE_SCHEMAS]:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                table = pq.read_table(path)
                if table_name == "ledger_lines":
                    table = table.rename_columns(
                        list(map(clear_of_derived, table.column_names))
                    )
                conn.register(table_name, table)
        return pa.table(conn.sql(build_sql_definition(query_name)))


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    expected = run_reference_sql(query_name, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), collect_rows(expected))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding errors cannot reorder rows with distinct keys."""
    exact = [
        (i, repr(v))
        for i, v in enumerate(row)
        if v is not None and not isinstance(v, float)
    ]
    return exact, [(i, v) for i, v in enumerate(row) if isinstance(v, float)]


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.items()), list(wanted.items()))
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
