"""Helpers for comparing a job's output with the expected rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB, with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, counting duplicates. Doubles are compared with a small tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert_same_order(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key))


def assert_same_order(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for `sql`."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"got {actual.column_names}, expected {expected.column_names}"
    for field, expected_field in zip(actual.schema, expected.schema, strict=True):
        assert (
            field.type.id == expected_field.type.id
        ), f"{field.name} is {field.type}, expected {expected_field.type}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _values_equal(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float | int):
        return math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key that compares doubles last, so rounding errors cannot misalign rows."""
    exact_keys = [
        (
            value is not None,
            "" if isinstance(value, float) else _to_comparable_string(value),
        )
        for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_keys, [
        (math.isnan(value), 0.0 if math.isnan(value) else value) for value in doubles
    ]


def _to_comparable_string(value: object) -> str:
    return str(value.timestamp()) if hasattr(value, "timestamp") else str(value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output. After an action on `df`, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
