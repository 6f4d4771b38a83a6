"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybridge.sources.schemas import SCHEMAS
from tallybridge.sources.tables import table_path


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    """Round an exact fraction to ``places`` decimal places, with ties away from zero."""
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}E-{places}")


def run_in_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for doubles."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query; return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_in_duckdb(sql, data_dir)
    assert _column_signatures(actual) == _column_signatures(
        expected
    ), f"{_column_signatures(actual)} != {_column_signatures(expected)}"
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return repr(exact_values), [
        (value is None, round(value or 0.0, 6))
        for value in row
        if isinstance(value, float | None)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
