"""Helpers for comparing Spark results against their SQL definitions run in DuckDB."""

import math
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.definitions import load_sql_definition
from meterline.sources.inputs import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(data_dir: str, name: str, *columns: str) -> list[dict]:
    """Run a SQL definition and return its rows, selecting `columns` (all by default)."""
    table = run_sql(data_dir, load_sql_definition(name))
    return table.select(columns or table.column_names).to_pylist()


def list_table_files(df: DataFrame) -> set[tuple[str, int]]:
    """Return the path and modification time of each of a table's data files."""
    paths = [unquote(urlsplit(uri).path) for uri in df.inputFiles()]
    return {(path, Path(path).stat().st_mtime_ns) for path in paths}


def as_arrow(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table with timezone-naive UTC timestamps."""
    table = df.toArrow()
    naive_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted by all columns with nulls last."""
    table = as_arrow(df)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*sorted_table.to_pydict().values()))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last, since their values may differ by rounding error.
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return list(
        zip(
            *table.sort_by([(name, "ascending") for name in sort_columns])
            .to_pydict()
            .values()
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def assert_matches_definition(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    table = as_arrow(result) if isinstance(result, DataFrame) else result
    assert_same_table(table, run_sql(data_dir, load_sql_definition(name)))
