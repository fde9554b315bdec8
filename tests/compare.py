"""Helpers to compare results with expected rows or DuckDB, and to inspect files and query plans."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    _assert_rows_equal(list(map(tuple, df.collect())), expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert column names, types and rows match DuckDB's (relative tolerance 1e-9 for doubles)."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    _assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def _normalize_type(dtype: pa.DataType):
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    return str(dtype)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def list_partition_files(folder: str, partition_value: str) -> set[Path]:
    """Return a partition's files. Spark never reuses a file name, so a rewrite changes the set."""
    files = set(
        Path(folder.removeprefix("file:")).glob(f"**/*={partition_value}/part-*")
    )
    assert files
    return files


@contextmanager
def off_limits(folder: str, *partition_values: object) -> Iterator[None]:
    """Temporarily corrupt partitions so that reads fail, and assert they are not rewritten."""

    def list_files() -> set[Path]:
        return {
            file
            for value in partition_values
            for file in list_partition_files(folder, value)
        }

    original_contents = {file: file.read_bytes() for file in list_files()}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    assert list_files() == set(original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
