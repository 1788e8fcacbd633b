"""Compares a DataFrame with the result of a DuckDB query: column names, types and all rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str | Path) -> None:
    expected = connect(data_dir).sql(query)
    actual_types = {
        name: _DUCKDB_TYPES.get(dtype, dtype.upper()) for name, dtype in actual.dtypes
    }
    expected_types = dict(zip(expected.columns, map(str, expected.types), strict=True))
    assert (
        actual_types == expected_types
    ), f"found columns {actual_types}, expected {expected_types}"
    # Put floating-point columns last so that sorted rows align on the columns compared exactly.
    columns = sorted(
        actual_types, key=lambda name: (actual_types[name] in ("FLOAT", "DOUBLE"), name)
    )
    expected_rows = expected.select(*[f'"{name}"' for name in columns]).fetchall()
    assert_same_rows(
        [tuple(row[name] for name in columns) for row in actual.collect()],
        expected_rows,
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(
        sorted(map(tuple, actual), key=repr),
        sorted(map(tuple, expected), key=repr),
        strict=False,
    ):
        assert all(map(_is_close, row, expected_row)) and len(row) == len(
            expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9)
    return value == wanted
