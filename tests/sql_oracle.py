"""Helpers for comparing a DataFrame with the result of DuckDB SQL over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.plans.inputs import WITH_TRIPS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match, ignoring row order and floating-point error from summation order."""
    with connect(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [row[:2] for row in connection.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        )
        assert actual_schema == expected_schema
        order_by = ", ".join(
            f'"{name}"'
            for name, dtype in sorted(actual_schema, key=lambda col: col[1] == "DOUBLE")
        )
        actual, expected = (
            connection.sql(f"SELECT * FROM {name} ORDER BY {order_by}").to_arrow_table()
            for name in ("actual", "expected")
        )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a SELECT that may use `trips`, `rates` and the other CTEs shared by the reference queries."""
    with connect(data_dir) as connection:
        return connection.sql(f"{WITH_TRIPS} {sql}").df()
