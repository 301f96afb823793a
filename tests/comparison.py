"""Check that Spark and DuckDB results have the same columns, types and rows, ignoring row order."""

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidebook.queries import get_query_catalog
from tidebook.sources.captures import CAPTURES


def reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query's full result, or None if there is none."""
    return getattr(
        importlib.import_module(f"{get_query_catalog()[name].__module__}_sql"),
        name.upper(),
        None,
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in CAPTURES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    actual = _normalize_table(actual.toArrow())
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-10, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def _normalize_table(table: pa.Table) -> pa.Table:
    """Drop time zones and nullability, then sort rows by all columns, with floating-point columns last."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, dtypes)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
