"""Helpers for comparing job results with reference SQL queries run on DuckDB."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter

from tallyhouse.plain_sql import build_sql_query


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query with each input in `data_dir` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, build_sql_query(query_name)).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-9
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"got {row}, not {expected_row}"
                    for row, expected_row in pairs
                    if row[name] != expected_row[name]
                )
            )


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, build_sql_query(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plans of DataFrames written in this context, since results read back from storage lose them."""
    plans = []

    def patch_writer(method: str):
        original_write = getattr(DataFrameWriter, method)

        def capture_and_write(
            writer: DataFrameWriter, target: str, **options: str
        ) -> None:
            plans.append(get_physical_plan(writer._df))
            original_write(writer, target, **options)

        return patch.object(DataFrameWriter, method, capture_and_write)

    with patch_writer("parquet"), patch_writer("saveAsTable"):
        yield plans


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )
