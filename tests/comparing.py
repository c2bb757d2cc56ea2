"""Assertions that compare results as multisets of rows, ignoring row order."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from measurelake.plain_sql import load_sql
from measurelake.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and any extra named tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the result matches the named SQL query on every column the query returns."""
    expected = run_sql(load_sql(query_name), data_dir)
    assert_same_rows(result_df.toArrow().select(expected.schema.names), expected)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    actual_rows = Counter(_rows(actual))
    expected_rows = Counter(_rows(expected))
    surplus, missing = (
        sorted(diff.elements(), key=_order)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    mismatches = [
        (a, b) for a, b in zip(surplus, missing) if not all(map(_is_close, a, b))
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{len(surplus)} surplus, {len(missing)} missing"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got, then expected: {mismatches[:2]}"


def _normalize_types(table: pa.Table | DataFrame) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _rows(table: pa.Table):
    return zip(
        *(
            [v if v == v else "NaN" for v in column.to_pylist()]
            for column in table.columns
        )
    )


def _order(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
