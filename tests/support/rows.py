"""Build small test tables and compare results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymesh.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[Sequence]


def timestamp_at(**offset: float) -> datetime:
    """Return 2025-03-03 00:00 plus a ``timedelta`` offset (``days``, ``hours``, etc.)."""
    return datetime(2025, 3, 3) + timedelta(**offset)


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null.

    ``schema`` is a DDL string or the name of a standard table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from the same inputs as :func:`create_arrow_table`."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def to_tuples(rows: Rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both results have the same rows, including duplicates, in any order.

    Doubles are compared with a tolerance because rounding depends on summation order.
    """
    actual = sorted(to_tuples(actual), key=_row_sort_key)
    expected = sorted(to_tuples(expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-8)
    return got == wanted
