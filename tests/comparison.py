"""Assertions that compare Spark results with DuckDB reference queries."""

import math
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.sources.feeds import FEED_COLUMNS
from tests.feeds import NEXT_YEAR_FEED

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def assert_matches_sql(
    result_df: DataFrame, query: str, feeds_dir: str, ordered: bool = False
) -> None:
    """Assert that `result_df` has the same schema and rows as `query` run on the Parquet feeds in `feeds_dir`."""
    with duckdb.connect() as connection:
        for feed in [*FEED_COLUMNS, NEXT_YEAR_FEED]:
            connection.execute(
                f"CREATE VIEW {feed} AS FROM read_parquet('{feeds_dir}/{feed}.parquet')"
            )
        expected_schema = connection.sql(f"DESCRIBE {query}").fetchall()
        expected_rows = connection.sql(query).fetchall()
    assert result_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(result_df.collect(), expected_rows, ordered)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, tolerating floating-point error from a different summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
