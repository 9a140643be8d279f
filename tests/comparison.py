"""Compare Spark and DuckDB results via Arrow, so time zone settings have no effect."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in (
            entry for entry in Path(data_dir).glob("*.parquet") if entry.stem in sql
        ):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(_cast_to_utc(column).to_pylist() for column in table.columns)))


def assert_rows_equal(actual: Result, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(expected)
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    assert not (missing or extra), (
        f"{len(missing)} missing, such as {missing[:3]}; "
        f"{len(extra)} surplus, such as {extra[:3]}"
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-5) if isinstance(value, float) else value
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column
