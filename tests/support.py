"""Helpers for comparing Spark's results with expected rows and with DuckDB."""

import io
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from patronage.plans.cross_checks import build_cross_check_sql
from patronage.schemas import TableSpec
from patronage.sources.scratch import create_small_df
from patronage.sources.tables import VersionedLocation, Version

# Force small inputs through the code paths that large inputs take on a cluster: joins are shuffled
# and salted, and groups span partitions. The time zone has daylight-saving gaps.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
}

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[SparkSession]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield spark
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``. Missing columns default to null."""
    return create_small_df(
        spark, [[row.get(name) for name in spec.columns] for row in rows], spec.ddl
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(commit_number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after a job commits its ``commit_number``-th version."""
    original_commit = VersionedLocation._commit
    commit_counter = itertools.count(1)

    def commit_or_crash(location: VersionedLocation, version: Version) -> Version:
        if not version.folders or next(commit_counter) != commit_number:
            return original_commit(location, version)
        if after:
            original_commit(location, version)
        raise SimulatedCrash("stopped for the test")

    with (
        mock.patch.object(VersionedLocation, "_commit", commit_or_crash),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each shop table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("shop_*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(
    data_dir: str | Path, name: str, select: str = "*", extra_clauses: str = ""
) -> list[tuple]:
    """Run the named cross-check query in DuckDB and return its rows."""
    statement = f"SELECT {select} FROM ({build_cross_check_sql(name)}) {extra_clauses}"
    return connect_duckdb(data_dir).execute(statement).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[tuple], float_positions: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value)
            for position, value in enumerate(row)
            if position not in float_positions
        ]
        return exact_values, [
            round(row[position] or 0, 4) for position in sorted(float_positions)
        ]

    return sorted(rows, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if None not in (left, right) and float in (type(left), type(right)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point rounding error."""
    actual_rows, expected_rows = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(map(tuple, rows))
        for rows in (actual, expected)
    )
    float_positions = {
        i
        for row in actual_rows + expected_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    for left, right in zip(
        _sort_rows(actual_rows, float_positions),
        _sort_rows(expected_rows, float_positions),
    ):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``statement``."""
    expected = connect_duckdb(data_dir).sql(statement)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
