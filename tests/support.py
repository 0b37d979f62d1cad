"""Helpers for building test inputs and comparing Spark results with DuckDB or expected rows."""

import io
import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starloom import schemas
from starloom.sources.tables import Table
from starloom.sql_equivalents import build_sql

SNAPSHOT_SCHEMAS = {
    **schemas.BRONZE,
    **schemas.FEEDS,
    "extract_lines": schemas.EXTRACT_LINES_SCHEMA,
}
# The last digits of floating-point sums depend on summation order, so these columns are compared
# in single precision.
FLOAT_SUM_COLUMNS = {"revenue_bridge": "after_mix"}


def write_snapshot(snapshot_dir: Path, **tables: list[tuple]) -> str:
    """Write a snapshot directory of Parquet files. Omitted tables are written empty."""
    snapshot_dir.mkdir(exist_ok=True)
    for name, schema in SNAPSHOT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, snapshot_dir / f"{name}.parquet")
    return str(snapshot_dir)


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``base_dir`` from a mapping of relative path to content."""
    base_dir.mkdir(exist_ok=True)
    for relative_path, text in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(text.encode())
    return str(base_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def connect_duckdb(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in SNAPSHOT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{snapshot_dir}/{table}.parquet')"
        )
    return connection


def connect_duckdb_with_result(
    snapshot_dir: str | Path, result: pa.Table
) -> duckdb.DuckDBPyConnection:
    """Connect via ``connect_duckdb`` and load a Spark result into the ``result`` table."""
    connection = connect_duckdb(snapshot_dir)
    connection.register("from_spark", result)
    connection.execute("CREATE TABLE result AS FROM from_spark")
    return connection


def assert_equals_sql(
    result: pa.Table, query_name: str, snapshot_dir: str | Path
) -> None:
    """Assert that the result matches its SQL equivalent in schema and rows, including duplicates."""
    connection = connect_duckdb_with_result(snapshot_dir, result)
    connection.execute(f"CREATE TABLE expected AS {build_sql(query_name)}")

    def get_schema(table: str) -> list[tuple]:
        return [column[:2] for column in connection.sql(f"DESCRIBE {table}").fetchall()]

    def sample_diff(left: str, right: str) -> list[tuple]:
        return connection.sql(
            f"FROM {left} EXCEPT ALL FROM {right} ORDER BY ALL LIMIT 3"
        ).fetchall()

    assert get_schema("result") == get_schema("expected"), (
        get_schema("result"),
        get_schema("expected"),
    )
    if column := FLOAT_SUM_COLUMNS.get(query_name):
        for table in ("result", "expected"):
            connection.execute(f"UPDATE {table} SET {column} = {column}::FLOAT")
    unexpected = sample_diff("result", "expected")
    missing = sample_diff("expected", "result")
    assert (
        not unexpected and not missing
    ), f"{query_name}: surplus {unexpected}, missing {missing}"


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def stop_at_commit(table_name: str, after: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before the table's next commit, or just ``after`` it."""
    original_commit = Table.commit

    def failing_commit(table: Table, *args, **kwargs):
        if not table.path.endswith(f"/{table_name}"):
            return original_commit(table, *args, **kwargs)
        if after:
            original_commit(table, *args, **kwargs)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(Table, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Randomly split rows into ``num_batches`` batches using a fixed seed."""
    table = df.toArrow()
    shuffled_indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
    batches = [
        table.take(shuffled_indices[offset::num_batches])
        for offset in range(num_batches)
    ]
    return [df.sparkSession.createDataFrame(batch, df.schema) for batch in batches]
