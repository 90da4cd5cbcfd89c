"""Helpers shared by the tests."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from assayline.runtime import create_local_df, parallel_map
from assayline.spec import SPEC_SCHEMA

# Lower the thresholds so that Spark plans small tables as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "64",
}


def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def data_folder(name: str) -> str:
    """Return the path of the named input dataset under ``TEST_DATA_DIR``."""
    folder = data_root() / name
    if name == "odd" and not folder.is_dir():
        pytest.skip("this copy of the test data has no odd tables")
    return str(folder)


@cache
def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write Parquet tables using the input dataset's schemas and return the folder. Omitted columns are null."""
    for name, rows in tables.items():
        schema = pq.read_schema(data_root() / "sf0.001" / f"{name}.parquet")
        nullable_schema = pa.schema([column.with_nullable(True) for column in schema])
        pq.write_table(
            pa.Table.from_pylist(rows, nullable_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def spec_row(dataflow_id: str, **fields) -> dict:
    """Build an active spec table row, serializing any lists and dicts passed for the JSON columns."""
    source, entity = dataflow_id.split(".")
    for name in ("primary_keys", "column_transforms", "data_quality_expectations"):
        if isinstance(fields.get(name), (list, dict)):
            fields[name] = json.dumps(fields[name])
    defaults = {
        "dataflow_group": source,
        "entity": entity,
        "is_active": True,
        "spec_version": 1,
    }
    return {"dataflow_id": dataflow_id, **defaults, **fields}


def make_spec_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_local_df(spark, rows, SPEC_SCHEMA)


@contextmanager
def override_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def fail_once_after(owner: object, method: str, calls: int) -> Iterator[None]:
    """Patch a method to raise after its n-th call completes, simulating a job crash at that point."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == calls:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, failing_wrapper)
        yield


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written while ``action`` runs.

    Uses executor totals because per-stage metrics are evicted in long-running sessions.
    """
    scala_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        scala_context.listenerBus().waitUntilEmpty()
        executors = scala_context.statusStore().executorList(False)
        return sum(
            executors.apply(index).totalShuffleWrite()
            for index in range(executors.size())
        )

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_counts, expected_counts = [
        Counter(tuple(map(_to_hashable, row)) for row in rows)
        for rows in (actual_rows, expected)
    ]
    extra, missing = [
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    ]
    rows_match = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows, such as {extra[:3]}; {len(missing)} absent, such as {missing[:3]}"


def assert_matches_sql(
    spark: SparkSession,
    folders: Sequence[str],
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
) -> None:
    """Assert that the Spark query matches the reference SQL, run in DuckDB, on each folder's tables."""

    def run_query(folder: str) -> tuple[list[str], list[Row]]:
        result_df = query(spark, folder)
        return result_df.columns, result_df.collect()

    for folder, (columns, rows) in zip(
        folders, parallel_map(spark, run_query, folders)
    ):
        expected = create_duckdb_connection(folder).sql(sql)
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())


def _to_hashable(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return "<NaN>" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple) -> str:
    return repr(sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float)))


def _is_close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
