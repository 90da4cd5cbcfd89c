"""Spark session setup and runtime helpers for checkpointing, concurrency and small local DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayline.errors import AssaylineError

# Config key and default value for the maximum number of concurrently submitted Spark jobs.
CONCURRENT_JOBS = ("spark.assayline.concurrentJobs", "8")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str = "assayline", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project's default config and any ``overrides``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Recording a Python call site per expression slows query planning for wide entities.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(overrides or {})})
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise AssaylineError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="assayline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` with a reliable checkpoint, which survives executor loss."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_df = df.checkpoint()
    if estimate_size_bytes(checkpointed_df) < 2**63:
        return checkpointed_df
    # A checkpoint inherits Spark's size estimate. Each self-join doubles its digit count until the arithmetic
    # stalls planning. Rebuild the DataFrame without statistics so that Spark simply treats it as large.
    internal_rdd = checkpointed_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, checkpointed_df._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action on DataFrames created in this block. Evaluate each one only once.

    Without this, shuffle files from every step accumulate on disk until garbage collection frees them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        # When blocks overlap, only the one that enabled cleanup restores the setting.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a plain table scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits jobs to a thread pool. On exit, wait for running jobs and cancel pending ones.

    Submitting independent Spark jobs concurrently keeps the cluster busy while processing small tables.
    """
    pool = ThreadPoolExecutor(int(spark.conf.get(*CONCURRENT_JOBS)))
    try:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )
    finally:
        pool.shutdown(cancel_futures=True)


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, then return the results in input order or raise the first error."""
    with job_pool(spark) as submit:
        futures = [submit(job, item) for item in items]
        wait(futures)
    return [future.result() for future in futures]


def run_with_dependencies(
    spark: SparkSession,
    job: Callable[[Item], Result],
    dependencies: Mapping[Item, Iterable[Item]],
) -> dict[Item, Result]:
    """Run ``job`` on each item as soon as its ``dependencies`` complete. No new jobs start after a failure."""
    sorter = TopologicalSorter(dependencies)
    results = {}
    running = {}
    sorter.prepare()
    with job_pool(spark) as submit:
        while sorter.is_active():
            running |= {submit(job, item): item for item in sorter.get_ready()}
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                item = running.pop(future)
                results[item] = future.result()
                sorter.done(item)
    return {item: results[item] for item in dependencies}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in input order."""
    return parallel_map(spark, lambda job: job(), jobs)


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, avoiding Python workers. Missing fields are null."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns in ``schema``. Supports any data type."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the control tables."""
    return datetime.now(UTC).replace(tzinfo=None)
