"""Helpers for running Python on executors: distributing the library and processing texts in bounded slices."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.runtime import estimate_size_bytes, new_scratch_path
from assayline.sources.files import HadoopFileSystem

SLICE_BYTES = 1 << 20
SLICE_ROWS = 512

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_CORE = 16 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_prepared_applications: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors, once per application, and configure small Arrow batches.

    A batch is held off-heap by both the JVM and Python at once. A batch size already set on the session is preserved.
    """
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))
    )
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _prepared_applications or not _PACKAGE_DIR.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
                )
        archive_path = f"{new_scratch_path(spark, 'library')}.zip"
        HadoopFileSystem(spark).write_bytes(archive_path, archive.getvalue())
        sc.addPyFile(archive_path)
        _prepared_applications.add(sc.applicationId)


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a file-backed table across all cores if its files are too few and too small to use them."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(table) < num_cores * _BYTES_PER_CORE
        and len(table.inputFiles()) < num_cores
    )
    return table.repartition(num_cores) if is_small else table


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that cover ``texts``, bounded in bytes and rows. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + SLICE_BYTES,
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of whole texts, so that its memory use does not depend on Spark's batch size."""
    prepare_workers(SparkSession.active())

    @F.arrow_udf(result_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])

    return apply_in_slices(sanitize_text(text))
