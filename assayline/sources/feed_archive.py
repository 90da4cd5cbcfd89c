"""Restore text feeds from an archive table to files for ingestion.

An archive has one row per line: ``file_path``, ``line_no`` (1-based) and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import timestamp_ntz_literal
from assayline.operators.skew import broadcast_if_small, repartition_for_fanout
from assayline.runtime import truncate_lineage

LINES_PER_PART = 100_000

_ARCHIVE_PATH_KEY = "archived_as"


def split_by_arrival_time(
    lines_df: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split lines into periods before, between and after ascending ``cutoffs`` by their file's earliest ``arrived_at``."""
    period = sum(
        (F.min("arrived_at") >= timestamp_ntz_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    file_periods_df = truncate_lineage(
        lines_df.groupBy("file_path").agg(period.alias("period"))
    )
    joined_df = lines_df.join(
        broadcast_if_small(file_periods_df, F.octet_length("file_path") + 32),
        "file_path",
    )
    return [
        joined_df.filter(F.col("period") == index) for index in range(len(cutoffs) + 1)
    ]


def restore_records(
    lines_df: DataFrame, feed_dir: str, header: str | None = None
) -> None:
    """Append archived lines to a feed directory, writing one file per task.

    Use this for JSON Lines and CSV, where record order and source file do not matter. It avoids
    both a shuffle and small files. If the archived files start with a ``header``, it is written
    once at the top of each output file.
    """
    text = F.col("line_text")
    if header:
        # The lower 33 bits of this ID are the row index within the partition.
        is_first_row = F.monotonically_increasing_id() % 2**33 == 0
        lines_df = lines_df.filter("line_no > 1")
        text = F.when(is_first_row, F.concat(F.lit(f"{header}\n"), text)).otherwise(
            text
        )
    lines_df.select(text).write.mode("append").text(feed_dir)


def restore_files(
    lines_df: DataFrame, feed_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore each archived file to a partition of ``feed_dir`` named after it, preserving line order.

    Large files are split into parts that are written by separate tasks.
    """
    part_index = F.floor((F.col("line_no") - 1) / lines_per_part)
    keyed_df = lines_df.select(
        F.concat_ws("-", part_index, F.url_encode("file_path")).alias(
            _ARCHIVE_PATH_KEY
        ),
        "line_no",
        "line_text",
    )
    sorted_df = (
        repartition_for_fanout(keyed_df, _ARCHIVE_PATH_KEY)
        .sortWithinPartitions(_ARCHIVE_PATH_KEY, "line_no")
        .drop("line_no")
    )
    sorted_df.write.mode("append").partitionBy(_ARCHIVE_PATH_KEY).text(feed_dir)


def archived_path(restored_uri: Column) -> Column:
    """Extract the original ``file_path`` from the URI of a file written by :func:`restore_files`."""
    encoded_path = F.regexp_extract(
        restored_uri, f"/{_ARCHIVE_PATH_KEY}=-?[0-9]+-([^/]*)/", 1
    )
    # The path is encoded three times: by restore_files, as a partition value, and in the URI.
    for _ in range(2):
        encoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.url_decode(encoded_path)
