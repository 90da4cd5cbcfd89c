"""Tests for duplicate files, nulls introduced during ingestion, and late-arriving rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.operators import arrivals
from tests.support import assert_same_rows, frame

NOON = datetime(2025, 1, 1, 12)


def test_duplicate_files_require_same_lines_order_and_folder(spark):
    files = [
        ("in", "z-first", ["a", "a", "b"]),
        ("in", "copy", ["a", "a", "b"]),
        ("in", "second-copy", ["a", "a", "b"]),
        ("in", "reordered", ["a", "b", "a"]),
        ("in", "other-repeats", ["c", "c", "b"]),
        ("in", "longer", ["a", "a", "b", ""]),
        ("elsewhere", "same", ["a", "a", "b"]),
    ]
    lines = [
        (folder, path, NOON + timedelta(days=day), line_no, text)
        for day, (folder, path, texts) in enumerate(files)
        for line_no, text in enumerate(texts, start=1)
    ]
    schema = "folder string, file_path string, arrived_at timestamp_ntz, line_no int, line_text string"
    actual_df = arrivals.find_duplicate_files(frame(spark, schema, lines)).select(
        "file_path", "original_path", "line_count"
    )
    assert_same_rows(actual_df, [("copy", "z-first", 3), ("second-copy", "z-first", 3)])


def test_each_null_is_attributed_to_one_cause(spark):
    # The malformed lines are synthetic test data.
    texts = [
        '{"n": 1, "s": 1}',
        '{"n": "n/a", "s": ""}',
        '{"n": 1.5, "s": null}',
        '{"N": 1}',
        '{"n": 1',
        "[]",
        " ",
    ]
    lines_df = frame(spark, "line_text string", [(text,) for text in texts])
    causes_df = arrivals.count_null_causes(
        lines_df,
        StructType.fromDDL("n bigint, s string"),
        [F.lit("all").alias("group")],
    )
    assert_same_rows(causes_df, [("all", "n", 6, 2, 1, 2), ("all", "s", 6, 2, 2, 0)])


def test_row_is_late_only_when_delay_exceeds_lookback(spark):
    delays = [
        timedelta(hours=-1),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(days=9),
    ]
    timestamps = [(NOON - delay, NOON) for delay in delays] + [(None, NOON)]
    df = frame(spark, "changed timestamp_ntz, landed timestamp_ntz", timestamps)
    late_counts_df = arrivals.count_late_rows(df, "changed", "landed", [1, 24])
    assert_same_rows(late_counts_df, [(1, 5, 1, 2, 0.5), (24, 5, 1, 1, 0.25)])
    assert_same_rows(
        arrivals.count_late_rows(df.limit(0), "changed", "landed", [1]),
        [(1, 0, 0, 0, 0.0)],
    )
