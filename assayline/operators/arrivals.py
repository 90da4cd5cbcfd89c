"""Audits of incoming data for quality issues that ingestion silently accepts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.comparable import digest
from assayline.functions.expressions import col_by_name, quote_identifier, share
from assayline.functions.json_text import is_blank, read_json
from assayline.operators.skew import lookup_join


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files that are line-for-line duplicates of an earlier file in their feed, with its ``original_path``.

    Ingestion tracks files by name, so these produce duplicate records. ``lines`` has ``folder``,
    ``file_path``, ``arrived_at``, ``line_no`` and ``line_text``. Each file is reduced to a 128-bit
    digest during the scan, which avoids shuffling text or comparing files pairwise.
    """
    hashes = [
        F.bit_xor(F.expr(hash_sql))
        for hash_sql in digest(lines.select("line_no", "line_text").schema)
    ]
    files = lines.groupBy("folder", "file_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count("*").alias("line_count"),
        F.array(*hashes).alias("digest"),
    )
    content_key = ["folder", "line_count", "digest"]
    originals = (
        files.groupBy(content_key)
        .agg(
            F.min(F.struct("arrived_at", "file_path"))["file_path"].alias(
                "original_path"
            ),
            F.count("*").alias("sent"),
        )
        .filter("sent > 1")
    )
    duplicates = lookup_join(files, originals, content_key, "inner").filter(
        "file_path != original_path"
    )
    return duplicates.select(
        "folder", "file_path", "arrived_at", "original_path", "line_count"
    )


def count_null_causes(
    lines: DataFrame, schema: StructType, by: Sequence[Column]
) -> DataFrame:
    """Count the causes of null values in a JSON feed, per group of lines and schema column.

    Of all ``records``, ``malformed_records`` are not JSON objects, ``absent_values`` have a missing
    or null field, and ``unfit_values`` have a value that cannot be parsed as the column's type.
    """
    text = F.col("line_text")
    string_fields_ddl = ", ".join(
        f"{quote_identifier(name)} string" for name in schema.names
    )
    parsed = lines.filter(~is_blank(text)).withColumns(
        {
            "typed": read_json(text, f"struct<{schema.toDDL()}>"),
            "raw": read_json(text, f"struct<{string_fields_ddl}>"),
        }
    )
    typed, raw = F.col("typed"), F.col("raw")
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("records"),
            F.count_if(raw.isNull()).alias("malformed_records"),
            F.count_if(raw.isNotNull() & raw[name].isNull()).alias("absent_values"),
            F.count_if(raw[name].isNotNull() & typed[name].isNull()).alias(
                "unfit_values"
            ),
        )
        for name in schema.names
    ]
    grouped = parsed.groupBy(*by).agg(F.array(*column_stats).alias("columns"))
    return grouped.select("*", F.inline("columns")).drop("columns")


def count_late_rows(
    bronze: DataFrame,
    cursor_col: str,
    landed_at_col: str,
    lookback_hours: Sequence[int],
) -> DataFrame:
    """Count, per candidate lookback window, the rows whose delay from ``cursor_col`` to ``landed_at_col`` exceeds it.

    A job that resumes from a watermark can miss exactly these rows, and those with a null cursor.
    """
    delay = col_by_name(landed_at_col) - col_by_name(cursor_col)

    def build_lookback_stats(hours: int) -> Column:
        late_count = F.count_if(delay > F.lit(timedelta(hours=hours)))
        return F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count("*").alias("row_count"),
            F.count_if(delay.isNull()).alias("untimed_rows"),
            late_count.alias("late_rows"),
            share(late_count, F.count(delay)).alias("late_share"),
        )

    return bronze.agg(
        F.array(*map(build_lookback_stats, lookback_hours)).alias("lookbacks")
    ).select(F.inline("lookbacks"))
