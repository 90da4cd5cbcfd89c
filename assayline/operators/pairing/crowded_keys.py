"""Exact comparison for high-fanout join keys, which have too many duplicates to join row by row.

A key with m bronze rows and n silver rows produces m * n pairs. For keys where that product is
large, this module computes the same counts and samples as a join, using aggregates whose size
scales with m + n.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import pair_count
from assayline.operators.pairing.cell_views import CellViews
from assayline.operators.pairing.close_pairs import count_close_pairs
from assayline.operators.pairing.sides import BLOCK_COLUMNS, Side, Sides
from assayline.operators.skew import (
    top_n_per_group,
    lookup_join,
    repartition_for_fanout,
    union_by_name,
)

ROWS_PER_BLOCK = 1024


def count_pairs_and_mismatches(sides: Sides, by: Sequence[str]) -> DataFrame:
    """Compute ``pairs``, ``differing_pairs`` and ``mismatches_<cell>`` for each group of bronze rows.

    Matching pairs are counted for several sets of compared columns: none, all, and each column alone.
    Each count is a sum of products of value counts. Mismatches are the total minus the matches.
    """
    column_indices = range(len(sides.cells))
    column_sets = [[], list(column_indices), *[[index] for index in column_indices]]
    views = CellViews(sides)
    match_counts = count_close_pairs(
        views.view_counts(sides.source, column_sets, by),
        views.view_counts(sides.target, column_sets),
        group=[*sides.keys, "view", "exact"],
        labels=[*by, "view"],
        tolerances=views.tolerances,
    )
    total_pairs, row_matches, *column_matches = [
        f"sum(if(view = {index}, close_pairs, 0))" for index in range(len(column_sets))
    ]
    return match_counts.groupBy(*by).agg(
        F.expr(f"{total_pairs} AS pairs"),
        F.expr(f"{total_pairs} - {row_matches} AS differing_pairs"),
        *[
            F.expr(f"{total_pairs} - {matches} AS mismatches_{index}")
            for index, matches in enumerate(column_matches)
        ],
    )


def count_matched_rows(sides: Sides, by: Sequence[str]) -> DataFrame:
    """Count the bronze rows in each group whose join key exists in silver, as ``matched_rows``."""
    key_counts = sides.source.rows.groupBy(*sides.keys, *by).agg(
        F.count("*").alias("copies")
    )
    matched_df = lookup_join(
        key_counts,
        sides.target.rows.select(sides.keys).distinct(),
        sides.keys,
        "left_semi",
    )
    return matched_df.groupBy(*by).agg(F.sum("copies").alias("matched_rows"))


def differing_cells(sides: Sides, limit: int) -> DataFrame:
    """Return at least ``limit`` mismatched pairs per key and column, or all of them if there are fewer.

    When rows are sorted by normalized value, those that differ from any given row are at the two ends.
    It is therefore enough to join the ``limit`` lowest and highest values of each side.
    """
    views = CellViews(sides)
    sort_columns = ["exact", *views.tolerances, "text"]

    def get_extreme_values(side: Side) -> DataFrame:
        value_counts = views.value_counts(side)
        extremes = [
            top_n_per_group(
                value_counts,
                [*sides.keys, "cell"],
                [*map(direction, sort_columns)],
                limit,
            )
            for direction in (F.asc, F.desc)
        ]
        return union_by_name(*extremes).drop("position").distinct()

    copies = F.least(
        pair_count(F.col("source.copies"), F.col("target.copies")), F.lit(limit)
    ).cast("int")
    return views.differing_values(
        get_extreme_values(sides.source), get_extreme_values(sides.target)
    ).select(
        *sides.keys,
        F.explode(F.array_repeat("cell", copies)).alias("cell"),
        F.col("source.text").alias("source_value"),
        F.col("target.text").alias("target_value"),
    )


def build_weighted_pairs(sides: Sides) -> DataFrame:
    """Return each distinct pair with its count in ``copies``, for results that must list pairs.

    Duplicate rows are aggregated first. Each key's remaining rows are salted into blocks on both sides,
    and each combination of blocks is joined separately, so no single task processes an entire key.
    """
    deduplicated_sides = [
        replace(
            side,
            rows=side.rows.groupBy(side.rows.columns).agg(
                F.count("*").alias(f"{side.role}_copies")
            ),
        )
        for side in (sides.source, sides.target)
    ]
    block_counts = (
        union_by_name(
            *[
                side.rows.select(*sides.keys, f"{side.role}_copies")
                for side in deduplicated_sides
            ]
        )
        .groupBy(sides.keys)
        .agg(
            *[
                F.expr(
                    f"count({side.role}_copies) DIV {ROWS_PER_BLOCK} + 1 AS {side.role}_blocks"
                )
                for side in deduplicated_sides
            ]
        )
    )
    join_keys = [*sides.keys, *BLOCK_COLUMNS]
    source_df, target_df = [
        repartition_for_fanout(side.salted(sides.keys, block_counts), *join_keys)
        for side in deduplicated_sides
    ]
    pairs_df = source_df.join(target_df, join_keys)
    return pairs_df.withColumn(
        "copies", pair_count(F.col("source_copies"), F.col("target_copies"))
    )


def repeated(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, distributing the copies of a single row across tasks."""

    def split_into_chunks(weighted_df: DataFrame, chunk_size: int) -> DataFrame:
        offsets = F.sequence(
            F.lit(0), F.col("copies").cast("bigint") - 1, F.lit(chunk_size)
        )
        chunks_df = weighted_df.withColumn("start", F.explode(offsets))
        return chunks_df.withColumn(
            "copies",
            F.least(F.col("copies") - F.col("start"), F.lit(chunk_size)).cast("bigint"),
        )

    chunks_df = split_into_chunks(
        repartition_for_fanout(split_into_chunks(df, ROWS_PER_BLOCK**2)), ROWS_PER_BLOCK
    )
    return chunks_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("start", "copies")
