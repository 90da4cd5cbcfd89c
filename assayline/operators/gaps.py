"""Measure the absolute differences (gaps) between numeric values of joined rows, to help choose tolerances."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import as_bigint, pair_count
from assayline.operators.comparison import Comparison
from assayline.operators.pairing.sides import Side, Sides
from assayline.operators.quantiles import weighted_quantiles
from assayline.operators.skew import lookup_join, repartition_for_fanout, union_by_name
from assayline.runtime import truncate_lineage

RANK_ERROR = 0.002

# Fractions of the rank error budget allotted to each Spark sketch and to all skewed-key summaries combined.
_SKETCH_ERROR_SHARE = 0.025
_SUMMARY_ERROR_SHARE = 0.8


def gap_quantiles(
    comparison: Comparison,
    group_column: str,
    quantiles: Mapping[str, float],
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return the exact ``pairs`` and ``max_gap`` and the named approximate gap quantiles for each group.

    The comparison must include ``group_column`` and compare a single column that has a tolerance. Each
    quantile is an observed gap whose rank is off by at most ``rank_error`` times the group's pair count.
    No random sampling is used. All pairs in a group feed one sketch, unless the group has a many-to-many
    skewed key with too many pairs to materialize. All rows of such a key feed one sketch per side, and
    its gap ranks are derived from those sketches.
    """
    sides, split = comparison.sides, comparison.split
    gap = F.abs(F.col(sides.source.forms[0]) - F.col(sides.target.forms[0]))
    # Wrap the group in a struct to make joins on it null-safe.
    gaps_df = split.ordinary.joined().select(
        F.struct(group_column).alias("group"), gap.alias("gap")
    )
    probabilities = list(quantiles.values())
    skewed_group_dfs = []
    if split.crowded:
        summaries_df = _summarize_hot_keys(
            gaps_df, split.crowded, group_column, rank_error
        )
        totals_df = summaries_df.groupBy("group").agg(
            F.sum("pairs").alias("pairs"),
            F.expr(
                "max(greatest(abs(source.high - target.low), abs(target.high - source.low))) AS max_gap"
            ),
        )
        skewed_group_dfs.append(
            totals_df.join(
                weighted_quantiles(_weighted_gaps(summaries_df), probabilities), "group"
            )
        )
        gaps_df = lookup_join(gaps_df, totals_df, "group", "left_anti")
    approx_quantiles = F.percentile_approx(
        "gap", probabilities, _sketch_accuracy(rank_error)
    ).alias("quantiles")
    ordinary_groups_df = gaps_df.groupBy("group").agg(
        F.count("*").alias("pairs"), F.max("gap").alias("max_gap"), approx_quantiles
    )
    return union_by_name(ordinary_groups_df, *skewed_group_dfs).select(
        "group.*",
        as_bigint("pairs").alias("pairs"),
        "max_gap",
        *[
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(quantiles)
        ],
    )


def _summarize_hot_keys(
    gaps: DataFrame, skewed_sides: Sides, group_column: str, rank_error: float
) -> DataFrame:
    """Return the ``pairs`` count and each side's evenly spaced quantiles (``points``) per skewed key and group.

    With n points, the fraction of a side in any interval is off by at most 1/n, so the rank of a gap is
    off by at most 2/n. The ``gaps`` of the same group's ordinary keys form one extra row, as if paired with 0.
    """
    num_points = ceil(2 / (_SUMMARY_ERROR_SHARE * rank_error))
    probabilities = F.expr(
        f"array({', '.join(f'{(index + 0.5) / num_points}D' for index in range(num_points))})"
    )

    def summarize_column(column: str) -> Column:
        return F.struct(
            F.count("*").alias("size"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            F.percentile_approx(
                column, probabilities, _sketch_accuracy(rank_error)
            ).alias("points"),
        )

    def summarize_by_key(side: Side, *labels: Column) -> DataFrame:
        return side.rows.groupBy(*skewed_sides.keys, *labels).agg(
            summarize_column(side.forms[0]).alias(side.role)
        )

    key_summaries_df = lookup_join(
        summarize_by_key(skewed_sides.source, F.struct(group_column).alias("group")),
        summarize_by_key(skewed_sides.target),
        skewed_sides.keys,
        "inner",
    )
    key_summaries_df = truncate_lineage(key_summaries_df)
    zero_summary = F.expr(
        "struct(1L AS size, 0D AS low, 0D AS high, array(0D) AS points) AS target"
    )
    ordinary_gaps_df = lookup_join(
        gaps, key_summaries_df.select("group").distinct(), "group", "left_semi"
    )
    ordinary_summaries_df = ordinary_gaps_df.groupBy("group").agg(
        summarize_column("gap").alias("source"), zero_summary
    )
    num_pairs = pair_count(F.col("source.size"), F.col("target.size"))
    return truncate_lineage(
        repartition_for_fanout(
            union_by_name(key_summaries_df, ordinary_summaries_df).withColumn(
                "pairs", num_pairs
            )
        )
    )


def _weighted_gaps(summaries: DataFrame) -> DataFrame:
    """Return the gap between each summary's distinct source and target points, weighted by the pairs it represents."""

    def compute_point_weights(side: str) -> Column:
        points = F.col(f"{side}.points")
        positions = F.sequence(F.lit(1), F.size(points))
        run_ends = F.filter(
            positions, lambda end: ~points[end - 1].eqNullSafe(F.get(points, end))
        )
        run_starts = F.slice(F.array_prepend(run_ends, 0), 1, F.size(run_ends))
        weighted_points = F.zip_with(
            run_starts,
            run_ends,
            lambda start, end: F.struct(points[start], (end - start) / F.size(points)),
        )
        return weighted_points.alias(side)

    weight_expr = "double(pairs) * source_share * target_share AS weight"
    return (
        truncate_lineage(
            summaries.select(
                "group",
                "pairs",
                compute_point_weights("source"),
                compute_point_weights("target"),
            )
        )
        .select("*", F.inline("source").alias("source_point", "source_share"))
        .select("*", F.inline("target").alias("target_point", "target_share"))
        .selectExpr("group", "abs(source_point - target_point) AS value", weight_expr)
    )


def _sketch_accuracy(rank_error: float) -> int:
    return ceil(1 / (_SKETCH_ERROR_SHARE * rank_error))
