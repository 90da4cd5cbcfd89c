"""Find the most frequent bronze/silver value pairs among mismatched cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import as_bigint, is_true, pair_count
from assayline.operators.comparison import Comparison
from assayline.operators.pairing.cell_views import CellViews
from assayline.operators.pairing.sides import Sides
from assayline.operators.skew import top_n_per_group, lookup_join, union_by_name
from assayline.runtime import truncate_lineage

TOP_DIFFERENCES = 10

_VALUE_PAIR_COLUMNS = ["cell", "source_value", "target_value"]


def top_differences(comparison: Comparison, limit: int = TOP_DIFFERENCES) -> DataFrame:
    """Return the top ``limit`` value pairs for each compared column, ranked by exact ``mismatches`` count."""
    regular = comparison.split.ordinary
    skewed = comparison.split.crowded
    cells = regular.differing_cells(regular.differing_pairs())
    counts = cells.groupBy(_VALUE_PAIR_COLUMNS).agg(F.count("*").alias("mismatches"))
    top_pairs = (
        _top_n_with_skewed_keys(counts, skewed, limit)
        if skewed
        else _top_n_per_column(counts, limit)
    )
    return top_pairs.select(
        comparison.column_names[F.col("cell")].alias("column_name"),
        "position",
        "source_value",
        "target_value",
        as_bigint("mismatches").alias("mismatches"),
    )


def _top_n_per_column(counts: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(
        counts, ["cell"], [F.desc("mismatches"), "source_value", "target_value"], limit
    )


def _top_n_with_skewed_keys(
    regular_counts: DataFrame, skewed: Sides, limit: int
) -> DataFrame:
    """Return the top value pairs across all keys without building the full cross product for skewed keys.

    Each value on either side has an upper bound on the count of any pair it appears in. The bronze values
    with the highest bounds are counted first to establish a threshold. Only values whose bounds reach
    that threshold are then joined; the rest are pruned, as they provably cannot be in the top N.
    """
    views = CellViews(skewed)
    regular_counts = truncate_lineage(regular_counts)
    # Wrap the value in a struct to make joins on it null-safe.
    source, target = (
        truncate_lineage(views.value_counts(side)).withColumn("value", F.struct("text"))
        for side in (skewed.source, skewed.target)
    )
    source_bounds = truncate_lineage(
        _compute_pair_upper_bounds(
            source, target, skewed.keys, regular_counts, "source_value"
        )
    )
    target_bounds = _compute_pair_upper_bounds(
        target, source, skewed.keys, regular_counts, "target_value"
    )

    def filter_by_values(counts: DataFrame, values: DataFrame) -> DataFrame:
        return truncate_lineage(
            lookup_join(counts, values, ["cell", "value"], "left_semi")
        )

    def compute_top_pairs(
        source_counts: DataFrame, target_counts: DataFrame
    ) -> DataFrame:
        skewed_counts = views.differing_values(source_counts, target_counts).select(
            "cell",
            F.col("source.text").alias("source_value"),
            F.col("target.text").alias("target_value"),
            pair_count(F.col("source.copies"), F.col("target.copies")).alias(
                "mismatches"
            ),
        )
        totals = (
            union_by_name(regular_counts, skewed_counts)
            .groupBy(_VALUE_PAIR_COLUMNS)
            .agg(F.sum("mismatches").alias("mismatches"))
        )
        return _top_n_per_column(totals, limit)

    seed_values = top_n_per_group(
        source_bounds, ["cell"], [F.desc("ceiling"), "value"], 4 * limit
    )
    initial_top_pairs = compute_top_pairs(filter_by_values(source, seed_values), target)
    threshold = F.struct(
        (-F.col("mismatches")).alias("rank"), F.col("source_value").alias("text")
    ).alias("bar")
    thresholds = truncate_lineage(
        initial_top_pairs.filter(F.col("position") == limit).select("cell", threshold)
    )
    is_source_pruned = is_true(
        F.struct((-F.col("ceiling")).alias("rank"), "value.text") > F.col("bar")
    )
    is_target_pruned = is_true(-F.col("ceiling") > F.col("bar.rank"))
    return compute_top_pairs(
        filter_by_values(
            source,
            lookup_join(source_bounds, thresholds, "cell").filter(~is_source_pruned),
        ),
        filter_by_values(
            target,
            lookup_join(target_bounds, thresholds, "cell").filter(~is_target_pruned),
        ),
    )


def _compute_pair_upper_bounds(
    counts: DataFrame,
    other_counts: DataFrame,
    keys: Sequence[str],
    regular_counts: DataFrame,
    value_col: str,
) -> DataFrame:
    """For each cell and ``value`` on one side, compute an upper bound on its pair count with any value on the other.

    Skewed keys contribute the smaller of two bounds: its count times the other side's highest value count,
    summed over keys; and its highest count under any key times the other side's highest overall value count.
    """
    other_max_counts = other_counts.groupBy(*keys, "cell").agg(
        F.max("copies").alias("most")
    )
    other_totals = other_counts.groupBy("cell", "value").agg(
        F.sum("copies").alias("rows")
    )
    per_key = counts.groupBy(*keys, "cell", "value").agg(
        F.sum("copies").alias("copies")
    )
    bounds = (
        lookup_join(per_key, other_max_counts, [*keys, "cell"], "inner")
        .groupBy("cell", "value")
        .agg(
            F.sum(pair_count(F.col("copies"), F.col("most"))).alias("by_key"),
            F.max("copies").alias("copies"),
        )
    )
    skewed_bounds = lookup_join(
        bounds, other_totals.groupBy("cell").agg(F.max("rows").alias("rows")), "cell"
    ).select(
        "cell",
        "value",
        F.least("by_key", pair_count(F.col("copies"), F.col("rows"))).alias("ceiling"),
    )
    regular_bounds = regular_counts.groupBy(
        "cell", F.struct(F.col(value_col).alias("text")).alias("value")
    )
    regular_bounds = regular_bounds.agg(F.max("mismatches").alias("ceiling"))
    return (
        union_by_name(skewed_bounds, regular_bounds)
        .groupBy("cell", "value")
        .agg(F.sum("ceiling").alias("ceiling"))
    )
