"""Compute exact quantiles for groups of any size, without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.operators.skew import broadcast_if_small, union_by_name
from assayline.runtime import truncate_lineage

_NUM_BINS = 4096


def weighted_quantiles(df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute weighted quantiles for each ``group`` in ``df`` (group, value, weight).

    A quantile is the lowest value at which the cumulative weight reaches the given fraction of the total.
    The result has ``group`` and ``quantiles``, an array in the order of ``probabilities``. A group with
    no more rows than there are bins does not benefit from binning and is sorted in a single pass.
    """
    group_stats = df.groupBy("group").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("weight"),
        F.count("*").alias("size"),
    )
    large_group_stats = truncate_lineage(group_stats.filter(F.col("size") > _NUM_BINS))
    if large_group_stats.isEmpty():
        return _quantiles_by_sorting(df, probabilities)
    small_groups_df = df.join(
        _broadcast_groups_if_small(large_group_stats.select("group")),
        "group",
        "left_anti",
    )
    return union_by_name(
        _quantiles_by_sorting(small_groups_df, probabilities),
        _quantiles_by_binning(df, large_group_stats, probabilities),
    )


def _quantiles_by_sorting(df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute quantiles from each group's cumulative weight. All windows share one shuffle and one sort."""
    running_window = Window.partitionBy("group").orderBy(F.asc_nulls_last("value"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.select(
        "group",
        "value",
        F.row_number().over(running_window).alias("position"),
        F.sum("weight").over(running_window).alias("reached"),
        F.sum("weight").over(full_window).alias("total"),
        F.max("value").over(full_window).alias("high"),
    )
    value, cumulative_weight, total_weight, max_value = map(
        F.col, ("value", "reached", "total", "high")
    )
    quantiles = [
        F.min(
            F.when(cumulative_weight >= p * total_weight, value).otherwise(max_value)
        ).over(full_window)
        for p in probabilities
    ]
    quantiles_df = ranked_df.withColumn("quantiles", F.array(*quantiles))
    return quantiles_df.filter((F.col("position") == 1) & value.isNotNull()).select(
        "group", "quantiles"
    )


def _quantiles_by_binning(
    df: DataFrame, group_stats: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Compute quantiles for the groups in ``group_stats`` by iterative binning.

    Each pass splits a quantile's search range into bins and keeps the bin that contains the quantile,
    until the range converges to a single value.
    """
    requested_quantiles = group_stats.select(
        "*", F.posexplode(F.lit(list(probabilities))).alias("place", "share")
    )
    ranges = requested_quantiles.select(
        "group",
        "place",
        "low",
        "high",
        (F.col("share") * F.col("sum(weight)")).alias("rank"),
    )
    has_converged = F.col("low") == F.col("high")
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # The maximum value gets its own bin, so that every pass makes progress.
    interior_bin = F.floor(
        F.nanvl(F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0))
        * _NUM_BINS
    )
    bin_index = (
        F.when(value == high, _NUM_BINS + 1)
        .when(value == low, -1)
        .otherwise(F.coalesce(interior_bin, F.lit(0)))
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("group", "place").orderBy("slice")
    )

    converged_ranges = []
    while True:
        ranges = truncate_lineage(ranges)
        converged_ranges.append(ranges.filter(has_converged))
        if (pending_ranges := ranges.filter(~has_converged)).isEmpty():
            ordered_quantiles = F.sort_array(F.collect_list(F.struct("place", "low")))[
                "low"
            ]
            return (
                union_by_name(*converged_ranges)
                .groupBy("group")
                .agg(ordered_quantiles.alias("quantiles"))
            )
        ranges = (
            df.join(_broadcast_groups_if_small(pending_ranges), "group")
            .filter(value.between(low, high))
            .groupBy("group", "place", "rank", bin_index.alias("slice"))
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.sum("weight").alias("weight"),
            )
            .withColumn("reached", cumulative_weight)
            .filter((F.col("reached") >= F.col("rank")) | (F.col("slice") > _NUM_BINS))
            .withColumn("rank", F.col("rank") - F.col("reached") + F.col("weight"))
            .groupBy("group", "place")
            .agg(F.min(F.struct("low", "high", "rank")).alias("first"))
            .select("group", "place", "first.*")
        )


def _broadcast_groups_if_small(groups_df: DataFrame) -> DataFrame:
    return broadcast_if_small(groups_df, F.octet_length(F.to_json(F.struct("*"))))
