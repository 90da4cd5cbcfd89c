"""Compute the exact number of point pairs within a tolerance, without materializing the pairs.

Points are summarized by bounding boxes. Each probe accepts or prunes a whole box where possible,
and only boxes that straddle its tolerance boundary are split further, following the tree-based
pair counting methods of Gray and Moore, "N-Body Problems in Statistical Learning" (2001).

Box bounds are observed values, and floating-point subtraction is monotonic, so the
counts equal those from testing ``abs(a - b) > tolerance`` on every pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import any_of, is_true, pair_count
from assayline.operators.skew import lookup_join, union_by_name
from assayline.runtime import truncate_lineage

BINS_PER_BOX = 16


def count_close_pairs(
    probes: DataFrame,
    points: DataFrame,
    group: Sequence[str],
    labels: Sequence[str],
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Count the ``close_pairs`` between probes and points in the same ``group``, aggregated by the probes' ``labels``.

    Both DataFrames need a ``copies`` column with each row's weight, and one double column per entry in
    ``tolerances``. A coordinate that a group does not use must be null in all its rows.
    """
    probes, points = [
        df.filter(~any_of(map(_is_non_finite, tolerances))) for df in (probes, points)
    ]
    probes = probes.withColumn("parent", F.explode(_candidate_box_ids(tolerances)))
    points = points.withColumns(
        {
            "parent": _initial_box_id(tolerances, 0),
            "box": _initial_box_id(tolerances, 0),
        }
    )
    parent_keys = [*group, "parent"]
    box_keys = [*group, "box"]

    count_dfs = []
    while True:
        boxes_df = _compute_bounding_boxes(points, group, tolerances)
        candidates_df = lookup_join(probes, boxes_df, parent_keys, "inner").filter(
            ~_all_outside_tolerance(tolerances)
        )
        needs_split = _any_outside_tolerance(tolerances)
        if tolerances:
            candidates_df = truncate_lineage(candidates_df)
        count_dfs.append(
            candidates_df.filter(~needs_split).select(
                *labels, pair_count(F.col("copies"), F.col("size")).alias("pairs")
            )
        )
        if not tolerances or candidates_df.filter(needs_split).isEmpty():
            return (
                union_by_name(*count_dfs)
                .groupBy(*labels)
                .agg(F.sum("pairs").alias("close_pairs"))
            )

        boxes_to_split_df = (
            candidates_df.filter(needs_split)
            .select(*box_keys, *_bound_column_names(tolerances))
            .distinct()
        )
        binned_df = lookup_join(
            points, boxes_to_split_df, box_keys, "inner"
        ).withColumns(
            {
                "parent": F.col("box"),
                "box": F.array_append("box", _bin_index(tolerances)),
            }
        )
        points = truncate_lineage(binned_df.select(points.columns))
        probes = (
            candidates_df.filter(needs_split)
            .withColumn("parent", F.col("box"))
            .select(probes.columns)
        )


def _is_non_finite(axis: str) -> Column:
    """Check for NaN and infinities, which are never within tolerance of any value, including themselves."""
    return is_true(F.abs(axis) >= float("inf"))


def _initial_box_id(tolerances: Mapping[str, float], offset: float) -> Column:
    """Return the ID of the top-level box at ``offset`` tolerances from the point.

    Top-level boxes are four tolerances wide along the first non-null axis. A box ID is an array
    that gains one bin index each time the box is split.
    """
    bin_indices = [
        (
            F.rint((F.col(axis) + offset * tolerance) / (4 * tolerance))
            if tolerance > 0
            else F.col(axis)
        )
        for axis, tolerance in tolerances.items()
    ]
    return F.array(F.coalesce(*bin_indices, F.lit(0.0)) + 0.0)


def _candidate_box_ids(tolerances: Mapping[str, float]) -> Column:
    return F.array_distinct(
        F.array(*[_initial_box_id(tolerances, offset) for offset in (-1.5, 0, 1.5)])
    )


def _bound_column_names(tolerances: Mapping[str, float]) -> list[str]:
    return [f"{axis}_{bound}" for axis in tolerances for bound in ("low", "high")]


def _compute_bounding_boxes(
    points: DataFrame, group: Sequence[str], tolerances: Mapping[str, float]
) -> DataFrame:
    lower_bounds = [F.min(axis).alias(f"{axis}_low") for axis in tolerances]
    upper_bounds = [F.max(axis).alias(f"{axis}_high") for axis in tolerances]
    return points.groupBy(*group, "parent", "box").agg(
        F.sum("copies").alias("size"), *lower_bounds, *upper_bounds
    )


def _all_outside_tolerance(tolerances: Mapping[str, float]) -> Column:
    """Check whether the probe's minimum distance to the box exceeds the tolerance on any axis."""
    return any_of(
        is_true(
            F.greatest(
                F.col(f"{axis}_low") - F.col(axis), F.col(axis) - F.col(f"{axis}_high")
            )
            > tolerance
        )
        for axis, tolerance in tolerances.items()
    )


def _any_outside_tolerance(tolerances: Mapping[str, float]) -> Column:
    """Check whether the probe's maximum distance to the box exceeds the tolerance on any axis."""
    return any_of(
        is_true(
            F.greatest(
                F.col(f"{axis}_high") - F.col(axis), F.col(axis) - F.col(f"{axis}_low")
            )
            > tolerance
        )
        for axis, tolerance in tolerances.items()
    )


def _bin_index(tolerances: Mapping[str, float]) -> Column:
    """Return the point's bin within its box, along the axis that is widest relative to its tolerance.

    The maximum value gets its own bin, so every split makes progress.
    """
    split_candidates = []
    for rank, (axis, tolerance) in enumerate(tolerances.items()):
        value = F.col(axis)
        low = F.col(f"{axis}_low")
        high = F.col(f"{axis}_high")
        half_width = high / 2 - low / 2
        bin_index = F.rint(
            F.coalesce(F.try_divide(value / 2 - low / 2, half_width), F.lit(0.0))
            * BINS_PER_BOX
        )
        split_candidates.append(
            F.struct(
                is_true(high > low).alias("can_be_cut"),
                (half_width / (tolerance if tolerance > 0 else 1e-300)).alias("width"),
                F.lit(rank).alias("rank"),
                F.when(value == high, -1.0).otherwise(bin_index).alias("slice"),
            )
        )
    return F.array_max(F.array(*split_candidates))["slice"]
