"""Distinguish incorrect values from stale ones by comparing bronze and silver record versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import as_bigint, total
from assayline.operators.comparison import Comparison
from assayline.operators.pairing import crowded_keys
from assayline.operators.pairing.key_load import JoinThresholds
from assayline.operators.pairing.sides import Sides
from assayline.operators.skew import union_by_name
from assayline.spec import ColumnRule, KeyPair

_VERSION = "__version"


def mismatches_by_version(
    bronze: DataFrame,
    silver: DataFrame,
    keys: Sequence[KeyPair],
    columns: Sequence[ColumnRule],
    version: KeyPair,
    limits: JoinThresholds | None = None,
) -> DataFrame:
    """Count ``mismatches`` per ``column_name``, split by whether the ``version`` columns match, in a single join.

    Each pair counts as ``same_version``, ``other_version``, or ``unknown_version`` if either version is null.
    """
    compared_rules = [rule for rule in columns if rule.compared]
    rules = [*compared_rules, ColumnRule(version.source, version.target)]
    split = Comparison(bronze, silver, keys, rules, limits=limits).split
    source_version = split.ordinary.source.values[-1]
    target_version = split.ordinary.target.values[-1]
    scopes = {
        "any": "true",
        "known": f"({source_version} = {target_version}) IS NOT NULL",
        "same": f"{source_version} = {target_version}",
    }
    count_exprs = {
        f"{scope}_{index}": f"count_if({is_mismatch} AND {in_scope})"
        for scope, in_scope in scopes.items()
        for index, is_mismatch in enumerate(split.ordinary.differs[:-1])
    }
    partial_counts = [
        split.ordinary.joined().selectExpr(
            *(f"{sql} AS {name}" for name, sql in count_exprs.items())
        )
    ]
    for scope, sides in _hot_key_scopes(split.crowded).items() if split.crowded else ():
        aliased_counts = (
            f"mismatches_{index} AS {scope}_{index}"
            for index in range(len(compared_rules))
        )
        partial_counts.append(
            crowded_keys.count_pairs_and_mismatches(
                sides.with_cells(range(len(compared_rules))), by=()
            ).selectExpr(*aliased_counts)
        )

    column_stats = [
        F.struct(
            F.lit(rule.target).alias("column_name"),
            *(total(f"{scope}_{index}").alias(scope) for scope in scopes),
        )
        for index, rule in enumerate(compared_rules)
    ]
    totals = (
        union_by_name(*partial_counts)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )
    return totals.select(
        "column_name",
        as_bigint("any").alias("mismatches"),
        as_bigint("same").alias("same_version"),
        as_bigint(F.col("known") - F.col("same")).alias("other_version"),
        as_bigint(F.col("any") - F.col("known")).alias("unknown_version"),
    )


def _hot_key_scopes(sides: Sides) -> dict[str, Sides]:
    """Return the join inputs per scope: all rows, versioned rows, and versioned rows also joined on version."""
    source, target = (
        replace(
            side,
            rows=side.rows.withColumn(_VERSION, F.col(side.values[-1])).dropna(
                subset=_VERSION
            ),
        )
        for side in (sides.source, sides.target)
    )
    versioned = replace(sides, source=source, target=target)
    return {
        "any": sides,
        "known": versioned,
        "same": replace(versioned, keys=[*sides.keys, _VERSION]),
    }
