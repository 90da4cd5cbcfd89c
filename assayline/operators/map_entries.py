"""Compare two map columns of a wide, sparse entity, treating each entry as a separate column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import (
    as_bigint,
    col_by_name,
    null_to_empty_array,
    pair_count,
    share,
    total,
)
from assayline.operators.comparison import Comparison
from assayline.operators.pairing.key_load import JoinThresholds
from assayline.operators.pairing.sides import Sides
from assayline.operators.skew import lookup_join, union_by_name
from assayline.runtime import truncate_lineage
from assayline.spec import ColumnRule, KeyPair

_COUNT_COLUMNS = ("pairs", "differing_pairs", "mismatches")


def entry_mismatches(
    bronze: DataFrame,
    silver: DataFrame,
    keys: Sequence[KeyPair],
    map_columns: KeyPair,
    entry_names: Sequence[str],
    thresholds: JoinThresholds | None = None,
) -> DataFrame:
    """Return ``mismatches`` per ``column_name`` in ``entry_names``, with the entity's ``pairs`` and match rates.

    Null maps, missing entries and null values are all treated as null. Only non-null entries are shuffled
    and compared, so the cost scales with their count rather than with the number of names.
    """

    def extract_non_null_entries(df: DataFrame, column: str) -> DataFrame:
        entries = F.map_entries(col_by_name(column))
        selected_entries = F.filter(
            entries,
            lambda entry: entry["value"].isNotNull()
            & entry["key"].isin(list(entry_names)),
        )
        return df.withColumn(
            column, F.sort_array(null_to_empty_array(selected_entries))
        )

    rules = [ColumnRule(map_columns.source, map_columns.target)]
    split = Comparison(
        extract_non_null_entries(bronze, map_columns.source),
        extract_non_null_entries(silver, map_columns.target),
        keys,
        rules,
        limits=thresholds,
    ).split
    count_dfs = [
        _count_pair_mismatches(split.ordinary),
        *([_count_skewed_key_mismatches(split.crowded)] if split.crowded else []),
    ]
    entry_counts_df = (
        union_by_name(*count_dfs)
        .groupBy("name")
        .agg(*(total(name).alias(name) for name in _COUNT_COLUMNS))
    )
    mismatch_entry = F.when(
        F.col("name").isNotNull(), F.struct("name", as_bigint("mismatches"))
    )
    totals_df = entry_counts_df.agg(
        as_bigint(total("pairs")).alias("pairs"),
        as_bigint(total("differing_pairs")).alias("differing_pairs"),
        F.map_from_entries(F.collect_list(mismatch_entry)).alias("mismatches"),
    )

    num_pairs = F.col("pairs")
    num_comparisons = F.col("pairs").cast("double") * len(entry_names)
    num_mismatches = F.aggregate(
        F.map_values("mismatches"), F.lit(0.0), lambda acc, count: acc + count
    )
    return totals_df.withColumn(
        "column_name", F.explode(F.lit(list(entry_names)))
    ).select(
        "column_name",
        F.coalesce(F.col("mismatches")[F.col("column_name")], F.lit(0)).alias(
            "mismatches"
        ),
        "pairs",
        share(num_pairs - F.col("differing_pairs"), num_pairs).alias("row_match_rate"),
        share(num_comparisons - num_mismatches, num_comparisons).alias(
            "attr_match_rate"
        ),
    )


def _count_pair_mismatches(sides: Sides) -> DataFrame:
    """Count mismatches and row pairs per entry ``name``.

    Each pair is counted under its first mismatched name, or under null if it has no mismatches.
    """
    source = F.col(sides.source.forms[0])
    target = F.col(sides.target.forms[0])
    mismatched_names = F.array_union(
        F.array_except(source, target)["key"], F.array_except(target, source)["key"]
    )
    exploded_df = sides.joined().select(
        F.posexplode_outer(F.when(source != target, mismatched_names)).alias(
            "index", "name"
        )
    )
    return exploded_df.groupBy("name").agg(
        F.count("name").alias("mismatches"),
        F.expr("count_if(coalesce(index, 0) = 0) AS pairs"),
        F.expr("count_if(index = 0) AS differing_pairs"),
    )


def _count_skewed_key_mismatches(sides: Sides) -> DataFrame:
    """Derive mismatch and pair counts from the counts of non-null entries, without materializing row pairs.

    An entry's mismatch count is the number of pairs where either row has it, minus those with equal values.
    """
    combined_df = union_by_name(
        *(
            side.rows.select(
                *sides.keys,
                F.col(side.forms[0]).alias("entries"),
                F.lit(1).alias(side.role),
            )
            for side in (sides.source, sides.target)
        )
    )
    source_count = F.col("source")
    target_count = F.col("target")
    count_aggs = [total(role).alias(role) for role in ("source", "target")]

    def count_rows_and_matches(
        df: DataFrame, value_column: str, *labels: str
    ) -> DataFrame:
        value_counts_df = df.groupBy(*sides.keys, *labels, value_column).agg(
            *count_aggs
        )
        return value_counts_df.groupBy(*sides.keys, *labels).agg(
            *count_aggs, F.sum(pair_count(source_count, target_count)).alias("equal")
        )

    key_counts_df = truncate_lineage(count_rows_and_matches(combined_df, "entries"))
    entry_counts_df = count_rows_and_matches(
        combined_df.select("*", F.inline("entries").alias("name", "value")),
        "value",
        "name",
    )
    key_totals_df = key_counts_df.select(
        *sides.keys, source_count.alias("all_source"), target_count.alias("all_target")
    )
    pairs_with_entry = pair_count(source_count, F.col("all_target")) + pair_count(
        F.col("all_source") - source_count, target_count
    )
    num_pairs = pair_count(source_count, target_count)
    return union_by_name(
        lookup_join(entry_counts_df, key_totals_df, sides.keys).select(
            "name", (pairs_with_entry - F.col("equal")).alias("mismatches")
        ),
        key_counts_df.select(
            num_pairs.alias("pairs"),
            (num_pairs - F.col("equal")).alias("differing_pairs"),
        ),
    )
