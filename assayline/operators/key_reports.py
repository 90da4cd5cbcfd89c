"""Key diagnostics and control totals that complement the match rates. No report materializes row pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.comparable import digest, to_orderable
from assayline.functions.expressions import (
    as_bigint,
    is_true,
    col_by_name,
    pair_count,
    quote_identifier,
    share,
    total,
)
from assayline.operators.quality import passes_drop_rules
from assayline.operators.skew import lookup_join, union_by_name
from assayline.spec import Expectation, KeyPair

MONEY_TYPE = "decimal(28,4)"


def count_rows_per_side(
    source: DataFrame, target: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group both sides on ``by``, including nulls, and compute ``source_rows``, ``target_rows`` and ``extra_aggs``."""
    combined_df = union_by_name(
        source.withColumn("in_source", F.lit(True)),
        target.withColumn("in_source", F.lit(False)),
    )
    in_source = F.col("in_source")
    return combined_df.groupBy(*map(col_by_name, by)).agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("target_rows"),
        *extra_aggs,
    )


def key_match_rates(
    bronze: DataFrame, silver: DataFrame, candidate_keys: Sequence[KeyPair]
) -> DataFrame:
    """Compute match statistics for each candidate join key. A rate above 1 indicates duplicate keys."""
    source_rows = F.col("source_rows")
    target_rows = F.col("target_rows")
    has_match = F.col("key").isNotNull() & (target_rows > 0)
    num_pairs = total(F.when(has_match, pair_count(source_rows, target_rows)))

    def compute_match_rate(key: KeyPair) -> DataFrame:
        source_df = bronze.select(col_by_name(key.source).alias("key"))
        target_df = silver.select(col_by_name(key.target).alias("key"))
        return count_rows_per_side(source_df, target_df, ["key"]).agg(
            F.lit(key.source).alias("candidate_key"),
            total(source_rows).alias("source_count"),
            total(target_rows).alias("target_count"),
            num_pairs.alias("pairs"),
            total(F.when(has_match, source_rows)).alias("matched_source_rows"),
            share(num_pairs, total(source_rows)).alias("key_match_rate"),
        )

    return union_by_name(*map(compute_match_rate, candidate_keys))


def find_unmatched_keys(
    bronze: DataFrame,
    silver: DataFrame,
    key: KeyPair,
    changed_at: KeyPair | None = None,
) -> DataFrame:
    """Return the keys found on only one side, with their row counts. Null keys never match.

    The latest change time is populated when ``changed_at`` is given.
    """
    source_time = target_time = F.lit(None).cast("timestamp_ntz")
    if changed_at:
        source_time = col_by_name(changed_at.source)
        target_time = col_by_name(changed_at.target)
    source_df = bronze.select(
        col_by_name(key.source).alias("key_value"), source_time.alias("source_time")
    )
    target_df = silver.select(
        col_by_name(key.target).alias("key_value"), target_time.alias("target_time")
    )
    latest_times = [
        F.max(column).alias(column) for column in ("source_time", "target_time")
    ]
    key_counts_df = count_rows_per_side(
        source_df, target_df, ["key_value"], *latest_times
    )
    findings = [
        F.struct(
            F.lit(f"{side}_only").alias("side"),
            "key_value",
            F.col(f"{side}_rows").alias("row_count"),
            F.col(f"{side}_time").alias("last_changed_at"),
        )
        for side in ("source", "target")
    ]
    unmatched_df = key_counts_df.filter(
        "key_value IS NULL OR source_rows = 0 OR target_rows = 0"
    )
    return unmatched_df.select(F.inline(F.array(*findings))).filter("row_count > 0")


def find_duplicate_keys(
    bronze: DataFrame, silver: DataFrame, key: KeyPair, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return the keys duplicated on either side, with their distinct bronze row count as ``source_versions``.

    Rows that differ only in the ``ignore`` columns count as redeliveries of the same version. Versions
    are identified by a 128-bit digest, so only keys and digests are shuffled.
    """
    digest_exprs = digest(field for field in bronze.schema if field.name not in ignore)
    versions_df = (
        bronze.filter(col_by_name(key.source).isNotNull())
        .groupBy(col_by_name(key.source).alias("key_value"), *map(F.expr, digest_exprs))
        .agg(F.count("*").alias("source_rows"))
    )
    silver_keys_df = silver.select(
        col_by_name(key.target).alias("key_value"), F.lit(1).alias("target_rows")
    ).dropna()
    key_counts_df = (
        union_by_name(versions_df, silver_keys_df)
        .groupBy("key_value")
        .agg(
            total("source_rows").alias("source_rows"),
            total("target_rows").alias("target_rows"),
            F.count("source_rows").alias("source_versions"),
        )
    )
    duplicates_df = key_counts_df.filter("source_rows > 1 OR target_rows > 1")
    return duplicates_df.withColumn(
        "pairs", as_bigint(pair_count(F.col("source_rows"), F.col("target_rows")))
    )


def find_missing_rows(
    bronze: DataFrame,
    silver: DataFrame,
    key: KeyPair,
    drop_rules: Sequence[Expectation],
    is_unpublished: Column,
) -> DataFrame:
    """Return the bronze rows whose key is not in silver, each with the first applicable ``reason``.

    ``drop_rules`` are silver's drop rules, expressed over bronze columns. ``is_unpublished`` is true for
    rows ingested after silver's last refresh. Rows with no other explanation are labeled ``lost``.
    """
    silver_keys_df = silver.select(col_by_name(key.target).alias(key.source)).distinct()
    reason = (
        F.when(col_by_name(key.source).isNull(), "null_key")
        .when(~is_true(passes_drop_rules(drop_rules)), "dropped_by_rule")
        .when(is_unpublished, "not_yet_published")
        .otherwise("lost")
    )
    return lookup_join(bronze, silver_keys_df, key.source, "left_anti").withColumn(
        "reason", reason
    )


def find_row_differences(refreshed: DataFrame, published: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames, with both counts.

    Maps cannot be used as grouping keys, so they are compared and returned as sorted entries.
    """
    columns = [col_by_name(name) for name in refreshed.columns]
    orderable_exprs = [
        f"{to_orderable(quote_identifier(field.name), field.dataType)} AS {quote_identifier(field.name)}"
        for field in refreshed.schema
    ]
    counts_df = count_rows_per_side(
        refreshed.selectExpr(*orderable_exprs),
        published.selectExpr(*orderable_exprs),
        refreshed.columns,
    )
    return counts_df.filter("source_rows != target_rows").select(
        *columns,
        F.col("target_rows").alias("published_rows"),
        F.col("source_rows").alias("refreshed_rows"),
    )


def control_totals(
    source: DataFrame, target: DataFrame, by: Sequence[str], amount: KeyPair
) -> DataFrame:
    """Return each side's row count and exact monetary total per group, and ``amount_gap`` (target minus source)."""
    totals_df = count_rows_per_side(
        source.select(*by, col_by_name(amount.source).alias("source_amount")),
        target.select(*by, col_by_name(amount.target).alias("target_amount")),
        by,
        total("source_amount").cast(MONEY_TYPE).alias("source_amount"),
        total("target_amount").cast(MONEY_TYPE).alias("target_amount"),
    )
    return totals_df.withColumn(
        "amount_gap", (F.col("target_amount") - F.col("source_amount")).cast(MONEY_TYPE)
    )
