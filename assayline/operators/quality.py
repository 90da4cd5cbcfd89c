"""Apply data quality rules to filter rows and compute per-rule failure metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import (
    all_of,
    is_true,
    names_where,
    quote_identifier,
)
from assayline.operators.skew import lookup_join
from assayline.spec import DROP, Expectation


def fails_rule(rule: Expectation) -> Column:
    return ~is_true(F.expr(rule.predicate))


def passes_drop_rules(rules: Sequence[Expectation]) -> Column:
    """Return a condition that is true for rows that pass every drop rule, and false or null otherwise.

    The predicates are not wrapped, so that Spark can push them down to the scan.
    """
    return all_of(F.expr(rule.predicate) for rule in rules if rule.action == DROP)


def filter_valid_rows(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    return df.filter(passes_drop_rules(rules))


def filter_rejected_rows(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return exactly the rows that :func:`filter_valid_rows` drops, with sorted rule names in ``failed_rules``."""
    drop_rules = sorted(
        (rule for rule in rules if rule.action == DROP), key=lambda rule: rule.name
    )
    failed_rules = names_where((rule.name, fails_rule(rule)) for rule in drop_rules)
    return df.filter(~is_true(passes_drop_rules(rules))).withColumn(
        "failed_rules", failed_rules
    )


def compute_quality_counts(
    df: DataFrame, rules: Sequence[Expectation], by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute ``rows_in``, ``rows_kept`` and an array of per-rule ``failures`` in a single pass."""
    failure_counts = F.array(*[F.count_if(fails_rule(rule)) for rule in rules]).cast(
        "array<bigint>"
    )
    return df.groupBy(*by).agg(
        F.count("*").alias("rows_in"),
        F.count_if(passes_drop_rules(rules)).alias("rows_kept"),
        failure_counts.alias("failures"),
    )


def compute_rule_metrics(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """For each rule, count the rows that pass, that fail, and that fail but still reach silver."""
    is_valid = passes_drop_rules(rules)
    metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("rule_action"),
            (F.count("*") - F.count_if(fails_rule(rule))).alias("passed_rows"),
            F.count_if(fails_rule(rule)).alias("failed_rows"),
            F.count_if(fails_rule(rule) & is_valid).alias("failed_rows_kept"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*metrics).alias("metrics")).select(F.inline("metrics"))


def find_orphan_rows(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    parent_rules: Sequence[Expectation],
    parent_entity: str,
) -> DataFrame:
    """Return the child rows whose ``join_key`` matches no parent that reaches silver, each with a ``reason``.

    The reason is ``parent_entity`` prefixed with ``no_`` (the key is null), ``unknown_`` (no parent
    has the key) or ``dropped_`` (drop rules remove every parent with the key).
    """
    parent_status_df = parent_df.groupBy(join_key).agg(
        F.bool_or(is_true(passes_drop_rules(parent_rules))).alias("parent_kept")
    )
    reason = (
        F.when(F.col(join_key).isNull(), f"no_{parent_entity}")
        .when(F.col("parent_kept").isNull(), f"unknown_{parent_entity}")
        .otherwise(f"dropped_{parent_entity}")
    )
    orphans_df = lookup_join(child_df, parent_status_df, join_key).filter(
        ~is_true(F.col("parent_kept"))
    )
    return orphans_df.select(*child_df.columns, reason.alias("reason"))


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's name, ``position``, ``row_count`` and ``null_count``, computed in a single pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"{position} AS position"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({quote_identifier(name)} IS NULL) AS null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
