"""Infer the drop rules an existing job applied, based on which bronze records reached silver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from assayline.functions.expressions import quote_identifier
from assayline.operators.skew import union_by_name
from assayline.spec import DROP, Expectation

KEY = "__business_key"

# A predicate qualifies as a drop rule if at least MIN_DROPPED_KEYS keys fail it and their
# retention rate is at most MAX_RELATIVE_RETENTION times the overall rate.
MIN_DROPPED_KEYS = 5
MAX_RELATIVE_RETENTION = 0.25

_FLAGS_PER_WORD = 63


@dataclass(frozen=True)
class RetentionCounts:
    """Counts for a subset of records: ``landed`` in bronze and, of those, ``published`` to silver."""

    landed: int
    published: int

    @property
    def support(self) -> int:
        """Net evidence for a drop rule: dropped records minus retained records."""
        return (self.landed - self.published) - self.published

    @property
    def share(self) -> float:
        return self.published / self.landed

    def are_dropped(self, baseline: RetentionCounts) -> bool:
        return (
            self.landed >= MIN_DROPPED_KEYS
            and self.share <= baseline.share * MAX_RELATIVE_RETENTION
        )


def infer_drop_rules(
    mapped_df: DataFrame, silver_keys: DataFrame
) -> tuple[list[Expectation], RetentionCounts]:
    """Return the strictest drop rule the data supports for each column, and the overall key retention.

    ``mapped_df`` holds all bronze rows mapped to the silver schema, plus ``KEY``; ``silver_keys`` holds the
    keys in silver. Nulls and non-null values are evaluated separately, since a job may filter them independently.
    """
    value_rules = {
        field.name: list(_generate_candidate_rules(field))
        for field in mapped_df.drop(KEY).schema
    }
    all_candidates = [
        *map(build_not_null_rule, value_rules),
        *[
            _allow_nulls(rule, name)
            for name, rules in value_rules.items()
            for rule in rules
        ],
    ]
    overall, retention = _compute_retention(mapped_df, silver_keys, all_candidates)

    rules = {}
    for name, candidates in value_rules.items():
        nulls = retention[build_not_null_rule(name)]
        supported = [
            rule
            for rule in candidates
            if retention[_allow_nulls(rule, name)].are_dropped(overall)
        ]
        if supported:
            nullable_rule = _allow_nulls(supported[0], name)
            rules[
                (
                    nullable_rule
                    if nulls.published and not nulls.are_dropped(overall)
                    else supported[0]
                )
            ] = retention[nullable_rule]
        elif nulls.are_dropped(overall):
            rules[build_not_null_rule(name)] = nulls
    ranked_rules = sorted(rules, key=lambda rule: -rules[rule].support)
    return (
        _remove_redundant_rules(mapped_df, silver_keys, ranked_rules, overall),
        overall,
    )


def _remove_redundant_rules(
    mapped_df: DataFrame,
    silver_keys: DataFrame,
    rules: Sequence[Expectation],
    overall: RetentionCounts,
) -> list[Expectation]:
    """Keep only the rules that explain dropped keys not already covered by an earlier rule.

    For example, line items with a non-positive quantity also have a non-positive amount, but only one is the filter.
    """
    if len(rules) < 2:
        return list(rules)
    failure_exprs = [f"({rule.predicate}) IS NOT TRUE" for rule in rules]
    marginal_rules = [
        replace(rule, predicate=" OR ".join([rule.predicate, *failure_exprs[:rank]]))
        for rank, rule in enumerate(rules)
    ]
    _, retention = _compute_retention(mapped_df, silver_keys, marginal_rules)
    return [
        rule
        for rule, marginal_rule in zip(rules, marginal_rules)
        if retention[marginal_rule].are_dropped(overall)
    ]


def _compute_retention(
    mapped_df: DataFrame, silver_keys: DataFrame, rules: Sequence[Expectation]
) -> tuple[RetentionCounts, dict[Expectation, RetentionCounts]]:
    """Compute retention overall and, per rule, for keys whose rows all fail it. Shuffles only keys and bitmasks."""
    bit_exprs: dict[str, list[str]] = {}
    failure_flags = []
    for index, rule in enumerate(rules):
        mask_col, bit = f"fails{index // _FLAGS_PER_WORD}", 1 << index % _FLAGS_PER_WORD
        bit_exprs.setdefault(mask_col, []).append(f"if({rule.predicate}, 0L, {bit}L)")
        failure_flags.append(F.col(mask_col).bitwiseAND(bit) != 0)
    mask_exprs = [
        f"{' | '.join(exprs)} AS {mask_col}" for mask_col, exprs in bit_exprs.items()
    ]
    key_expr = f"string({KEY}) AS key"
    combined = union_by_name(
        mapped_df.selectExpr(key_expr, "true AS landed", *mask_exprs),
        silver_keys.selectExpr(key_expr, "true AS published"),
    )
    presence_aggs = [F.min(name).alias(name) for name in ("landed", "published")]
    per_key = (
        combined.dropna(subset="key")
        .groupBy("key")
        .agg(
            *presence_aggs,
            *(F.bit_and(mask_col).alias(mask_col) for mask_col in bit_exprs),
        )
    )
    count_aggs = F.count("*").alias("rows_in"), F.array(
        *map(F.count_if, failure_flags)
    ).alias("failures")
    counts = per_key.filter("landed").groupBy("published").agg(*count_aggs).collect()

    def sum_counts(get_count: Callable[[Row], int]) -> RetentionCounts:
        return RetentionCounts(
            sum(map(get_count, counts)),
            sum(get_count(row) for row in counts if row.published),
        )

    per_rule = {
        rule: sum_counts(lambda row, index=index: row.failures[index])
        for index, rule in enumerate(rules)
    }
    return sum_counts(lambda row: row.rows_in), per_rule


def build_not_null_rule(column: str) -> Expectation:
    return Expectation(f"has_{column}", f"{quote_identifier(column)} IS NOT NULL", DROP)


def _allow_nulls(rule: Expectation, column: str) -> Expectation:
    return replace(
        rule, predicate=f"{quote_identifier(column)} IS NULL OR {rule.predicate}"
    )


def _generate_candidate_rules(field: StructField) -> Iterator[Expectation]:
    """Yield common drop rules for the column's data type, strictest first."""
    quoted_name = quote_identifier(field.name)
    if isinstance(field.dataType, NumericType):
        yield Expectation(f"positive_{field.name}", f"{quoted_name} > 0", DROP)
        yield Expectation(f"{field.name}_not_negative", f"{quoted_name} >= 0", DROP)
    elif isinstance(field.dataType, BooleanType):
        yield Expectation(f"is_{field.name}", quoted_name, DROP)
        yield Expectation(f"not_{field.name}", f"NOT {quoted_name}", DROP)
    elif isinstance(field.dataType, StringType):
        yield Expectation(f"filled_{field.name}", f"TRIM({quoted_name}) <> ''", DROP)
