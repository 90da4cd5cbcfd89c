"""Infer a draft spec from the data in an existing pair of bronze and silver tables.

Column names are not used for matching, since silver usually renames them. Sketches identify the business
key and each column's source, and shortlist rule variants. The shortlisted rules are then scored exactly
over all rows, and only the scores are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from assayline.errors import SpecError
from assayline.functions.expressions import col_by_name
from assayline.operators.agreement import AgreementScorer
from assayline.operators.estimates import COLUMN_SKETCH_SIZE, sketch_hash
from assayline.operators.mapping import map_columns
from assayline.operators.rule_inference import (
    KEY,
    RetentionCounts,
    infer_drop_rules,
    build_not_null_rule,
)
from assayline.operators.skew import union_by_name
from assayline.runtime import run_concurrently
from assayline.spec import ColumnRule, Expectation, KeyPair

# Key candidates whose value overlap is within this fraction of the best are treated as tied.
KEY_TIE_MARGIN = 0.05
# A silver column is mapped only if a bronze column matches more than this fraction of its values.
MIN_AGREEMENT = 0.5
# Minimum gain in agreement required to suggest a transform, normalizer or tolerance.
MIN_GAIN = 0.005
# Variants whose sketch estimate trails the best by more than this margin are not scored exactly.
SKETCH_MARGIN = 0.03

# Candidates, ordered from simplest to most lenient.
TEXT_TRANSFORMS = [
    "TRIM({})",
    "UPPER({})",
    "LOWER({})",
    "UPPER(TRIM({}))",
    "LOWER(TRIM({}))",
]
TEXT_NORMALIZERS = [
    "LOWER(value)",
    "TRIM(value)",
    "LOWER(TRIM(value))",
    "LOWER(REPLACE(REPLACE(value, ' ', ''), '-', ''))",
]
LIST_NORMALIZERS = ["SORT_ARRAY(value)"]
TOLERANCES = [0.001, 0.01, 0.1]

_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class DraftSpec:
    """Suggested rules and their supporting metrics.

    ``published_share`` is the fraction of bronze keys present in silver. ``agreement`` holds, for each
    mapped silver column, the fraction of rows that match a bronze row with the same key under its rule.
    """

    key: KeyPair
    columns: list[ColumnRule]
    drop_rules: list[Expectation]
    published_share: float
    agreement: dict[str, float]


def infer_spec(bronze: DataFrame, silver: DataFrame) -> DraftSpec:
    """Infer the business key, column mapping, comparison settings and drop rules that best fit ``silver``."""
    overlap = _infer_business_key(bronze, silver)
    key = KeyPair(overlap.source.name, overlap.target.name)
    selector = _RuleSelector(
        AgreementScorer(bronze, silver, key), bronze.schema, silver.schema
    )
    mapping_rules = selector.transformed(selector.best_sources())
    mapped_df = map_columns(bronze, [*mapping_rules, ColumnRule(key.source, KEY)])
    scores, (drop_rules, overall) = run_concurrently(
        bronze.sparkSession,
        lambda: selector.decided(
            selector.shortlists(mapping_rules, selector.comparisons)
        ),
        lambda: infer_drop_rules(
            mapped_df, silver.select(col_by_name(key.target).alias(KEY))
        ),
    )

    if RetentionCounts(overlap.source.nulls, overlap.target.nulls).are_dropped(overall):
        drop_rules.insert(0, build_not_null_rule(key.target))
    columns = [replace(rule, compared=rule.target != key.target) for rule in scores]
    return DraftSpec(
        key,
        columns,
        drop_rules,
        overall.share,
        {rule.target: score for rule, score in scores.items()},
    )


def _infer_business_key(bronze: DataFrame, silver: DataFrame) -> Row:
    """Return the integer or string column pair sharing the most distinct values, each with ``name`` and ``nulls``.

    Near ties, such as between an ID and a phone number, are broken by bronze column order.
    """

    def sketch_column(name: str) -> Column:
        sketch = F.theta_sketch_agg(sketch_hash(col_by_name(name)), COLUMN_SKETCH_SIZE)
        return F.struct(F.lit(name), F.count_if(col_by_name(name).isNull()), sketch)

    def sketch_key_candidates(df: DataFrame, side: str) -> DataFrame:
        names = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        ]
        element_type = "struct<name: string, nulls: bigint, sketch: binary>"
        return df.agg(
            F.array(*map(sketch_column, names))
            .cast(f"array<{element_type}>")
            .alias(side)
        )

    sketches = union_by_name(
        sketch_key_candidates(bronze, "source"), sketch_key_candidates(silver, "target")
    ).agg(
        F.first("source", ignorenulls=True).alias("source"),
        F.first("target", ignorenulls=True).alias("target"),
    )
    column_pairs = sketches.withColumn("source", F.explode("source")).withColumn(
        "target", F.explode("target")
    )
    overlaps = column_pairs.select(
        F.theta_sketch_estimate(
            F.theta_intersection("source.sketch", "target.sketch")
        ).alias("shared"),
        *[
            F.col(side).dropFields("sketch").alias(side)
            for side in ("source", "target")
        ],
    )
    candidates = overlaps.filter("shared > 0").collect()
    if not candidates:
        raise SpecError("bronze and silver share no values that could be a key")
    threshold = max(pair.shared for pair in candidates) * (1 - KEY_TIE_MARGIN)
    tied = [pair for pair in candidates if pair.shared >= threshold]
    return min(
        tied, key=lambda pair: (bronze.columns.index(pair.source.name), -pair.shared)
    )


@dataclass(frozen=True)
class _RuleSelector:
    """Generates candidate column rules between two schemas and selects the best ones."""

    agreement: AgreementScorer
    bronze: StructType
    silver: StructType

    def best_sources(self) -> list[ColumnRule]:
        """Find the best-matching bronze column for each silver column, using lenient comparison.

        Nulls are ignored, since any two sparse columns would match on them. Failed casts are slow,
        so strings are parsed only for columns that have no match of a compatible type.
        """
        best: dict[str, ColumnRule] = {}
        for type_check in (_is_compatible_type, _is_parsable):
            candidates = [
                rule
                for rule in self._possible_sources(type_check)
                if rule.target not in best
            ]
            scores = self.agreement.estimated(
                [self._lenient(rule) for rule in candidates]
            )
            for rule, score in sorted(
                zip(candidates, scores), key=lambda pair: -pair[1]
            ):
                if score > MIN_AGREEMENT:
                    best.setdefault(rule.target, rule)
        return [best[name] for name in self.silver.names if name in best]

    def shortlists(
        self,
        rules: Sequence[ColumnRule],
        generate_variants: Callable[[ColumnRule], Iterator[ColumnRule]],
    ) -> list[list[ColumnRule]]:
        """Build a shortlist from each rule and its variants, pruned by sketch estimates and ordered simplest first."""
        groups = [[rule, *generate_variants(rule)] for rule in rules]
        # Sketches cannot distinguish between tolerances, so tolerance variants are never pruned.
        prunable = [
            group for group in groups if len(group) > 1 and group[-1].tolerance is None
        ]
        candidates = [candidate for group in prunable for candidate in group]
        scores = dict(zip(candidates, self.agreement.estimated(candidates)))
        return [
            _shortlist_candidates(group, scores) if group in prunable else group
            for group in groups
        ]

    def decided(
        self, shortlists: Sequence[Sequence[ColumnRule]]
    ) -> dict[ColumnRule, float]:
        """Return the simplest rule in each shortlist that is not clearly outscored, with its exact agreement."""
        candidates = [candidate for shortlist in shortlists for candidate in shortlist]
        scores = dict(zip(candidates, self.agreement.exact(candidates)))
        selected = [
            _select_simplest_rule(shortlist, scores) for shortlist in shortlists
        ]
        return {rule: scores[rule] for rule in selected}

    def transformed(self, rules: Sequence[ColumnRule]) -> list[ColumnRule]:
        """Return each rule with its best transform. Only shortlists with multiple candidates are scored exactly."""
        shortlists = self.shortlists(rules, self.transforms)
        best_by_target = {
            rule.target: rule
            for rule in self.decided(
                [shortlist for shortlist in shortlists if len(shortlist) > 1]
            )
        }
        return [best_by_target.get(first.target, first) for first, *_ in shortlists]

    def transforms(self, rule: ColumnRule) -> Iterator[ColumnRule]:
        if (
            self.bronze[rule.name].dataType
            == self.silver[rule.target].dataType
            == StringType()
        ):
            yield from (
                replace(rule, transform=template.format(rule.sql))
                for template in TEXT_TRANSFORMS
            )

    def comparisons(self, rule: ColumnRule) -> Iterator[ColumnRule]:
        data_type = self.silver[rule.target].dataType
        if isinstance(data_type, StringType):
            yield from (
                replace(rule, normalize=template) for template in TEXT_NORMALIZERS
            )
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, (StringType, NumericType)
        ):
            yield from (
                replace(rule, normalize=template) for template in LIST_NORMALIZERS
            )
        elif isinstance(data_type, FractionalType):
            yield from (replace(rule, tolerance=tolerance) for tolerance in TOLERANCES)

    def _possible_sources(
        self, type_check: Callable[[DataType, DataType], bool]
    ) -> Iterator[ColumnRule]:
        for target, source in product(self.silver, self.bronze):
            if type_check(source.dataType, target.dataType):
                rule = ColumnRule(source.name, target.name)
                target_type = target.dataType.simpleString()
                same_type = source.dataType.simpleString() == target_type
                yield (
                    rule
                    if same_type
                    else replace(
                        rule, transform=f"TRY_CAST({rule.sql} AS {target_type.upper()})"
                    )
                )

    def _lenient(self, rule: ColumnRule) -> ColumnRule:
        """Return the most lenient variant of ``rule``. Numbers are compared as doubles to avoid cast overflow."""
        if isinstance(self.bronze[rule.name].dataType, NumericType):
            return replace(rule, transform=None, tolerance=TOLERANCES[-1])
        return [rule, *self.comparisons(rule)][-1]


def _is_compatible_type(source: DataType, target: DataType) -> bool:
    same_family = any(
        isinstance(source, family) and isinstance(target, family)
        for family in (NumericType, _DATETIME_TYPES)
    )
    return same_family or source.simpleString() == target.simpleString()


def _is_parsable(source: DataType, target: DataType) -> bool:
    return isinstance(source, StringType) and isinstance(
        target, (NumericType, BooleanType, *_DATETIME_TYPES)
    )


def _shortlist_candidates(
    candidates: Sequence[ColumnRule], scores: Mapping[ColumnRule, float]
) -> list[ColumnRule]:
    """Return the candidates within ``SKETCH_MARGIN`` of the best score, keeping only the simplest on exact ties."""
    threshold = max(scores[rule] for rule in candidates) - SKETCH_MARGIN
    simplest_by_score = {scores[rule]: rule for rule in reversed(candidates)}
    return [
        rule
        for rule in candidates
        if scores[rule] >= threshold and simplest_by_score[scores[rule]] == rule
    ]


def _select_simplest_rule(
    candidates: Sequence[ColumnRule], scores: Mapping[ColumnRule, float]
) -> ColumnRule:
    selected = candidates[0]
    for rule in candidates[1:]:
        if scores[rule] >= scores[selected] + MIN_GAIN:
            selected = rule
    return selected
