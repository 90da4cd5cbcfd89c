"""Match rates of candidate rules against silver columns, computed over all rows without a row-level join.

A silver row matches if any bronze row with the same key produces its value, so keys may have any number
of versions. Rows are projected to their key plus hashes or numbers, and row pairs are never shuffled or stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from assayline.functions.comparable import as_number, apply_normalizer, to_orderable
from assayline.functions.expressions import quote_identifier
from assayline.operators.estimates import COLUMN_SKETCH_SIZE
from assayline.operators.skew import broadcast_if_small, lookup_join, union_by_name
from assayline.runtime import truncate_lineage
from assayline.spec import BRONZE_ALIAS, ColumnRule, KeyPair

# Keys with at most this many rows across both tables are compared in a single task. Larger ones are hot keys.
GATHERED_ROWS = 64

# Sentinel rule index for counting the silver rows whose key exists in bronze.
_ANY_ROW = -1
_NEAREST_VALUE_AGGREGATES = (
    "count(own) > 0 AS inside",
    "max(below) AS below",
    "min(above) AS above",
)


@dataclass(frozen=True)
class AgreementScorer:
    """Scores rules between two tables that share a join ``key``. Silver rows with no bronze row are excluded."""

    bronze: DataFrame
    silver: DataFrame
    key: KeyPair

    def estimated(self, rules: Sequence[ColumnRule]) -> list[float]:
        """Estimate the fraction of silver's distinct non-null values that each rule matches.

        One scan of each table builds a theta sketch per expression, so scoring all column pairs is linear
        in the number of columns. With a tolerance, numbers match if they round to the same multiple of
        ``10 * tolerance``.
        """
        if not rules:
            return []

        def build_sketch(expr: str, rule: ColumnRule, presence_expr: str = "0") -> str:
            rounded = (
                expr
                if rule.tolerance is None
                else f"rint({expr} / {10 * rule.tolerance}D) + 0D"
            )
            return self._sketch(rounded, presence_expr)

        def deduplicate_with_indices(
            exprs: Sequence[str],
        ) -> tuple[list[str], list[int]]:
            index_by_sql = {
                sql: index for index, sql in enumerate(dict.fromkeys(exprs))
            }
            return list(index_by_sql), [index_by_sql[sql] for sql in exprs]

        target_cols = [quote_identifier(rule.target) for rule in rules]
        source_aggs, source_indices = deduplicate_with_indices(
            [build_sketch(self._form(rule, rule.sql), rule) for rule in rules]
        )
        target_aggs, target_indices = deduplicate_with_indices(
            [
                build_sketch(self._form(rule, name), rule, name)
                for rule, name in zip(rules, target_cols)
            ]
        )
        non_null_aggs, non_null_indices = deduplicate_with_indices(
            [self._sketch("0", name) for name in target_cols]
        )
        source, target = self._keyed_tables()
        sketches = union_by_name(
            source.selectExpr(
                f"array({', '.join(source_aggs)}) AS made",
                f"{self._sketch('0', '0')} AS keys",
            ),
            target.selectExpr(
                f"array({', '.join(target_aggs)}) AS held",
                f"array({', '.join(non_null_aggs)}) AS filled",
            ),
        )
        combined = sketches.agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in sketches.columns)
        )
        sketch_indices = F.from_json(
            F.lit(
                str([*map(list, zip(source_indices, target_indices, non_null_indices))])
            ),
            "array<array<int>>",
        )

        def score_rule(indices: Column) -> Column:
            cardinality = F.theta_sketch_estimate
            target_values = F.col("held")[indices[1]]
            target_keys = F.col("filled")[indices[2]]
            match_count = cardinality(
                F.theta_intersection(F.col("made")[indices[0]], target_values)
            )
            key_match_rate = F.try_divide(
                cardinality(F.theta_intersection("keys", target_keys)),
                cardinality(target_keys),
            )
            return F.coalesce(
                F.try_divide(match_count, cardinality(target_values) * key_match_rate),
                F.lit(0.0),
            )

        return combined.select(F.transform(sketch_indices, score_rule)).first()[0]

    def exact(self, rules: Sequence[ColumnRule]) -> list[float]:
        """Return the fraction of silver rows that each rule matches.

        Each row is shuffled once, regardless of the number of rules. Only hot keys are counted per value.
        """
        if not rules:
            return []
        tables = self._keyed_tables()
        key_groups = union_by_name(
            *(df.select(F.xxhash64("__key").alias("__crowded")) for df in tables)
        ).groupBy("__crowded")
        hot_keys = truncate_lineage(
            key_groups.count().filter(F.col("count") > GATHERED_ROWS).drop("count")
        )
        if hot_keys.isEmpty():
            match_counts = self._explained_by_key(rules, *tables)
        else:
            hot_keys, is_hot_key = broadcast_if_small(hot_keys), F.xxhash64(
                "__key"
            ) == F.col("__crowded")
            regular_dfs, hot_dfs = (
                [df.join(hot_keys, is_hot_key, how) for df in tables]
                for how in ("left_anti", "left_semi")
            )
            match_counts = self._explained_by_key(
                rules, *regular_dfs
            ) + self._explained_by_value(rules, *hot_dfs)
        return [
            match_counts[rule_index] / (match_counts[_ANY_ROW] or 1)
            for rule_index in range(len(rules))
        ]

    def _explained_by_key(
        self, rules: Sequence[ColumnRule], source: DataFrame, target: DataFrame
    ) -> Counter[int]:
        """Count matching silver rows per rule index by comparing each with the few bronze versions of its key."""
        source_fields: dict[str, str] = {}
        target_fields: dict[str, str] = {}

        def register_field(fields: dict[str, str], rule: ColumnRule, value: str) -> str:
            expr = self._form(rule, value)
            return fields.setdefault(
                f"xxhash64({expr})" if rule.tolerance is None else expr,
                f"form{len(fields)}",
            )

        def build_match_condition(rule: ColumnRule) -> str:
            source_expr = f"version.{register_field(source_fields, rule, rule.sql)}"
            target_expr = f"held.{register_field(target_fields, rule, quote_identifier(rule.target))}"
            if rule.tolerance is None:
                return f"{source_expr} = {target_expr}"
            source_bucket, target_bucket = (
                f"rint({expr} / {rule.tolerance}D)"
                for expr in (source_expr, target_expr)
            )
            return f"{source_bucket} = {target_bucket} OR abs({source_bucket} - {target_bucket}) = 1 AND abs({source_expr} - {target_expr}) <= {rule.tolerance}D"

        def project_fields(
            df: DataFrame, fields: dict[str, str], struct_name: str
        ) -> DataFrame:
            fields_sql = ", ".join(
                f"{expr} AS {alias}" for expr, alias in fields.items()
            )
            return df.selectExpr("__key", f"struct({fields_sql}) AS {struct_name}")

        count_exprs = [
            f"count_if(exists(versions, version -> {build_match_condition(rule)}))"
            for rule in rules
        ]
        # Repartition first: a map-side collect_list would not shrink the shuffle, and sorting a whole input split for it spills.
        combined = union_by_name(
            project_fields(source, source_fields, "made"),
            project_fields(target, target_fields, "held"),
        ).repartition("__key")
        grouped = combined.groupBy("__key").agg(
            F.collect_list("made").alias("versions"),
            F.collect_list("held").alias("held"),
        )
        matched = grouped.filter("size(versions) > 0").selectExpr(
            "versions", "explode(held) AS held"
        )
        return Counter(
            dict(
                zip(
                    [_ANY_ROW, *range(len(rules))],
                    matched.selectExpr("count(*)", *count_exprs).first(),
                )
            )
        )

    def _explained_by_value(
        self, rules: Sequence[ColumnRule], source: DataFrame, target: DataFrame
    ) -> Counter[int]:
        """Count matching silver rows per rule index, grouping by key, rule and value to spread hot keys across tasks.

        Numbers are assigned to buckets one tolerance wide. A silver number matches any bronze number in
        its own bucket, or the nearest one in the bucket ``below`` or ``above`` if that is within tolerance.
        """

        def build_entry(rule_index: int, bucket: str, **values: str) -> str:
            fields = [
                f"double({values.get(name, 'NULL')}) AS {name}"
                for name in ("own", "below", "above")
            ]
            return f"struct({rule_index} AS rule, xxhash64(__key, {bucket}) AS slot, {', '.join(fields)})"

        source_entries = [build_entry(_ANY_ROW, "0", own="0")]
        target_entries = [build_entry(_ANY_ROW, "0")]
        for rule_index, rule in enumerate(rules):
            source_expr, target_expr = self._form(rule, rule.sql), self._form(
                rule, quote_identifier(rule.target)
            )
            if rule.tolerance is None:
                source_entries.append(build_entry(rule_index, source_expr, own="0"))
                target_entries.append(build_entry(rule_index, target_expr))
            else:
                source_bucket, target_bucket = (
                    f"rint({expr} / {rule.tolerance}D)"
                    for expr in (source_expr, target_expr)
                )
                for offset, field_name in ((0, "own"), (1, "below"), (-1, "above")):
                    source_entries.append(
                        build_entry(
                            rule_index,
                            f"{source_bucket} + {offset}D",
                            **{field_name: source_expr},
                        )
                    )
                target_entries.append(
                    build_entry(rule_index, f"{target_bucket} + 0D", own=target_expr)
                )

        source, target = (
            df.selectExpr(f"inline(array({', '.join(entries)}))")
            for df, entries in ((source, source_entries), (target, target_entries))
        )
        bucket_stats = source.groupBy("rule", "slot").agg(
            *map(F.expr, _NEAREST_VALUE_AGGREGATES)
        )
        tolerance = F.get(
            F.lit([rule.tolerance or 0.0 for rule in rules]).cast("array<double>"),
            "rule",
        )
        is_close = (
            F.least(F.col("own") - F.col("below"), F.col("above") - F.col("own"))
            <= tolerance
        )
        joined = lookup_join(
            target.groupBy("rule", "slot", "own").count(),
            bucket_stats,
            ["rule", "slot"],
            "inner",
        )
        return Counter(
            dict(
                joined.filter(F.col("inside") | is_close)
                .groupBy("rule")
                .agg(F.sum("count"))
                .collect()
            )
        )

    def _keyed_tables(self) -> list[DataFrame]:
        return [
            df.selectExpr("*", f"string({quote_identifier(key)}) AS __key")
            .dropna(subset="__key")
            .alias(BRONZE_ALIAS)
            for df, key in (
                (self.bronze, self.key.source),
                (self.silver, self.key.target),
            )
        ]

    def _form(self, rule: ColumnRule, value: str) -> str:
        """Return SQL that normalizes ``value`` for the rule, in a type whose equal values have equal hashes."""
        data_type = self.silver.schema[rule.target].dataType
        normalized = apply_normalizer(value, rule.normalize)
        if rule.tolerance is not None:
            return as_number(normalized)
        is_nested = isinstance(data_type, (ArrayType, MapType, StructType, VariantType))
        return (
            f"to_json(array({to_orderable(normalized, data_type)}))"
            if is_nested
            else normalized
        )

    @staticmethod
    def _sketch(expr: str, presence_expr: str) -> str:
        return f"theta_sketch_agg(if({presence_expr} IS NULL, NULL, xxhash64(__key, {expr})), {COLUMN_SKETCH_SIZE})"
