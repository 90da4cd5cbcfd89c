"""Project bronze and silver to the join keys, display values and normalized values needed for comparison."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.errors import SpecError
from assayline.functions.comparable import (
    as_number,
    values_differ,
    find_referenced_columns,
    apply_normalizer,
    to_orderable,
)
from assayline.functions.expressions import parenthesize, col_by_name, quote_identifier
from assayline.operators.skew import salted_block_join, lookup_join, row_salt
from assayline.spec import BRONZE_ALIAS, ColumnRule, KeyPair

# Salt columns added to the join keys in a salted join.
BLOCK_COLUMNS = ["source_block", "target_block"]

_CONTEXT_KEY = "__context"
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Side:
    """One side of a comparison: its prepared rows and the names of its display and normalized columns.

    ``values`` names the display columns: bronze after its transform, silver as stored. ``forms`` names
    the normalized columns used for comparison, which are cast to double if there is a tolerance.
    ``derived`` holds the SQL for each normalized column that is not just its display column. Display
    columns may share an expression, so ``originals`` maps each to the first column with that expression.
    """

    role: str
    rows: DataFrame
    values: list[str]
    forms: list[str]
    derived: Mapping[str, str]
    originals: Mapping[str, str]

    def rederived(self, pairs_df: DataFrame, include_values: bool) -> DataFrame:
        """Recompute this side's redundant columns after the join, so that Spark prunes them from the shuffle.

        These are duplicate display columns, and normalized columns whose input is output or compared directly.
        """
        shuffled_columns = {
            self.originals[value_col]
            for value_col in self.values
            if include_values or value_col in self.forms
        }
        duplicate_columns = {
            value_col: original_col
            for value_col, original_col in self.originals.items()
            if value_col != original_col
        }
        normalizer_exprs = {
            normalized_col: self.derived[normalized_col]
            for value_col, normalized_col in zip(self.values, self.forms)
            if normalized_col != value_col
            and self.originals[value_col] in shuffled_columns
        }
        return _with_columns(
            _with_columns(pairs_df, duplicate_columns), normalizer_exprs
        )

    def salted(self, keys: Sequence[str], block_counts: DataFrame) -> DataFrame:
        """Assign each row to one salt block on this side and replicate it for every block on the other.

        ``block_counts`` holds ``source_blocks`` and ``target_blocks`` per key; unlisted keys default to
        one block per side. A join on the keys and ``BLOCK_COLUMNS`` then produces every pair exactly once.
        """
        other_role = "target" if self.role == "source" else "source"
        num_blocks = F.col(f"{self.role}_blocks")
        num_other_blocks = F.coalesce(f"{other_role}_blocks", F.lit(1))
        salt = F.when(
            num_blocks > 1, F.pmod(row_salt(self.forms), num_blocks)
        ).otherwise(0)
        return (
            lookup_join(self.rows, block_counts, keys)
            .withColumn(f"{self.role}_block", salt)
            .withColumn(
                f"{other_role}_block",
                F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
            )
            .drop(f"{self.role}_blocks")
        )


@dataclass(frozen=True)
class Sides:
    """Both sides of a comparison and their column rules (``cells``). Only the ``keys`` column names are shared.

    ``blocks`` lists any hot keys that need salting. When a normalizer reads other bronze columns
    (the ``context``), silver's normalized value depends on the pair, and ``pair_forms`` holds its SQL.
    """

    source: Side
    target: Side
    keys: list[str]
    cells: list[ColumnRule]
    blocks: DataFrame | None = None
    context: Sequence[str] = ()
    pair_forms: Mapping[str, str] = field(default_factory=dict)

    @property
    def differs(self) -> list[str]:
        """One SQL predicate per compared column, true when a pair's values differ."""
        return [
            values_differ(source_col, target_col, rule.tolerance)
            for rule, source_col, target_col in zip(
                self.cells, self.source.forms, self.target.forms
            )
        ]

    @property
    def any_differs(self) -> str:
        return f"({' OR '.join(self.differs) or 'false'})"

    @property
    def has_key(self) -> str:
        return " AND ".join(f"{key} IS NOT NULL" for key in self.keys)

    def joined(self, include_values: bool = False) -> DataFrame:
        """Inner join the sides, returning one row per pair.

        Set ``include_values`` if the result uses display values, to avoid also shuffling their normalized columns.
        """
        source_df, target_df, join_keys = self._join_inputs()
        pairs_df = source_df.join(target_df, join_keys)
        for side in (self.source, self.target):
            pairs_df = side.rederived(pairs_df, include_values)
        return self._with_pair_forms(pairs_df)

    def left_joined(self) -> DataFrame:
        """Left join bronze to silver, setting ``paired`` to 1 on matched rows.

        Rows with a null key are excluded because they would all be shuffled to one task.
        """
        source_df, target_df, join_keys = self.narrowed(
            lambda df: df.filter(self.has_key)
        )._join_inputs()
        joined_df = self._with_pair_forms(
            source_df.join(target_df.selectExpr("*", "1 AS paired"), join_keys, "left")
        )
        if self.blocks is None:
            return joined_df
        # A key with multiple silver blocks always has a match, even if one of its blocks is empty.
        return joined_df.filter("paired = 1 OR coalesce(target_blocks, 1) = 1")

    def differing_pairs(self) -> DataFrame:
        return self.joined().filter(self.any_differs)

    def differing_cells(self, pairs_df: DataFrame) -> DataFrame:
        """Unpivot pairs to one row per mismatch: the keys, the column index (``cell``) and both values as strings."""
        entries = ", ".join(
            f"if({condition}, struct({index}, string({source_col}), string({target_col})), NULL)"
            for index, (condition, source_col, target_col) in enumerate(
                zip(self.differs, self.source.values, self.target.values)
            )
        )
        mismatches_expr = f"CAST(array({entries}) AS array<struct<cell: int, source_value: string, target_value: string>>)"
        return pairs_df.selectExpr(
            *self.keys, f"inline(array_compact({mismatches_expr}))"
        )

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Sides:
        """Return a copy with ``filter_fn`` applied to the rows of each side."""
        source, target = [
            replace(side, rows=filter_fn(side.rows))
            for side in (self.source, self.target)
        ]
        return replace(self, source=source, target=target)

    def with_cells(self, indices: Sequence[int]) -> Sides:
        """Return a copy that compares only the columns at the given indices."""
        source, target = [
            replace(
                side,
                values=[side.values[i] for i in indices],
                forms=[side.forms[i] for i in indices],
            )
            for side in (self.source, self.target)
        ]
        return replace(
            self, source=source, target=target, cells=[self.cells[i] for i in indices]
        )

    def per_context(self) -> Sides:
        """Return equivalent sides with silver normalized before the join, replicating its rows per context of their key."""
        if not self.context:
            return self
        source_df = self.source.rows.withColumn(
            _CONTEXT_KEY,
            F.to_json(
                F.struct(*map(col_by_name, self.context)),
                _MICROSECOND_TIMESTAMP_FORMATS,
            ),
        )
        keys = [*self.keys, _CONTEXT_KEY]
        contexts_df = source_df.select(
            *keys, *map(col_by_name, self.context)
        ).dropDuplicates(keys)
        target_df = self._with_pair_forms(
            salted_block_join(self.target.rows, contexts_df, self.keys)
        ).drop(*self.context)
        return Sides(
            replace(self.source, rows=source_df),
            replace(self.target, rows=target_df),
            keys,
            self.cells,
        )

    def _with_pair_forms(self, pairs_df: DataFrame) -> DataFrame:
        return _with_columns(pairs_df, self.pair_forms)

    def _join_inputs(self) -> tuple[DataFrame, DataFrame, list[str]]:
        if self.blocks is None:
            return self.source.rows, self.target.rows, self.keys
        source_df, target_df = [
            side.salted(self.keys, self.blocks) for side in (self.source, self.target)
        ]
        return source_df, target_df, [*self.keys, *BLOCK_COLUMNS]


def prepare_sides(
    bronze: DataFrame,
    silver: DataFrame,
    keys: Sequence[KeyPair],
    column_rules: Sequence[ColumnRule],
    passthrough_columns: Sequence[str] = (),
) -> Sides:
    """Evaluate transforms and normalizers once per row, before the join.

    Transforms therefore see only bronze, as they do during ingestion. A normalizer may reference any
    bronze column, which on both sides resolves to the pair's bronze row. ``passthrough_columns`` names
    bronze columns to keep alongside the compared ones.
    """
    if not keys:
        raise SpecError("rows cannot be paired without a business key")
    compared_rules = [rule for rule in column_rules if rule.compared]
    key_names = [f"__key{index}" for index in range(len(keys))]
    source_keys = [
        f"{quote_identifier(key.source)} AS {name}"
        for key, name in zip(keys, key_names)
    ]
    target_keys = [
        f"{quote_identifier(key.target)} AS {name}"
        for key, name in zip(keys, key_names)
    ]
    referenced_columns = {
        rule: find_referenced_columns(rule.normalize, bronze.columns)
        for rule in compared_rules
    }
    context_columns = list(
        dict.fromkeys(
            name for rule in compared_rules for name in referenced_columns[rule]
        )
    )
    source_values = [rule.sql for rule in compared_rules]
    target_values = [quote_identifier(rule.target) for rule in compared_rules]
    try:
        passthrough_exprs = [
            *source_keys,
            *map(
                quote_identifier,
                dict.fromkeys([*passthrough_columns, *context_columns]),
            ),
        ]
        source_df = _select_values(
            "source", bronze.alias(BRONZE_ALIAS), passthrough_exprs, source_values
        )
        target_df = _select_values("target", silver, target_keys, target_values)
        null_context = {
            name: F.lit(None).cast(bronze.schema[name].dataType)
            for name in context_columns
        }
        target_normalizers = _build_normalizer_exprs(
            "target", target_df.withColumns(null_context), compared_rules
        )
        deferred_normalizers = {
            value_col: sql
            for (value_col, sql), rule in zip(
                target_normalizers.items(), compared_rules
            )
            if referenced_columns[rule]
        }
        source = _build_side(
            "source",
            source_df,
            source_values,
            _build_normalizer_exprs("source", source_df, compared_rules),
        )
        target = _build_side(
            "target",
            target_df,
            target_values,
            target_normalizers | dict.fromkeys(deferred_normalizers, "0"),
        )
    except AnalysisException as error:
        raise SpecError(
            f"cannot compare bronze with silver: {error.getMessage()}"
        ) from error
    post_join_exprs = {
        f"{value_col}_form": sql for value_col, sql in deferred_normalizers.items()
    }
    return Sides(
        source,
        target,
        key_names,
        compared_rules,
        context=context_columns,
        pair_forms=post_join_exprs,
    )


def _select_values(
    role: str,
    df: DataFrame,
    passthrough_exprs: Sequence[str],
    value_exprs: Sequence[str],
) -> DataFrame:
    return df.selectExpr(
        *passthrough_exprs,
        *_alias_expressions(
            {
                f"__{role}{index}": parenthesize(sql)
                for index, sql in enumerate(value_exprs)
            }
        ),
    )


def _build_normalizer_exprs(
    role: str, df: DataFrame, rules: Sequence[ColumnRule]
) -> dict[str, str]:
    """Map each display column to the SQL expression that normalizes it."""
    rules_by_column = {f"__{role}{index}": rule for index, rule in enumerate(rules)}
    normalizer_exprs = {
        name: apply_normalizer(name, rule.normalize)
        for name, rule in rules_by_column.items()
    }
    schema = (
        df.alias(BRONZE_ALIAS).selectExpr(*_alias_expressions(normalizer_exprs)).schema
    )
    return {
        name: (
            to_orderable(normalizer_exprs[name], schema[name].dataType)
            if rule.tolerance is None
            else as_number(normalizer_exprs[name])
        )
        for name, rule in rules_by_column.items()
    }


def _build_side(
    role: str,
    df: DataFrame,
    value_exprs: Sequence[str],
    normalizer_exprs: Mapping[str, str],
) -> Side:
    # Reuse the display column when normalization is a no-op, to avoid shuffling the value twice.
    derived_exprs = {
        f"{name}_form": sql for name, sql in normalizer_exprs.items() if sql != name
    }
    normalized_columns = [
        name if sql == name else f"{name}_form"
        for name, sql in normalizer_exprs.items()
    ]
    value_columns = list(normalizer_exprs)
    original_columns = {
        name: value_columns[value_exprs.index(sql)]
        for name, sql in zip(value_columns, value_exprs)
    }
    prepared_df = df.alias(BRONZE_ALIAS).selectExpr(
        "*", *_alias_expressions(derived_exprs)
    )
    return Side(
        role,
        prepared_df,
        value_columns,
        normalized_columns,
        derived_exprs,
        original_columns,
    )


def _with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    if not expressions:
        return df
    return df.alias(BRONZE_ALIAS).withColumns(
        {name: F.expr(sql) for name, sql in expressions.items()}
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]
