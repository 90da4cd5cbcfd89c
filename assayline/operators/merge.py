"""Upsert by business key, expressed as DataFrame transformations that produce the merged table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from assayline.functions.expressions import col_by_name
from assayline.operators.mapping import map_columns
from assayline.operators.quality import filter_valid_rows
from assayline.operators.skew import lookup_join, union_by_name
from assayline.spec import EntitySpec


def get_changed_keys(
    bronze: DataFrame, spec: EntitySpec, is_changed: Column
) -> DataFrame:
    """Return the distinct non-null business keys of the bronze rows that satisfy ``is_changed``."""
    key_columns = [
        col_by_name(key.source).alias(f"__key{index}")
        for index, key in enumerate(spec.keys)
    ]
    return bronze.filter(is_changed).select(key_columns).dropna().distinct()


def map_rows_for_keys(
    bronze: DataFrame, spec: EntitySpec, keys: DataFrame
) -> DataFrame:
    """Map all bronze rows for the given keys, regardless of age, to the silver schema."""
    return map_columns(
        _filter_by_keys(bronze, [key.source for key in spec.keys], keys, "left_semi"),
        spec.columns,
    )


def replace_keys(
    silver: DataFrame, spec: EntitySpec, keys: DataFrame, updates: DataFrame
) -> DataFrame:
    """Replace all silver rows for the given keys with the rows in ``updates`` that pass the drop rules."""
    unchanged_df = _filter_by_keys(
        silver, [key.target for key in spec.keys], keys, "left_anti"
    )
    return union_by_name(unchanged_df, filter_valid_rows(updates, spec.expectations))


def _filter_by_keys(
    df: DataFrame, key_columns: Sequence[str], keys: DataFrame, how: str
) -> DataFrame:
    keyed_df = df.withColumns(
        {alias: col_by_name(column) for alias, column in zip(keys.columns, key_columns)}
    )
    return lookup_join(keyed_df, keys, keys.columns, how).drop(*keys.columns)
