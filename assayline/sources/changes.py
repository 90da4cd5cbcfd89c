"""Merge-on-read changesets, stored alongside a table's base files so small updates avoid a full rewrite.

A changeset has the table's columns and holds one marker row per changed key, plus any new rows for that key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.expressions import quote_identifier
from assayline.operators.skew import union_by_name
from assayline.sources import catalog

_KEY_MARKER_COLUMN = "__marks_key"


def build_changeset_schema(table_schema: StructType) -> StructType:
    return StructType(list(table_schema)).add(_KEY_MARKER_COLUMN, "boolean")


def build_changeset(changed_keys_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    markers_df = changed_keys_df.to(upserts_df.schema.toNullable())
    return union_by_name(
        upserts_df.withColumn(_KEY_MARKER_COLUMN, F.lit(False)),
        markers_df.withColumn(_KEY_MARKER_COLUMN, F.lit(True)),
    )


def merge_changesets(
    older_df: DataFrame, newer_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return union_by_name(
        newer_df,
        older_df.join(
            newer_df.filter(_KEY_MARKER_COLUMN), list(key_columns), "left_anti"
        ),
    )


def apply_changeset(
    base_df: DataFrame, changeset_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    unchanged_df = base_df.join(
        changeset_df.filter(_KEY_MARKER_COLUMN), list(key_columns), "left_anti"
    )
    return union_by_name(
        changeset_df.filter(~F.col(_KEY_MARKER_COLUMN)).drop(_KEY_MARKER_COLUMN),
        unchanged_df,
    )


def create_view(
    spark: SparkSession,
    view: str,
    paths: tuple[str, str],
    schema: StructType,
    key_columns: Sequence[str],
    properties: Mapping[str, str],
) -> None:
    """Create a SQL view equivalent to :func:`apply_changeset` over the base and changeset ``paths``."""
    base_table, changes_table = (
        f"{view.removesuffix('`')}__{layer}`" for layer in ("base", "changes")
    )
    for table, path, table_schema in zip(
        (base_table, changes_table), paths, (schema, build_changeset_schema(schema))
    ):
        catalog.unregister_table(spark, table)
        catalog.create_table(spark, table, path, table_schema, {})
    select_list, join_keys = (
        ", ".join(map(quote_identifier, names)) for names in (schema.names, key_columns)
    )
    query = f"""SELECT {select_list} FROM {base_table} LEFT ANTI JOIN (SELECT * FROM {changes_table} WHERE {_KEY_MARKER_COLUMN}) USING ({join_keys})
                UNION ALL SELECT {select_list} FROM {changes_table} WHERE NOT {_KEY_MARKER_COLUMN}"""
    catalog.create_view(spark, view, query, properties)
