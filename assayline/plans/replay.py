"""Incrementally update silver from the bronze rows that changed since the stored watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from assayline.errors import SpecError, spec_error_context
from assayline.functions.expressions import col_by_name
from assayline.functions.watermark_text import iso_time
from assayline.operators import merge
from assayline.operators.mapping import select_columns
from assayline.operators.quality import filter_valid_rows
from assayline.plans.ingest import (
    DEFAULT_ENV,
    INGEST_BLOCKING_PROBLEMS,
    QualityReport,
    check_quality,
    publish_silver,
    table_properties,
)
from assayline.runtime import truncate_lineage
from assayline.sources.control import ControlTables
from assayline.sources.spec_table import load_source, refuse_problems
from assayline.sources.warehouse import Warehouse
from assayline.spec import SPEC_TABLE, EntitySpec

_TIMESTAMP_TYPE = TimestampNTZType()


def replay_entity(
    warehouse: Warehouse,
    source: str,
    entity: str,
    spec_table: str = SPEC_TABLE,
    env: str = DEFAULT_ENV,
    lookback: timedelta = timedelta(),
) -> QualityReport:
    """Merge an entity's bronze changes into silver, starting after the last watermark recorded by the run log."""
    spec = load_source(warehouse.read(spec_table), source).required(entity)[0]
    refuse_problems(spec, INGEST_BLOCKING_PROBLEMS | {"bad_keys", "no_key"})
    with spec_error_context(spec.dataflow_id):
        if not spec.cursor_column:
            raise SpecError("changes cannot be found without a cursor column")
        [cursor_field] = select_columns(
            warehouse.read(spec.bronze_table), [spec.cursor_column]
        ).schema
        watermarks_df = ControlTables(warehouse).read("watermarks")
        change_filter = changed_since_watermark(
            watermarks_df, source, spec, lookback, cursor_field.dataType
        )
        return replay_changes(warehouse, spec, change_filter, env)


def changed_since_watermark(
    watermarks_df: DataFrame,
    source: str,
    spec: EntitySpec,
    lookback: timedelta = timedelta(),
    cursor_type: DataType = _TIMESTAMP_TYPE,
) -> Column:
    """Return a filter for rows whose cursor exceeds the entity's watermark, minus ``lookback`` for timestamps.

    If the watermark is missing or cannot be cast to the cursor's type, every non-null cursor matches.
    The lower bound is a constant, so Spark pushes the predicate down to the scan.
    """
    is_timestamp = isinstance(cursor_type, (TimestampType, TimestampNTZType))
    parsed_value = (
        iso_time(F.col("last_value"))
        if is_timestamp
        else F.col("last_value").try_cast(cursor_type)
    )
    entity_watermarks_df = watermarks_df.filter(
        (F.col("source") == source) & (F.col("entity") == spec.entity)
    )
    watermark = entity_watermarks_df.agg(F.max(parsed_value).cast("string")).collect()[
        0
    ][0]

    cursor = col_by_name(spec.cursor_column)
    if watermark is None:
        return cursor.isNotNull()
    lower_bound = F.lit(watermark).cast(cursor_type)
    return cursor > (lower_bound - F.lit(lookback) if is_timestamp else lower_bound)


def replay_changes(
    warehouse: Warehouse,
    spec: EntitySpec,
    change_filter: Column,
    env: str = DEFAULT_ENV,
) -> QualityReport:
    """For each business key with a changed row, merge all of its bronze rows into silver.

    Only the changed keys and their rows are written, unless the spec adds a column or changes a
    column's type. Readers see the previous table until the merge completes. Replaying the same
    changes is idempotent.
    """
    bronze_df = warehouse.read(spec.bronze_table)
    silver_df = warehouse.read(spec.silver_table)
    changed_keys_df = truncate_lineage(
        merge.get_changed_keys(bronze_df, spec, change_filter)
    )
    mapped_df = truncate_lineage(
        merge.map_rows_for_keys(bronze_df, spec, changed_keys_df)
    )
    report = check_quality(mapped_df, spec)
    silver_keys_df = changed_keys_df.toDF(*[key.target for key in spec.keys])
    if {*mapped_df.dtypes, *silver_keys_df.dtypes} <= set(silver_df.dtypes):
        valid_df = filter_valid_rows(mapped_df, spec.expectations)
        warehouse.replace_keys(
            spec.silver_table, silver_keys_df, valid_df, table_properties(spec, env)
        )
    else:
        publish_silver(
            warehouse,
            spec,
            merge.replace_keys(silver_df, spec, changed_keys_df, mapped_df),
            env,
        )
    return report
