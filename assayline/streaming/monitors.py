"""Streaming checks that incrementally update their result tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.errors import ExpectationError
from assayline.functions.expressions import (
    make_unique_names,
    col_by_name,
    quote_identifier,
)
from assayline.functions.json_text import object_keys
from assayline.functions.watermark_text import watermark_text
from assayline.operators import quality
from assayline.operators.comparison import Comparison
from assayline.operators.skew import lookup_join, union_by_name
from assayline.runtime import truncate_lineage, run_concurrently
from assayline.sources.warehouse import Warehouse
from assayline.spec import FAIL, ColumnRule, Expectation, KeyPair
from assayline.streaming.batches import process_available_batches

_WATERMARKS_SCHEMA = (
    "entity string, cursor_column string, last_value string, rows_seen bigint"
)
_FILE_EVENTS_SCHEMA = "file_path string, column_name string, kind string, lines_with_column bigint, file_records bigint"
# Table property that records the last batch applied to a watermarks table.
_LAST_BATCH_PROPERTY = "ingest.last_batch"


@dataclass(frozen=True)
class RunningCounts:
    """Running totals across micro-batches, exposed as the view ``name``.

    Each batch appends its counts idempotently and the view sums them, so the cost per batch
    does not grow with history and replayed batches are not double-counted.
    """

    warehouse: Warehouse
    name: str

    @property
    def batches(self) -> str:
        """The name of the per-batch counts table that backs the view."""
        return f"{self.name}_batches"

    def declare(self, key_schema: StructType, count_columns: Sequence[str]) -> None:
        schema = StructType.fromDDL(
            ", ".join(
                [
                    key_schema.toDDL(),
                    *[f"{quote_identifier(name)} bigint" for name in count_columns],
                ]
            )
        )
        self.warehouse.declare(self.batches, schema)
        select_exprs = [
            *map(quote_identifier, key_schema.names),
            *[
                f"sum({quote_identifier(name)}) AS {quote_identifier(name)}"
                for name in count_columns
            ],
        ]
        totals_query = f"SELECT {', '.join(select_exprs)} FROM {self.warehouse.identifier(self.batches)} GROUP BY ALL"
        self.warehouse.define_view(self.name, totals_query, redefine=True)

    def add(self, counts_df: DataFrame, batch_name: str) -> None:
        self.warehouse.append(self.batches, counts_df, once_as=batch_name)


def enforce_quality(
    warehouse: Warehouse,
    stream_df: DataFrame,
    rules: Sequence[Expectation],
    group_by: Sequence[Column],
    silver_table: str,
    counts_table: str,
) -> None:
    """Append the rows that pass the drop rules to silver, and count rows and failures per ``group_by``.

    The counts have an ``<action>_<name>`` column per rule. A batch that violates a fail rule stops
    the stream before any of its output is written.
    """
    running_counts = RunningCounts(warehouse, counts_table)
    key_schema = stream_df.select(*group_by).schema
    rule_columns = make_unique_names(
        [f"{rule.action}_{rule.name}" for rule in rules], taken=key_schema.names
    )
    running_counts.declare(key_schema, ["rows_in", *rule_columns, "rows_kept"])
    warehouse.declare(silver_table, stream_df.schema)
    fail_rules = [rule for rule in rules if rule.action == FAIL]
    failure_exprs = [
        F.col("failures")[index].alias(name) for index, name in enumerate(rule_columns)
    ]

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if fail_rules:
            failure_counts = (
                quality.compute_quality_counts(batch_df, fail_rules)
                .collect()[0]
                .failures
            )
            if violations := {
                rule.name: count
                for rule, count in zip(fail_rules, failure_counts)
                if count
            }:
                raise ExpectationError(silver_table, violations)
        counts_df = quality.compute_quality_counts(batch_df, rules, group_by).select(
            *key_schema.names, "rows_in", *failure_exprs, "rows_kept"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                silver_table,
                quality.filter_valid_rows(batch_df, rules),
                once_as=batch_name,
            ),
            lambda: running_counts.add(counts_df, batch_name),
        )

    process_available_batches(warehouse, running_counts.batches, stream_df, write_batch)


def reconcile_stream(
    warehouse: Warehouse,
    stream_df: DataFrame,
    silver_df: DataFrame,
    keys: Sequence[KeyPair],
    column_rules: Sequence[ColumnRule],
    group_by: Sequence[str],
    results_table: str,
) -> None:
    """Reconcile each bronze batch against the static ``silver_df``, keeping running counts per ``group_by``."""
    count_columns = ["source_count", "unmatched_rows", "pairs", "differing_pairs"]
    running_counts = RunningCounts(warehouse, results_table)
    running_counts.declare(stream_df.select(*group_by).schema, count_columns)

    @cache
    def get_silver_probe() -> DataFrame:
        return Comparison(stream_df, silver_df, keys, column_rules).probe_silver()

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        comparison = Comparison(
            batch_df,
            silver_df,
            keys,
            column_rules,
            carry=group_by,
            silver_probe=get_silver_probe(),
        )
        running_counts.add(
            comparison.breakdown(group_by).select(*group_by, *count_columns), batch_name
        )

    process_available_batches(warehouse, running_counts.batches, stream_df, write_batch)


def track_watermarks(
    warehouse: Warehouse,
    streams: Mapping[str, tuple[DataFrame, str]],
    watermarks_table: str,
) -> None:
    """Maintain one row per entity with its total row count and high watermark (null until a cursor value arrives).

    ``streams`` maps each entity to its stream and cursor column. Watermarks are committed together
    with the name of the last batch, so a replayed batch is not double-counted.
    """
    # Use a separate column per entity so that each cursor is compared in its native type.
    cursor_aliases = {entity: f"cursor{index}" for index, entity in enumerate(streams)}

    def select_cursor(entity: str) -> DataFrame:
        stream_df, cursor_column = streams[entity]
        literal_columns = {
            "entity": F.lit(entity),
            "cursor_column": F.lit(cursor_column),
            "rows_seen": F.lit(1),
        }
        return stream_df.select(
            col_by_name(cursor_column).alias(cursor_aliases[entity])
        ).withColumns(literal_columns)

    cursors_df = union_by_name(*map(select_cursor, streams))
    cursor_types = {
        alias: cursors_df.schema[alias].dataType for alias in cursor_aliases.values()
    }
    parsed_watermarks = {
        alias: F.when(F.col("entity") == entity, F.col("last_value")).cast(
            cursor_types[alias]
        )
        for entity, alias in cursor_aliases.items()
    }
    high_watermark = F.coalesce(
        *[
            watermark_text(F.max(alias), data_type)
            for alias, data_type in cursor_types.items()
        ]
    )
    warehouse.declare(watermarks_table, StructType.fromDDL(_WATERMARKS_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if (
            warehouse.definition(watermarks_table).properties.get(_LAST_BATCH_PROPERTY)
            != batch_name
        ):
            watermarks_df = (
                union_by_name(
                    warehouse.read(watermarks_table).withColumns(parsed_watermarks),
                    batch_df,
                )
                .groupBy("entity", "cursor_column")
                .agg(
                    high_watermark.alias("last_value"),
                    F.sum("rows_seen").alias("rows_seen"),
                )
            )
            warehouse.replace(
                watermarks_table, watermarks_df, {_LAST_BATCH_PROPERTY: batch_name}
            )

    process_available_batches(warehouse, watermarks_table, cursors_df, write_batch)


def monitor_feed_drift(
    warehouse: Warehouse,
    lines_df: DataFrame,
    expected_columns: Sequence[str],
    events_table: str,
) -> None:
    """Track schema drift events for a JSON feed, given a stream of ``file_path`` and ``line_text``.

    A column is missing from a file only if no line seen so far contains it, so events are derived from
    running key counts. Each batch appends events for the files it added lines to, and the view
    ``events_table`` shows only the events computed from each file's latest line count.
    """
    key_counts = RunningCounts(warehouse, f"{events_table}_keys")
    log_table = f"{events_table}_log"
    key_counts.declare(
        StructType.fromDDL("file_path string, column_name string"), ["lines"]
    )
    warehouse.declare(log_table, StructType.fromDDL(_FILE_EVENTS_SCHEMA))
    warehouse.define_view(
        events_table,
        f"""SELECT * FROM {warehouse.identifier(log_table)} AS event
            LEFT SEMI JOIN {warehouse.identifier(key_counts.name)} AS seen
            ON seen.column_name IS NULL AND seen.file_path = event.file_path AND seen.lines = event.file_records""",
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        batch_counts_df = truncate_lineage(_count_json_keys(batch_df))
        key_counts.add(batch_counts_df, batch_name)
        updated_files_df = batch_counts_df.filter(F.col("column_name").isNull()).select(
            "file_path"
        )
        total_counts_df = warehouse.read(key_counts.name).join(
            updated_files_df, "file_path", "left_semi"
        )
        warehouse.append(
            log_table,
            _detect_file_drift(total_counts_df, expected_columns),
            once_as=batch_name,
        )

    process_available_batches(
        warehouse,
        key_counts.batches,
        lines_df.select("file_path", "line_text"),
        write_batch,
    )


def _count_json_keys(lines_df: DataFrame) -> DataFrame:
    """Count the JSON objects containing each key, per file. The null key holds the file's total object count."""
    # Most lines in a file have the same keys, so pre-aggregate by key list before exploding.
    key_lists_df = lines_df.groupBy(
        "file_path", object_keys(F.col("line_text")).alias("keys")
    ).agg(F.count("*").alias("lines"))
    keys = F.array_append(F.array_distinct("keys"), F.lit(None).cast("string"))
    exploded_df = key_lists_df.select(
        "file_path", F.explode(keys).alias("column_name"), "lines"
    )
    return exploded_df.groupBy("file_path", "column_name").agg(
        F.sum("lines").alias("lines")
    )


def _detect_file_drift(
    key_counts_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    column_name = F.col("column_name")
    files_df = key_counts_df.groupBy("file_path").agg(
        F.max("lines").alias("file_records"),
        F.collect_set(
            F.when(column_name.isin(list(expected_columns)), column_name)
        ).alias("present"),
    )
    missing_column = F.explode(
        F.array_except(F.lit(list(expected_columns)), "present")
    ).alias("column_name")
    missing_df = files_df.select(
        "file_path",
        missing_column,
        F.lit("missing").alias("kind"),
        F.lit(0).alias("lines"),
        "file_records",
    )
    added_df = lookup_join(
        key_counts_df.filter(
            column_name.isNotNull() & ~column_name.isin(list(expected_columns))
        ),
        files_df.drop("present"),
        "file_path",
    )
    return union_by_name(
        missing_df, added_df.withColumn("kind", F.lit("added"))
    ).withColumnRenamed("lines", "lines_with_column")
