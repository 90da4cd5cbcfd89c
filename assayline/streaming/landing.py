"""Exactly-once file ingestion into bronze tables."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.errors import FeedError
from assayline.functions.expressions import let, col_by_name
from assayline.functions.json_text import is_well_formed, extract_raw_fields
from assayline.operators.layout import resolve_cluster_columns, cluster_by_range
from assayline.operators.mapping import select_columns
from assayline.operators.skew import union_by_name
from assayline.runtime import truncate_lineage, create_empty_df
from assayline.sources.feed_schema import build_schema, infer_field_kinds
from assayline.sources.feeds import (
    JSON,
    LINE_COLUMN,
    RECORD_COLUMN,
    Feed,
    column_names,
    parse_json_record,
    parse_json_lines,
)
from assayline.sources.warehouse import Warehouse
from assayline.streaming.batches import process_available_batches

# Table properties that persist schema inference results across runs.
INFERRED_SCHEMA_PROPERTY = "ingest.feed_schema"
INFERRED_KINDS_PROPERTY = "ingest.feed_kinds"


@dataclass(frozen=True)
class BronzeTable:
    """An ingestion target. ``aliases`` pairs alternative names in ``cluster_by`` with bronze column names."""

    name: str
    select_columns: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    aliases: Sequence[tuple[str, str]] = ()
    properties: Mapping[str, str] = field(default_factory=dict)

    def arranged(self, df: DataFrame) -> DataFrame:
        return cluster_by_range(
            df, resolve_cluster_columns(self.cluster_by, df.columns, self.aliases)
        )


def land_stream(
    warehouse: Warehouse,
    stream_df: DataFrame,
    table: BronzeTable,
    is_parsed: bool = False,
) -> None:
    """Append the selected columns of all available records to ``table``, clustering each micro-batch.

    Set ``is_parsed`` if the records are parsed from text, to avoid the cost of parsing them twice.
    """
    selected_df = select_columns(stream_df, table.select_columns)
    warehouse.declare(table.name, selected_df.schema, table.properties)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        _append_batch(warehouse, table, batch_df, batch_name, is_parsed)

    process_available_batches(warehouse, table.name, selected_df, write_batch)


def land_feed(
    warehouse: Warehouse,
    feed: Feed,
    table: BronzeTable,
    stamps: Mapping[str, Column] | None = None,
) -> None:
    """Ingest the files added to a feed since the last run.

    ``stamps`` are metadata columns to add to each record, such as its source file. If the feed has
    no explicit schema, columns are added and widened batch by batch, so the table holds the same
    values regardless of how the files are split across runs.
    """
    stamps = dict(stamps or {})
    if feed.schema:
        records_df = feed.records(
            warehouse.spark, StructType.fromDDL(feed.schema), stamps
        )
        land_stream(
            warehouse,
            records_df,
            _extend_select_columns(table, *stamps),
            feed.is_parsed,
        )
    elif feed.file_format == JSON:
        _land_evolving_json(warehouse, feed, table, stamps)
    else:
        _land_self_describing(
            warehouse, feed, _extend_select_columns(table, *stamps), stamps
        )


def get_inferred_kinds(warehouse: Warehouse, table: str) -> dict[str, str]:
    """Return the field kinds inferred from a table's JSON feed, keyed by source field name."""
    return json.loads(
        _get_table_property(warehouse, table, INFERRED_KINDS_PROPERTY) or "{}"
    )


def _land_evolving_json(
    warehouse: Warehouse, feed: Feed, table: BronzeTable, stamps: Mapping[str, Column]
) -> None:
    """Ingest JSON with schema evolution, keeping raw records in ``RECORD_COLUMN`` to reparse widened columns."""
    root_kinds = {
        name.partition(".")[0]: "object" if "." in name else "null"
        for name in table.select_columns
    }
    keys = {*table.select_columns, *root_kinds}
    kinds = get_inferred_kinds(warehouse, table.name)
    kinds |= {
        key: kind
        for key, kind in root_kinds.items()
        if kinds.get(key, "null") == "null"
    }
    table = _extend_select_columns(table, *stamps, RECORD_COLUMN)

    def parse_and_evolve_schema(lines_df: DataFrame) -> DataFrame:
        schema = build_schema(kinds)
        raw_df = lines_df.withColumn(
            RECORD_COLUMN,
            (
                _select_json_fields(F.col(LINE_COLUMN), keys)
                if keys
                else F.col(LINE_COLUMN)
            ),
        )
        parsed_df = select_columns(
            parse_json_lines(raw_df, schema), table.select_columns
        )
        definition = warehouse.definition(table.name)
        reparsable_columns = (
            column_names(schema.names)
            if definition and RECORD_COLUMN in definition.schema.names
            else ()
        )

        def reparse_column(name: str) -> Column | None:
            return (
                parse_json_record(F.col(RECORD_COLUMN), schema)[name]
                if name in reparsable_columns
                else None
            )

        warehouse.declare(
            table.name,
            parsed_df.schema,
            {**table.properties, INFERRED_KINDS_PROPERTY: json.dumps(kinds)},
            reparse_column,
        )
        return parsed_df

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        kinds.update(infer_field_kinds(kinds, batch_df, only=keys))
        _append_batch(
            warehouse,
            table,
            parse_and_evolve_schema(batch_df),
            batch_name,
            is_parsed=True,
        )

    stream_df = feed.lines(warehouse.spark, stamps)
    parse_and_evolve_schema(stream_df)
    process_available_batches(warehouse, table.name, stream_df, write_batch)


def _land_self_describing(
    warehouse: Warehouse, feed: Feed, table: BronzeTable, stamps: Mapping[str, Column]
) -> None:
    """Stream only the paths of new files, then read each batch with its own schema and merge columns by name."""
    spark = warehouse.spark

    def write_batch(new_files_df: DataFrame, batch_name: str) -> None:
        paths = [row.path for row in new_files_df.collect()]
        dfs = (
            [df.withColumns(stamps) for df in feed.read_files(spark, paths)]
            if paths
            else []
        )
        if previous_ddl := _get_table_property(
            warehouse, table.name, INFERRED_SCHEMA_PROPERTY
        ):
            dfs.insert(0, create_empty_df(spark, StructType.fromDDL(previous_ddl)))
        if any(df.columns for df in dfs):
            records_df = _union_by_name(dfs)
            selected_df = select_columns(records_df, table.select_columns)
            schema_properties = {
                INFERRED_SCHEMA_PROPERTY: records_df.schema.toNullable().toDDL()
            }
            warehouse.declare(
                table.name,
                selected_df.schema,
                {**table.properties, **schema_properties},
            )
            _append_batch(warehouse, table, selected_df, batch_name, feed.is_parsed)

    process_available_batches(warehouse, table.name, feed.arrivals(spark), write_batch)
    if not (
        inferred_ddl := _get_table_property(
            warehouse, table.name, INFERRED_SCHEMA_PROPERTY
        )
    ):
        raise FeedError(
            f"the {feed.file_format} feed {feed.path} has no file to take its columns from"
        )
    empty_df = select_columns(
        create_empty_df(spark, StructType.fromDDL(inferred_ddl)), table.select_columns
    )
    warehouse.declare(
        table.name,
        empty_df.schema,
        {**table.properties, INFERRED_SCHEMA_PROPERTY: inferred_ddl},
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by name, keeping all columns. A column that is a string in any input is cast to string in all."""
    string_columns = {
        name.lower() for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }

    def cast_string_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: col_by_name(name).cast("string")
                for name in df.columns
                if name.lower() in string_columns
            }
        )

    return union_by_name(*map(cast_string_columns, dfs))


def _select_json_fields(line: Column, keys: Collection[str]) -> Column:
    """Prune the JSON object in ``line`` to ``keys``, so that unselected fields are not stored."""

    def serialize_member(field: Column) -> Column:
        return F.concat(
            F.btrim(F.to_json(F.array(field["key"])), F.lit("[]")),
            F.lit(":"),
            field["value"],
        )

    def build_object(members: Column) -> Column:
        pruned_json = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
        return F.when(F.exists(members, F.isnull), line).otherwise(pruned_json)

    selected_fields = F.filter(
        extract_raw_fields(line), lambda field: field["key"].isin(list(keys))
    )
    return F.when(
        is_well_formed(line),
        let(F.transform(selected_fields, serialize_member), build_object),
    )


def _append_batch(
    warehouse: Warehouse,
    table: BronzeTable,
    batch_df: DataFrame,
    batch_name: str,
    is_parsed: bool,
) -> None:
    # Avoid parsing twice: clustering scans its input once to sample range boundaries and again to write.
    output_df = (
        truncate_lineage(batch_df) if is_parsed and table.cluster_by else batch_df
    )
    warehouse.append(table.name, table.arranged(output_df), once_as=batch_name)


def _extend_select_columns(table: BronzeTable, *names: str) -> BronzeTable:
    return (
        replace(table, select_columns=[*table.select_columns, *names])
        if table.select_columns
        else table
    )


def _get_table_property(warehouse: Warehouse, table: str, key: str) -> str | None:
    definition = warehouse.definition(table)
    return definition.properties.get(key) if definition else None
