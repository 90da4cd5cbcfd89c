"""Queries that land raw tables and file feeds in the bronze layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.expressions import timestamp_ntz_literal, col_by_name
from assayline.operators.skew import lookup_join
from assayline.plans.ingest import land_bronze
from assayline.queries.entities import (
    PAYMENTS_FEED,
    USAGE_COLUMNS,
    USAGE_FEED,
    create_landing_zone,
)
from assayline.runtime import new_scratch_path
from assayline.sources.feed_archive import (
    archived_path,
    split_by_arrival_time,
    restore_files,
    restore_records,
)
from assayline.sources.feed_schema import to_json_kind
from assayline.sources.feeds import Feed, LandingZone, column_names
from assayline.sources.table_folder import TableFolder
from assayline.sources.warehouse import Warehouse
from assayline.spec import SNAPSHOT, STREAM, EntitySpec
from assayline.streaming.landing import BronzeTable, land_feed, get_inferred_kinds

BACKFILL_UNTIL = datetime(2025, 4, 1)
LAYOUT_CHANGES = [datetime(2025, 3, 1), datetime(2025, 5, 1)]

_RUN_COLUMN = "__run_no"
_CELL_SCHEMA = """struct<column_name: string, landed_kind: string, final_kind: string,
    text_value: string, number_value: double, nested_json: string>"""


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land five columns of the raw accounts twice; the second snapshot overwrites the first."""
    spec = EntitySpec(
        "crm.account",
        "account",
        "bronze_account",
        landing=SNAPSHOT,
        source_details={"raw_table": "raw_accounts"},
        select_columns=[
            "row_version",
            "account_id",
            "account_name",
            "country",
            "about",
        ],
    )
    warehouse = Warehouse.scratch(spark, data_dir)
    for _ in range(2):
        land_bronze(warehouse, spec)
    return warehouse.read(spec.bronze_table)


def land_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the usage files with their declared schema. Lines that are not JSON objects become all-null rows."""
    spec = EntitySpec(
        "crm.usage",
        "usage",
        "bronze_usage",
        landing=STREAM,
        source_details={"path": USAGE_FEED},
        select_columns=USAGE_COLUMNS,
    )
    return _land_and_read_bronze(
        spark, spec, create_landing_zone(spark, data_dir, USAGE_FEED)
    )


def land_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the payment CSV files as typed rows, handling headers and quoted fields."""
    details = {"path": PAYMENTS_FEED, "file_format": "csv"}
    spec = EntitySpec(
        "crm.payment",
        "payment",
        "bronze_payment",
        landing=STREAM,
        source_details=details,
    )
    return _land_and_read_bronze(
        spark, spec, create_landing_zone(spark, data_dir, PAYMENTS_FEED)
    )


def land_parquet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the contact Parquet files with their embedded schema, preserving all columns and nested values."""
    details = {
        "path": TableFolder(spark, data_dir).stream_path("bronze_contacts"),
        "file_format": "parquet",
    }
    spec = EntitySpec(
        "crm.contact",
        "contact",
        "bronze_contact",
        landing=STREAM,
        source_details=details,
    )
    return _land_and_read_bronze(spark, spec)


def land_feed_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the usage files with schema inference, and return each column's JSON kind and non-null count."""
    spec = EntitySpec(
        "crm.usage",
        "usage",
        "bronze_usage",
        landing=STREAM,
        source_details={"path": USAGE_FEED},
    )
    warehouse = Warehouse.scratch(spark)
    land_bronze(
        warehouse,
        spec,
        zone=LandingZone(create_landing_zone(spark, data_dir, USAGE_FEED).root),
    )
    kinds = get_inferred_kinds(warehouse, spec.bronze_table)
    field_stats = [
        F.struct(F.lit(key), F.lit(to_json_kind(kind)), F.count(col_by_name(column)))
        for (key, kind), column in zip(kinds.items(), column_names(list(kinds)))
    ]
    stats = F.array(*field_stats).cast(
        "array<struct<column_name: string, value_kind: string, non_null_count: bigint>>"
    )
    return (
        warehouse.read(spec.bronze_table)
        .agg(stats.alias("fields"))
        .select(F.inline("fields"))
    )


def land_feed_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the device feed in three runs as its field types widen, and unpivot the final table.

    Each non-null value is returned with its column's JSON kind after the run that landed it and after the last run.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    feed = Feed(new_scratch_path(spark, "landing"))
    table = BronzeTable("bronze_reading")
    kinds_by_run = []
    for run_no, lines in enumerate(
        split_by_arrival_time(warehouse.read("device_feed_lines"), LAYOUT_CHANGES),
        start=1,
    ):
        restore_records(lines, feed.path)
        land_feed(warehouse, feed, table, stamps={_RUN_COLUMN: F.lit(run_no)})
        kinds_by_run.append(
            {
                key: to_json_kind(kind)
                for key, kind in get_inferred_kinds(warehouse, table.name).items()
            }
        )

    final_kinds = kinds_by_run[-1]
    columns_by_key = dict(
        zip(final_kinds, map(col_by_name, column_names(list(final_kinds))))
    )

    def get_text_value(key: str) -> Column:
        is_text = final_kinds.get(key) in ("integer", "boolean", "string")
        return (columns_by_key[key] if is_text else F.lit(None)).cast("string")

    def build_cell(key: str, kind: str) -> Column:
        landed_kind = F.element_at(
            F.lit([kinds.get(key) for kinds in kinds_by_run]), F.col(_RUN_COLUMN)
        )
        number_value = columns_by_key[key] if kind == "number" else F.lit(None)
        nested_json = (
            F.to_json(columns_by_key[key])
            if kind in ("object", "array")
            else F.lit(None)
        )
        cell_struct = F.struct(
            F.lit(key),
            landed_kind,
            F.lit(kind),
            get_text_value(key),
            number_value,
            nested_json,
        )
        return F.when(columns_by_key[key].isNotNull(), cell_struct.cast(_CELL_SCHEMA))

    cells = F.array_compact(
        F.array(*(build_cell(*field) for field in final_kinds.items())).cast(
            f"array<{_CELL_SCHEMA}>"
        )
    )
    id_columns = F.col(_RUN_COLUMN).alias("run_no"), get_text_value("reading_id").alias(
        "record_id"
    )
    return warehouse.read(table.name).select(*id_columns, F.inline_outer(cells))


def land_feed_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all archived files as plain text in three runs, and return line and character counts per file and run.

    The first run backfills the early files, the second finds no new files, and the third lands the rest.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    lines = warehouse.read("feed_lines")
    backfill_files = (
        lines.filter(F.col("arrived_at") < timestamp_ntz_literal(BACKFILL_UNTIL))
        .select("file_path")
        .distinct()
    )
    join_type_by_run = {1: "left_semi", 3: "left_anti"}

    feed = Feed(
        new_scratch_path(spark, "landing"), "text", "value string", {"lineSep": "\n"}
    )
    table = BronzeTable("bronze_lines")
    for run_no in (1, 2, 3):
        if run_no in join_type_by_run:
            restore_files(
                lookup_join(
                    lines, backfill_files, "file_path", join_type_by_run[run_no]
                ),
                feed.path,
            )
        land_feed(
            warehouse,
            feed,
            table,
            stamps={"file": F.col("_metadata.file_path"), "run_no": F.lit(run_no)},
        )

    part_counts = (
        warehouse.read(table.name)
        .groupBy("file", "run_no")
        .agg(F.count("*").alias("lines"), F.sum(F.length("value")).alias("characters"))
    )
    return part_counts.groupBy(
        archived_path(F.col("file")).alias("file_path"), "run_no"
    ).agg(F.sum("lines").alias("line_count"), F.sum("characters").alias("char_count"))


def _land_and_read_bronze(
    spark: SparkSession, spec: EntitySpec, zone: LandingZone | None = None
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    land_bronze(warehouse, spec, zone=zone)
    return warehouse.read(spec.bronze_table)
