"""Streaming queries over the input tables, with results updated after each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.queries.entities import (
    LINE_COLUMN_RULES,
    LINE_KEY,
    USAGE_COLUMNS,
    USAGE_FEED,
)
from assayline.sources.table_folder import TableFolder
from assayline.sources.warehouse import Warehouse
from assayline.spec import DROP, Expectation
from assayline.streaming import monitors
from assayline.streaming.landing import BronzeTable, land_stream


def stream_clustered_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines into bronze files clustered by account, writing each micro-batch exactly once."""
    table = BronzeTable(
        "bronze_line",
        ["line_id", "invoice_id", "account_id", "amount", "modified_at"],
        cluster_by=["account_id"],
    )
    warehouse = Warehouse.scratch(spark)
    land_stream(
        warehouse, TableFolder(spark, data_dir).stream("bronze_invoice_lines"), table
    )
    return warehouse.read(table.name)


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invoice lines into silver with expectations enforced, and return quality metrics per landing date."""
    rules = [
        Expectation("missing_key", "line_id IS NOT NULL", DROP),
        Expectation("bad_quantity", "qty > 0", DROP),
        Expectation("bad_amount", "amount >= 0"),
    ]
    lines = TableFolder(spark, data_dir).stream("bronze_invoice_lines")
    warehouse = Warehouse.scratch(spark)
    landed_on = F.to_date("landed_at").alias("landed_on")
    monitors.enforce_quality(
        warehouse, lines, rules, [landed_on], "silver_line", "line_quality"
    )
    column_renames = {f"{rule.action}_{rule.name}": rule.name for rule in rules}
    return warehouse.read("line_quality").withColumnsRenamed(column_renames)


def stream_watermark_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three entities, and return the high-water mark and processed row count for each."""
    tables = TableFolder(spark, data_dir)
    streams = {
        "invoice_line": (tables.stream("bronze_invoice_lines"), "modified_at"),
        "contact": (tables.stream("bronze_contacts"), "modified_at"),
        "account": (tables.stream("raw_accounts"), "row_version"),
    }
    warehouse = Warehouse.scratch(spark)
    monitors.track_watermarks(warehouse, streams, "live_watermarks")
    return warehouse.read("live_watermarks").dropna(subset="last_value")


def stream_reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the invoice line stream against the static silver table, and return counts per landing date."""
    tables = TableFolder(spark, data_dir)
    lines = tables.stream("bronze_invoice_lines").select(
        LINE_KEY.source,
        *[rule.name for rule in LINE_COLUMN_RULES],
        F.to_date("landed_at").alias("landed_on"),
    )
    warehouse = Warehouse.scratch(spark)
    silver = tables.read("silver_invoice_lines")
    monitors.reconcile_stream(
        warehouse,
        lines,
        silver,
        [LINE_KEY],
        LINE_COLUMN_RULES,
        ["landed_on"],
        "line_arrivals",
    )
    return warehouse.read("line_arrivals")


def stream_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the usage feed, which has no source description, for schema drift (files with missing or extra fields)."""
    lines = (
        TableFolder(spark, data_dir)
        .stream("feed_lines")
        .filter(F.col("folder") == USAGE_FEED)
    )
    warehouse = Warehouse.scratch(spark)
    monitors.monitor_feed_drift(warehouse, lines, USAGE_COLUMNS, "usage_drift")
    return warehouse.read("usage_drift")
