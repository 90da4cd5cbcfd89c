"""Completeness checks for silver invoice lines: missing rows, duplicates, refresh previews and change replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.functions.expressions import timestamp_ntz_literal
from assayline.operators import key_reports
from assayline.operators.mapping import map_columns
from assayline.operators.quality import filter_valid_rows
from assayline.plans.replay import changed_since_watermark, replay_changes
from assayline.queries.entities import (
    BRONZE_LINE_DROP_RULES,
    INVOICE_KEY,
    INVOICE_LINE,
    LINE_KEY,
    PUBLISHED_AT,
    read_invoice_lines,
)
from assayline.sources.warehouse import Warehouse
from assayline.spec import KeyPair


def key_match_rate_by_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate line, invoice and account IDs as candidate business keys to find a one-to-one join."""
    candidate_keys = [LINE_KEY, INVOICE_KEY[0], KeyPair("account_id", "account_id")]
    return key_reports.key_match_rates(
        *read_invoice_lines(spark, data_dir), candidate_keys
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line keys that exist only in bronze or only in silver."""
    return key_reports.find_unmatched_keys(
        *read_invoice_lines(spark, data_dir),
        LINE_KEY,
        KeyPair("modified_at", "updated_at"),
    )


def explain_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing from silver with a reason: null key, dropped by a rule, not yet published or lost."""
    landed_after_publish = F.col("landed_at") > timestamp_ntz_literal(PUBLISHED_AT)
    missing_df = key_reports.find_missing_rows(
        *read_invoice_lines(spark, data_dir),
        LINE_KEY,
        BRONZE_LINE_DROP_RULES,
        landed_after_publish,
    )
    return missing_df.select("line_id", "account_id", "amount", "landed_at", "reason")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line keys, distinguishing redelivered rows from conflicting versions."""
    return key_reports.find_duplicate_keys(
        *read_invoice_lines(spark, data_dir), LINE_KEY, ignore=["landed_at"]
    )


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and total amounts by month and currency. No row-level join key is required."""

    def add_grouping_columns(
        df: DataFrame, timestamp_col: str, currency_col: str
    ) -> DataFrame:
        return df.withColumns(
            {
                "month_start": F.trunc(F.to_date(timestamp_col), "month"),
                "currency_code": F.upper(F.trim(currency_col)),
            }
        )

    bronze_df, silver_df = read_invoice_lines(spark, data_dir)
    return key_reports.control_totals(
        add_grouping_columns(
            filter_valid_rows(bronze_df, BRONZE_LINE_DROP_RULES),
            "modified_at",
            "currency",
        ),
        add_grouping_columns(silver_df, "updated_at", "currency_code"),
        by=["month_start", "currency_code"],
        amount=KeyPair("amount", "net_amount"),
    )


def silver_refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows a refresh would add to or remove from silver, without writing any changes."""
    bronze_df, silver_df = read_invoice_lines(spark, data_dir)
    refreshed_df = filter_valid_rows(
        map_columns(bronze_df, INVOICE_LINE.columns), INVOICE_LINE.expectations
    )
    return key_reports.find_row_differences(
        refreshed_df.select("line_key", "product_code", "quantity", "net_amount"),
        silver_df,
    )


def replay_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lines changed since the stored watermark into a scratch copy of silver and return the result."""
    warehouse = Warehouse.scratch(spark, data_dir)
    is_changed = changed_since_watermark(
        warehouse.read("watermarks"), "billing", INVOICE_LINE
    )
    replay_changes(warehouse, INVOICE_LINE, is_changed)
    merged_df = warehouse.read(INVOICE_LINE.silver_table)
    return merged_df.select(
        "line_key", "account_id", "product_code", "quantity", "net_amount", "updated_at"
    )
