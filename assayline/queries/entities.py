"""Shared entity definitions and readers for the input tables and feeds used by the built-in jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.runtime import parallel_map, new_scratch_path
from assayline.sources.feed_archive import restore_records
from assayline.sources.feeds import LandingZone
from assayline.sources.table_folder import TableFolder
from assayline.spec import DROP, ColumnRule, EntitySpec, Expectation, KeyPair

RUN_ID = "run-1"
RECON_ID = "rec-1"

# Timestamps of the input table delivery and the last silver refresh.
DELIVERED_AT = datetime(2025, 7, 1, 6)
PUBLISHED_AT = datetime(2025, 6, 24)

USAGE_FEED = "landing/usage"
PAYMENTS_FEED = "landing/payments"
USAGE_COLUMNS = ["usage_id", "account_id", "meter", "units", "occurred_at"]
FEED_SCHEMAS = {
    USAGE_FEED: "usage_id bigint, account_id bigint, meter string, units bigint, occurred_at string",
    PAYMENTS_FEED: """payment_id bigint, invoice_id bigint, amount decimal(14,2), pay_method string,
                      paid_on date, payer_note string""",
}
FEED_HEADERS = {
    PAYMENTS_FEED: "payment_id,invoice_id,amount,pay_method,paid_on,payer_note"
}

LINE_KEY = KeyPair("line_id", "line_key")
INVOICE_KEY = [KeyPair("invoice_id", "invoice_key"), KeyPair("line_no", "line_number")]
CONTACT_KEY = KeyPair("contact_id", "contact_key")

# The four columns compared when reconciling invoice lines.
LINE_AMOUNT = ColumnRule("amount", "net_amount", tolerance=0.01)
LINE_COLUMN_RULES = [
    ColumnRule("sku", "product_code", "upper(src.sku)"),
    ColumnRule("qty", "quantity"),
    ColumnRule("status", "line_status", normalize="lower(value)"),
    LINE_AMOUNT,
]

# Spec for building silver invoice lines, followed by the same drop rules using bronze column names.
INVOICE_LINE = EntitySpec(
    "billing.invoice_line",
    "invoice_line",
    "bronze_invoice_lines",
    "silver_invoice_lines",
    source_details={"cursor_column": "modified_at"},
    keys=[LINE_KEY],
    columns=[
        ColumnRule("line_id", "line_key"),
        ColumnRule("invoice_id", "invoice_key"),
        ColumnRule("line_no", "line_number"),
        ColumnRule("account_id", "account_id"),
        ColumnRule("sku", "product_code", "upper(src.sku)"),
        ColumnRule("qty", "quantity"),
        ColumnRule("amount", "net_amount", "CAST(src.amount AS decimal(16,2))"),
        ColumnRule("currency", "currency_code"),
        ColumnRule("status", "line_status"),
        ColumnRule("memo", "line_note"),
        ColumnRule("modified_at", "updated_at"),
    ],
    expectations=[
        Expectation("has_key", "line_key IS NOT NULL", DROP),
        Expectation("positive_quantity", "quantity > 0", DROP),
    ],
)
BRONZE_LINE_DROP_RULES = [
    Expectation("has_key", "line_id IS NOT NULL", DROP),
    Expectation("positive_quantity", "qty > 0", DROP),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return parallel_map(spark, TableFolder(spark, data_dir).read, table_names)


def read_invoice_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the bronze and silver invoice line tables."""
    return read_tables(spark, data_dir, "bronze_invoice_lines", "silver_invoice_lines")


def read_contacts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the bronze and silver contact tables."""
    return read_tables(spark, data_dir, "bronze_contacts", "silver_contacts")


def create_landing_zone(
    spark: SparkSession, data_dir: str, *folders: str
) -> LandingZone:
    """Create a landing zone and restore the given feeds' files from the ``feed_lines`` table."""
    feed_lines_df = read_table(spark, data_dir, "feed_lines")
    root = new_scratch_path(spark, "landing")

    def restore_feed(folder: str) -> None:
        restore_records(
            feed_lines_df.filter(F.col("folder") == folder),
            f"{root}/{folder}",
            FEED_HEADERS.get(folder),
        )

    parallel_map(spark, restore_feed, folders)
    return LandingZone(root, FEED_SCHEMAS)
