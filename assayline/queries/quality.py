"""Queries that apply data quality rules to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import quality
from assayline.operators.descriptions import count_description_violations
from assayline.plans.ingest import refresh_silver
from assayline.queries.entities import BRONZE_LINE_DROP_RULES, read_table, read_tables
from assayline.sources.warehouse import Warehouse
from assayline.spec import DROP, FAIL, WARN, ColumnRule, EntitySpec, Expectation


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines that pass and fail each warn, drop and fail rule, without enforcing the rules."""
    rules = Expectation.grouped(
        {
            WARN: {
                "amount_not_negative": "amount >= 0",
                "known_status": "lower(status) IN ('open', 'billed', 'paid', 'void', 'disputed')",
                "short_memo": "memo IS NULL OR length(memo) <= 255",
            },
            DROP: {"has_key": "line_id IS NOT NULL", "positive_quantity": "qty > 0"},
            FAIL: {"has_currency": "currency IS NOT NULL"},
        }
    )
    return quality.compute_rule_metrics(
        read_table(spark, data_dir, "bronze_invoice_lines"), rules
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invoice lines that pass four drop rules to silver; quarantine and return the rest with their failed rules."""
    spec = EntitySpec(
        "billing.valid_line",
        "valid_line",
        "bronze_invoice_lines",
        "silver_valid_line",
        columns=[
            ColumnRule(name, name)
            for name in ("line_id", "account_id", "qty", "amount", "currency")
        ],
        expectations=[
            *BRONZE_LINE_DROP_RULES,
            Expectation("amount_not_negative", "amount >= 0", DROP),
            Expectation("valid_currency", r"currency RLIKE r'^[A-Z]{3}\z'", DROP),
        ],
    )
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh_silver(warehouse, spec, rejected_table="rejected_line")
    return warehouse.read("rejected_line")


def expect_known_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan invoice lines, whose account is null, unknown, or excluded from silver by a drop rule."""
    lines, accounts = read_tables(
        spark, data_dir, "bronze_invoice_lines", "raw_accounts"
    )
    account_rules = [Expectation("not_deleted", "NOT is_deleted", DROP)]
    return quality.find_orphan_rows(
        lines.select("line_id", "account_id", "amount"),
        accounts,
        "account_id",
        account_rules,
        "account",
    )


def validate_against_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze contacts against the nullability, length and picklist constraints in their source description."""
    contacts, descriptions = read_tables(
        spark, data_dir, "bronze_contacts", "source_describes"
    )
    return count_description_violations(contacts, descriptions, "crm_main", "Contact")
