"""Spec-driven ingestion into bronze and silver tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.errors import ExpectationError
from assayline.functions.expressions import total
from assayline.operators.quality import count_nulls
from assayline.operators.skew import union_by_name
from assayline.plans.ingest import ingest_entity, ingest_source, refresh_silver
from assayline.queries.entities import (
    PAYMENTS_FEED,
    USAGE_COLUMNS,
    USAGE_FEED,
    create_landing_zone,
)
from assayline.runtime import create_local_df
from assayline.sources.spec_table import load_source
from assayline.sources.warehouse import Warehouse
from assayline.spec import (
    DROP,
    FAIL,
    SNAPSHOT,
    SPEC_TABLE,
    STREAM,
    ColumnRule,
    EntitySpec,
    Expectation,
)


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    """Build a SQL cast that yields null unless the regex matches. A plain cast would accept tabs or partial dates."""
    return rf"if({expr} RLIKE r'^({pattern})\z', try_cast({expr} AS {data_type}), NULL)"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

ACCOUNT = EntitySpec(
    "crm.account",
    "account",
    "bronze_account",
    "silver_account",
    landing=SNAPSHOT,
    source_details={"raw_table": "raw_accounts"},
    select_columns=[
        "account_id",
        "account_name",
        "industry",
        "country",
        "annual_revenue",
        "employees",
        "created_on",
        "is_deleted",
        "row_version",
    ],
    columns=[
        ColumnRule("account_id", "account_id"),
        ColumnRule("account_name", "company", "trim(src.account_name)"),
        ColumnRule(
            "industry",
            "sector",
            "coalesce(nullif(lower(trim(src.industry)), ''), 'unknown')",
        ),
        ColumnRule("country", "country_code", "upper(trim(src.country))"),
        ColumnRule(
            "annual_revenue",
            "revenue",
            _cast_if_matches(
                "trim(src.annual_revenue)", r"[+-]?(\d+\.?\d*|\.\d+)", "decimal(16,2)"
            ),
        ),
        ColumnRule(
            "employees",
            "headcount",
            _cast_if_matches("trim(src.employees)", r"[+-]?\d+", "int"),
        ),
        ColumnRule(
            "created_on",
            "created_date",
            _cast_if_matches("trim(src.created_on)", _DATE_PATTERN, "date"),
        ),
        ColumnRule("is_deleted", "is_deleted"),
    ],
    expectations=[
        Expectation("revenue_not_negative", "revenue >= 0"),
        Expectation("has_key", "account_id IS NOT NULL", DROP),
        Expectation("not_deleted", "NOT is_deleted", DROP),
    ],
)

CONTACT = EntitySpec(
    "crm.contact",
    "contact",
    "bronze_contacts",
    "silver_contact",
    columns=[
        ColumnRule("contact_id", "contact_key"),
        ColumnRule("account_id", "account_id"),
        ColumnRule("email", "email_address", "lower(trim(src.email))"),
        ColumnRule("address", "city", "src.address.city"),
        ColumnRule("tags", "tag_count", "coalesce(array_size(src.tags), 0)"),
        ColumnRule("custom_fields", "segment", "src.custom_fields['cf_001']"),
        ColumnRule("opted_out", "reachable", "src.opted_out IS NOT TRUE"),
        ColumnRule("modified_at", "updated_at"),
    ],
    expectations=[
        Expectation("has_city", "city IS NOT NULL"),
        Expectation("has_key", "contact_key IS NOT NULL", DROP),
        Expectation("email_has_at", "contains(email_address, '@')", DROP),
    ],
)

USAGE = EntitySpec(
    "crm.usage",
    "usage",
    "bronze_usage",
    "silver_usage",
    landing=STREAM,
    source_details={"path": USAGE_FEED},
    select_columns=USAGE_COLUMNS,
    columns=[
        ColumnRule("usage_id", "usage_key"),
        ColumnRule("account_id", "account_id"),
        ColumnRule("meter", "meter_name", "lower(trim(src.meter))"),
        ColumnRule("units", "units"),
        ColumnRule(
            "occurred_at",
            "used_at",
            _cast_if_matches(
                "src.occurred_at", rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d", "timestamp_ntz"
            ),
        ),
    ],
    expectations=[
        Expectation("has_time", "used_at IS NOT NULL"),
        Expectation("has_key", "usage_key IS NOT NULL", DROP),
        Expectation("units_not_negative", "units >= 0", DROP),
    ],
)

LINES_BY_ACCOUNT = EntitySpec(
    "billing.line_by_account",
    "line_by_account",
    "bronze_line_by_account",
    "silver_line_by_account",
    landing=SNAPSHOT,
    source_details={"raw_table": "bronze_invoice_lines"},
    columns=[
        ColumnRule("line_id", "line_key"),
        ColumnRule("account_id", "customer_key"),
        ColumnRule("amount", "amount"),
        ColumnRule("modified_at", "updated_at"),
    ],
    cluster_by=["account_id"],
)


def ingest_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CRM source from the spec table and return row and null counts for each silver column."""
    warehouse = Warehouse.scratch(spark, data_dir)
    report = ingest_source(
        warehouse,
        "crm",
        zone=create_landing_zone(spark, data_dir, USAGE_FEED, PAYMENTS_FEED),
    )
    return union_by_name(
        *[
            count_nulls(warehouse.read(spec.silver_table)).select(
                F.lit(spec.entity).alias("entity"),
                F.lit(spec.landing).alias("landing"),
                "column_name",
                "position",
                _row_count(warehouse, spec.bronze_table).alias("bronze_count"),
                F.col("row_count").alias("silver_count"),
                "null_count",
            )
            for spec in report.specs.required()
        ]
    )


def ingest_chained_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the mart's interdependent entities in one run and return each one's input table and row counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return union_by_name(
        *[
            warehouse.read(spec.silver_table)
            .agg(F.count("*").alias("silver_count"))
            .select(
                F.lit(spec.entity).alias("entity"),
                F.lit(spec.input_table).cast("string").alias("input_table"),
                _row_count(warehouse, spec.bronze_table).alias("bronze_count"),
                "silver_count",
            )
            for spec in ingest_source(warehouse, "mart").specs.required()
        ]
    )


def ingest_snapshot_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw accounts (mostly string columns) through bronze into a typed, cleaned silver table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_entity(warehouse, ACCOUNT)
    return warehouse.read(ACCOUNT.silver_table)


def ingest_external_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested bronze contacts loaded by an external connector into a silver table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_entity(warehouse, CONTACT)
    return warehouse.read(CONTACT.silver_table)


def ingest_feed_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the usage files into bronze, then run a full refresh of silver."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_entity(
        warehouse, USAGE, zone=create_landing_zone(spark, data_dir, USAGE_FEED)
    )
    return warehouse.read(USAGE.silver_table)


def ingest_fail_keeps_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a silver table with three sets of expectations and summarize the table after each attempt.

    The second set includes a ``FAIL`` expectation. If it is violated, readers still see the first refresh's data.
    """
    columns = [
        ColumnRule("line_id", "line_key"),
        ColumnRule("qty", "quantity"),
        ColumnRule("amount", "amount"),
    ]
    spec = EntitySpec(
        "billing.line", "line", "bronze_invoice_lines", "silver_line", columns=columns
    )
    min_amount_rule = Expectation("large_amount", "amount >= 100", DROP)
    rule_sets = [
        [Expectation("has_key", "line_key IS NOT NULL", DROP)],
        [min_amount_rule, Expectation("positive_quantity", "quantity > 0", FAIL)],
        [min_amount_rule, Expectation("positive_quantity", "quantity > 0", DROP)],
    ]

    warehouse = Warehouse.scratch(spark, data_dir)
    summary_dfs = []
    for refresh_no, rules in enumerate(rule_sets, start=1):
        violation_count = 0
        try:
            refresh_silver(
                warehouse, replace(spec, expectations=rules, spec_version=refresh_no)
            )
        except ExpectationError as error:
            violation_count = sum(error.violations.values())
        summary_dfs.append(
            warehouse.read(spec.silver_table).agg(
                F.lit(refresh_no).alias("refresh_no"),
                F.lit("failed" if violation_count else "succeeded").alias("state"),
                F.lit(violation_count).cast("bigint").alias("violations"),
                F.count("*").alias("silver_count"),
                total("quantity").alias("quantity_sum"),
            )
        )
    return union_by_name(*summary_dfs)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invoice lines clustered by account to both layers and return the silver rows with their file names."""
    warehouse = Warehouse.scratch(spark, data_dir)
    ingest_entity(warehouse, LINES_BY_ACCOUNT)
    return warehouse.read(LINES_BY_ACCOUNT.silver_table).select(
        "*", "_metadata.file_name"
    )


def write_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and refresh the CRM accounts, then return the bronze and silver table properties."""
    warehouse = Warehouse.scratch(spark, data_dir)
    spec = load_source(warehouse.read(SPEC_TABLE), "crm").required("account")[0]
    for _ in range(2):
        ingest_entity(warehouse, spec)

    def read_table_properties(layer: str, table_name: str) -> DataFrame:
        records = [
            {"layer": layer, "property_name": name, "property_value": value}
            for name, value in warehouse.properties(table_name).items()
        ]
        properties_df = create_local_df(
            spark, records, "layer string, property_name string, property_value string"
        )
        return properties_df.withColumn("row_count", _row_count(warehouse, table_name))

    return union_by_name(
        read_table_properties("bronze", spec.bronze_table),
        read_table_properties("silver", spec.silver_table),
    )


def _row_count(warehouse: Warehouse, table_name: str) -> Column:
    return warehouse.read(table_name).agg(F.count("*")).scalar()
