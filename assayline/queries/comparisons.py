"""Queries that analyze column-level differences between joined bronze and silver rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.causes import mismatches_by_version
from assayline.operators.comparison import Comparison
from assayline.operators.map_entries import entry_mismatches
from assayline.operators.skew import union_by_name
from assayline.operators.value_differences import top_differences
from assayline.plans.reconcile import KEY_MODES, get_join_keys
from assayline.plans.replay import changed_since_watermark
from assayline.queries.entities import (
    CONTACT_KEY,
    INVOICE_KEY,
    INVOICE_LINE,
    LINE_AMOUNT,
    LINE_COLUMN_RULES,
    LINE_KEY,
    read_contacts,
    read_invoice_lines,
    read_tables,
)
from assayline.runtime import parallel_map, run_concurrently
from assayline.spec import ColumnRule, KeyPair

GAP_LIMITS = ["0", "0.005", "0.01", "0.1", "1", "100"]
CUSTOM_FIELDS = [f"cf_{number:03d}" for number in range(1, 121)]
LATE_ARRIVAL_WINDOW = timedelta(days=7)


def diff_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every joined pair of invoice lines, with a mismatch flag and both values for each compared column."""
    return Comparison(
        *read_invoice_lines(spark, data_dir), [LINE_KEY], LINE_COLUMN_RULES
    ).diff_relation(LINE_KEY.source)


def compare_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact pairs whose tags, address or custom fields differ. Tags are compared as lists and as sets."""
    rules = {
        "tags_differ": ColumnRule("tags", "tag_list"),
        "tag_sets_differ": ColumnRule(
            "tags", "tag_list", normalize="sort_array(array_distinct(value))"
        ),
        "address_differs": ColumnRule("address", "postal_address"),
        "custom_differs": ColumnRule("custom_fields", "extras"),
    }
    comparison = Comparison(
        *read_contacts(spark, data_dir), [CONTACT_KEY], list(rules.values())
    )
    mismatch_flags = [flag.alias(name) for name, flag in zip(rules, comparison.flags)]
    return comparison.pairs(
        [comparison.key.alias(CONTACT_KEY.source), *mismatch_flags],
        where=comparison.differs,
    )


def compare_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amount and lead score mismatches at six tolerances, using a single join per column."""

    def count_mismatches(
        bronze_df: DataFrame, silver_df: DataFrame, join_key: KeyPair, rule: ColumnRule
    ) -> DataFrame:
        tolerance_rules = [
            replace(rule, tolerance=float(tolerance)) for tolerance in GAP_LIMITS
        ]
        summary_df = Comparison(
            bronze_df, silver_df, [join_key], tolerance_rules
        ).summary()
        mismatches_by_tolerance = F.inline(
            F.arrays_zip(F.lit(GAP_LIMITS).alias("gap_limit"), "mismatches")
        )
        return summary_df.select("pairs", mismatches_by_tolerance).select(
            F.lit(rule.target).alias("column_name"), "gap_limit", "pairs", "mismatches"
        )

    return union_by_name(
        *run_concurrently(
            spark,
            lambda: count_mismatches(
                *read_invoice_lines(spark, data_dir), LINE_KEY, LINE_AMOUNT
            ),
            lambda: count_mismatches(
                *read_contacts(spark, data_dir),
                CONTACT_KEY,
                ColumnRule("score", "lead_score"),
            ),
        )
    )


def reconcile_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoice line match rates using a partial join key (invoice) and the full key (invoice, line number)."""
    bronze_df, silver_df = read_invoice_lines(spark, data_dir)

    def compute_match_rates(key_mode: str) -> DataFrame:
        summary_df = Comparison(
            bronze_df,
            silver_df,
            get_join_keys(INVOICE_KEY, key_mode),
            LINE_COLUMN_RULES,
        ).summary()
        return summary_df.drop("differing_pairs", "mismatches").select(
            F.lit(key_mode).alias("key_mode"), "*"
        )

    return union_by_name(*parallel_map(spark, compute_match_rates, KEY_MODES))


def reconcile_wide_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the contacts' 120 custom fields as separate columns, using a single join."""
    map_column_pair = KeyPair("custom_fields", "extras")
    return entry_mismatches(
        *read_contacts(spark, data_dir), [CONTACT_KEY], map_column_pair, CUSTOM_FIELDS
    )


def reconcile_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice line match rates per account to identify affected customers."""
    comparison = Comparison(
        *read_invoice_lines(spark, data_dir),
        [LINE_KEY],
        LINE_COLUMN_RULES,
        carry=["account_id"],
    )
    return comparison.breakdown(["account_id"]).drop(
        "unmatched_rows", "differing_pairs", "mismatches"
    )


def reconcile_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reconciliation counts for invoice lines changed since the watermark, with a 7-day lookback."""
    bronze_df, silver_df, watermarks_df = read_tables(
        spark,
        data_dir,
        INVOICE_LINE.bronze_table,
        INVOICE_LINE.silver_table,
        "watermarks",
    )
    changed_df = bronze_df.filter(
        changed_since_watermark(
            watermarks_df, "billing", INVOICE_LINE, LATE_ARRIVAL_WINDOW
        )
    )
    with_date_df = changed_df.withColumn("modified_on", F.to_date("modified_at"))
    daily_df = Comparison(
        with_date_df, silver_df, [LINE_KEY], LINE_COLUMN_RULES, carry=["modified_on"]
    ).breakdown(["modified_on"])
    return daily_df.select("modified_on", "source_count", "pairs", "differing_pairs")


def top_value_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent value differences per invoice line column, to help diagnose mapping errors."""
    return top_differences(
        Comparison(*read_invoice_lines(spark, data_dir), [LINE_KEY], LINE_COLUMN_RULES)
    )


def mismatches_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each invoice line column's mismatches by cause: incorrect values or different record versions.

    Rows with the same modification timestamp on both sides are the same version, so a mismatch
    indicates a mapping error. Mismatches between different versions may be resolved by a refresh.
    If either timestamp is null, the cause is unknown.
    """
    version_columns = KeyPair("modified_at", "updated_at")
    return mismatches_by_version(
        *read_invoice_lines(spark, data_dir),
        [LINE_KEY],
        LINE_COLUMN_RULES,
        version_columns,
    )
