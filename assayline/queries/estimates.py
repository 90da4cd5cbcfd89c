"""Approximate metrics, profiling and inference for writing specs and prioritizing investigations."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.errors import SpecError
from assayline.functions.expressions import timestamp_ntz_literal
from assayline.operators import estimates
from assayline.operators.comparison import Comparison
from assayline.operators.gaps import gap_quantiles
from assayline.operators.pairing.sides import prepare_sides
from assayline.operators.risk import score_recent_pairs
from assayline.operators.skew import union_by_name
from assayline.operators.spec_inference import infer_spec
from assayline.queries.entities import (
    CONTACT_KEY,
    LINE_AMOUNT,
    LINE_COLUMN_RULES,
    LINE_KEY,
    read_invoice_lines,
    read_tables,
)
from assayline.runtime import create_local_df, parallel_map
from assayline.sources.spec_table import rules_as_json

log = logging.getLogger(__name__)

KEY_SAMPLE_FRACTION = 0.1
GAP_QUANTILES = {"gap_p50": 0.5, "gap_p90": 0.9, "gap_p99": 0.99}
RISK_FEATURES = ["channel", "currency"]
TRAIN_UNTIL = datetime(2025, 5, 1)

# Bronze and silver table names for each input entity.
LAYERS = {
    "invoice_line": ("bronze_invoice_lines", "silver_invoice_lines"),
    "contact": ("bronze_contacts", "silver_contacts"),
}

_DRAFT_SCHEMA = """
    entity string, bronze_table string, silver_table string, primary_keys string, column_transforms string,
    data_quality_expectations string, published_share double,
    column_agreement array<struct<column_name: string, agreement: double>>, unmapped_columns array<string>
"""


def estimate_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key and row match rates against silver from a 10% sample of line keys."""
    sides = prepare_sides(
        *read_invoice_lines(spark, data_dir), [LINE_KEY], LINE_COLUMN_RULES
    )
    return estimates.sampled_match_rates(sides, KEY_SAMPLE_FRACTION)


def estimate_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and overlapping key counts for each entity, scanning only the key columns."""
    keys_by_entity = {"invoice_line": LINE_KEY, "contact": CONTACT_KEY}

    def estimate_entity_overlap(entity: str) -> DataFrame:
        counts_df = estimates.key_overlap(
            *read_tables(spark, data_dir, *LAYERS[entity]), keys_by_entity[entity]
        )
        return counts_df.select(F.lit(entity).alias("entity"), "*")

    return union_by_name(*parallel_map(spark, estimate_entity_overlap, keys_by_entity))


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all invoice line and raw account columns to help choose keys, clustering columns and rules."""
    table_names = ["bronze_invoice_lines", "raw_accounts"]
    return union_by_name(
        *[
            estimates.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in zip(table_names, read_tables(spark, data_dir, *table_names))
        ]
    )


def estimate_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the bronze-to-silver amount difference per currency to help set tolerances."""
    comparison = Comparison(
        *read_invoice_lines(spark, data_dir),
        [LINE_KEY],
        [LINE_AMOUNT],
        carry=["currency"],
    )
    return gap_quantiles(comparison, "currency", GAP_QUANTILES)


def mismatch_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a mismatch model on the channel and currency of historical invoice lines and score recent row pairs."""
    bronze_df, silver_df = read_invoice_lines(spark, data_dir)
    flagged_df = bronze_df.withColumn(
        "is_history", F.col("landed_at") < timestamp_ntz_literal(TRAIN_UNTIL)
    )
    comparison = Comparison(
        flagged_df,
        silver_df,
        [LINE_KEY],
        LINE_COLUMN_RULES,
        carry=[*RISK_FEATURES, "is_history"],
    )
    return score_recent_pairs(comparison, RISK_FEATURES, "is_history", LINE_KEY.source)


def suggest_entity_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft spec for each entity from its bronze and silver tables, with metrics for review.

    The three JSON columns can be copied directly into the spec table. The result also includes the fraction
    of bronze keys present in silver, each column rule's agreement rate, and any unmapped silver columns.
    """

    def build_suggestion(entity: str) -> dict:
        bronze_table, silver_table = LAYERS[entity]
        bronze_df, silver_df = read_tables(spark, data_dir, bronze_table, silver_table)
        base_record = {
            "entity": entity,
            "bronze_table": bronze_table,
            "silver_table": silver_table,
        }
        try:
            draft = infer_spec(bronze_df, silver_df)
        except SpecError as error:
            log.warning("no spec drafted for %s: %s", entity, error)
            return {**base_record, "unmapped_columns": silver_df.columns}
        return {
            **base_record,
            **rules_as_json([draft.key], draft.columns, draft.drop_rules),
            "published_share": draft.published_share,
            "column_agreement": list(draft.agreement.items()),
            "unmapped_columns": [
                name for name in silver_df.columns if name not in draft.agreement
            ],
        }

    return create_local_df(
        spark, parallel_map(spark, build_suggestion, LAYERS), _DRAFT_SCHEMA
    )
