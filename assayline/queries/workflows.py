"""Queries that run spec-driven source workflows end to end."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.errors import DriftError
from assayline.operators import drift
from assayline.operators.skew import union_by_name
from assayline.plans.workflow import ingest_with_drift_check, run_workflow
from assayline.queries.entities import (
    PAYMENTS_FEED,
    RUN_ID,
    USAGE_FEED,
    create_landing_zone,
)
from assayline.runtime import create_local_df, parallel_map
from assayline.sources.control import ControlTables
from assayline.sources.warehouse import Warehouse
from assayline.spec import EntitySpec

log = logging.getLogger(__name__)


def run_source_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CRM workflow end to end and return a per-entity summary of the control tables."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_workflow(
        warehouse,
        "crm",
        RUN_ID,
        zone=create_landing_zone(spark, data_dir, USAGE_FEED, PAYMENTS_FEED),
    )

    watermarks_df = (
        ControlTables(warehouse)
        .read("watermarks")
        .filter(F.col("last_run_id") == RUN_ID)
    )
    return (
        warehouse.read("ingestion_runs")
        .join(warehouse.read("drift_verdicts"), ["run_id", "source", "entity"])
        .join(warehouse.read("recon_entity_result"), "entity")
        .join(watermarks_df, ["source", "entity"], "left")
        .select(
            "entity",
            F.col("missing_count").alias("missing_columns"),
            F.col("added_count").alias("added_columns"),
            "bronze_count",
            "silver_count",
            "key_match_rate",
            "row_match_rate",
            "attr_match_rate",
            "last_value",
        )
    )


def run_source_workflows_with_drift_gate(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Ingest two sources concurrently. A source that fails its drift check is skipped without affecting the other."""
    warehouse = Warehouse.scratch(spark, data_dir)
    zone = create_landing_zone(spark, data_dir, USAGE_FEED, PAYMENTS_FEED)

    def ingest_source(source: str) -> list[EntitySpec]:
        try:
            return ingest_with_drift_check(
                warehouse, source, RUN_ID, zone=zone
            ).specs.entities
        except DriftError as error:
            log.error("source %s failed: %s", source, error)
            return []

    sources = ["dealer", "crm"]
    count_dfs = [
        warehouse.read(spec.silver_table).agg(
            F.lit(source).alias("source"),
            F.lit(spec.entity).alias("entity"),
            F.count("*").alias("silver_count"),
        )
        for source, entities in zip(
            sources, parallel_map(spark, ingest_source, sources)
        )
        for spec in entities
    ]
    silver_counts_df = union_by_name(
        create_local_df(spark, [], "source string, entity string, silver_count bigint"),
        *count_dfs,
    )
    verdicts_df = drift.build_drift_verdicts(
        ControlTables(warehouse).read("drift_verdicts")
    )
    return verdicts_df.join(silver_counts_df, ["source", "entity"], "left").select(
        "source",
        "entity",
        "policy",
        F.col("missing_count").alias("missing_columns"),
        F.col("source_halts").alias("halted"),
        "silver_count",
    )
