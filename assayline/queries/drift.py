"""Source schema discovery and schema drift detection against data contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayline.operators import descriptions, drift
from assayline.plans.discovery import discover_schemas
from assayline.plans.drift_check import DESCRIBES_TABLE, POLICY_TABLE, check_drift
from assayline.queries.entities import RUN_ID, read_table, read_tables
from assayline.runtime import new_scratch_path
from assayline.sources.warehouse import Warehouse
from assayline.spec import SPEC_TABLE

INPUT_TABLES = ["raw_accounts", "bronze_contacts", "bronze_invoice_lines"]


def drift_check_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all sources against their live schemas and return the logged events for missing and added columns."""
    warehouse = Warehouse.scratch(spark, data_dir)
    check_drift(warehouse, sources=None, run_id=RUN_ID)
    return warehouse.read("drift_events").drop("detected_at")


def drift_check_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active entity's drift verdict and whether its source's drift policy halts the workflow."""
    return drift.build_drift_verdicts(
        drift.build_drift_findings(
            *read_tables(spark, data_dir, SPEC_TABLE, DESCRIBES_TABLE, POLICY_TABLE)
        )
    )


def discover_source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON schema catalog from the source describe responses and return one row per field."""
    describes_df = read_table(spark, data_dir, DESCRIBES_TABLE)
    return descriptions.build_field_catalog(
        discover_schemas(describes_df, new_scratch_path(spark, "field-catalog"))
    )


def drift_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check contracts against the actual columns of their input tables. No describe call is required."""
    specs_df, *input_dfs = read_tables(spark, data_dir, SPEC_TABLE, *INPUT_TABLES)
    return drift.detect_table_drift(
        specs_df, {name: df.columns for name, df in zip(INPUT_TABLES, input_dfs)}
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of source field additions, removals and type changes."""
    return descriptions.detect_field_changes(
        read_table(spark, data_dir, DESCRIBES_TABLE)
    )


def drift_broken_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downstream impact of each missing source column."""
    return drift.find_impacted_columns(
        *read_tables(spark, data_dir, SPEC_TABLE, DESCRIBES_TABLE)
    )


def drift_rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely rename for each missing source column from the newly added fields."""
    return drift.find_rename_candidates(
        *read_tables(spark, data_dir, SPEC_TABLE, DESCRIBES_TABLE)
    )
