"""Read-only warehouse reports, registered by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assayline.errors import spec_error_context
from assayline.operators import (
    descriptions,
    drift,
    estimates,
    key_reports,
    lineage,
    quality,
    run_history,
    spec_reports,
)
from assayline.operators.column_lineage import column_origins
from assayline.operators.forecast import forecast_latest_counts
from assayline.operators.mapping import map_columns
from assayline.operators.rate_trend import compute_rate_trends
from assayline.operators.spec_resolution import resolve_specs
from assayline.operators.value_differences import top_differences
from assayline.plans.drift_check import DESCRIBES_TABLE
from assayline.plans.reconcile import RECON_BLOCKING_PROBLEMS, compare_entity
from assayline.runtime import utc_now
from assayline.sources.control import TABLES, ControlTables
from assayline.sources.spec_table import load_source, refuse_problems
from assayline.sources.warehouse import Warehouse
from assayline.spec import SPEC_TABLE, EntitySpec, KeyPair


@dataclass(frozen=True)
class Report:
    """A report across all sources, built by applying ``compute`` to the named ``tables``."""

    purpose: str
    tables: Sequence[str]
    compute: Callable[..., DataFrame]


REPORTS = {
    "roster": Report(
        "Active and retired entities per source.",
        [SPEC_TABLE],
        spec_reports.summarize_sources,
    ),
    "spec-problems": Report(
        "Specs that would break a job.", [SPEC_TABLE], spec_reports.find_spec_problems
    ),
    "column-rules": Report(
        "Every mapped column, defaults filled in.",
        [SPEC_TABLE],
        spec_reports.explode_column_rules,
    ),
    "quality-rules": Report(
        "Every data quality rule in force.",
        [SPEC_TABLE],
        spec_reports.explode_quality_rules,
    ),
    "refresh-order": Report(
        "The wave in which each dataflow can run.", [SPEC_TABLE], lineage.refresh_waves
    ),
    "dry-run": Report(
        "Whether each spec's SQL resolves.",
        [SPEC_TABLE, "input_schemas"],
        resolve_specs,
    ),
    "column-lineage": Report(
        "The outside columns behind each silver column.", [SPEC_TABLE], column_origins
    ),
    "tombstone-impact": Report(
        "Dataflows downstream of a retired spec.", [SPEC_TABLE], lineage.tombstone_reach
    ),
    "drift-history": Report(
        "When fields came, went or changed type.",
        [DESCRIBES_TABLE],
        descriptions.detect_field_changes,
    ),
    "broken-columns": Report(
        "What rests on each lost column.",
        [SPEC_TABLE, DESCRIBES_TABLE],
        drift.find_impacted_columns,
    ),
    "renames": Report(
        "Likely new names of lost columns.",
        [SPEC_TABLE, DESCRIBES_TABLE],
        drift.find_rename_candidates,
    ),
    "health": Report(
        "Latest outcome and failure streak.",
        [SPEC_TABLE, "ingestion_runs"],
        run_history.compute_entity_health,
    ),
    "runs": Report(
        "Each run's log and reconciliations.",
        ["ingestion_runs", "recon_runs"],
        run_history.correlate_runs,
    ),
    "growth": Report(
        "Rows gained or lost from run to run.",
        ["ingestion_runs"],
        run_history.compute_row_count_deltas,
    ),
    "unusual-counts": Report(
        "Latest row counts beside expected ones.",
        ["ingestion_runs"],
        forecast_latest_counts,
    ),
    "rate-trend": Report(
        "Match rates that fell.",
        ["recon_entity_result", "recon_runs", SPEC_TABLE],
        compute_rate_trends,
    ),
    "watermark-freshness": Report(
        "Watermarks that are absent, stale or ahead of time.",
        [SPEC_TABLE, "watermarks"],
        lambda specs_df, watermarks_df: run_history.validate_watermarks(
            specs_df, watermarks_df, utc_now()
        ),
    ),
}


def build_warehouse_report(
    warehouse: Warehouse, name: str, spec_table: str = SPEC_TABLE
) -> DataFrame:
    """Build the named report from ``REPORTS``. Control tables that do not exist yet are treated as empty."""
    control = ControlTables(warehouse)

    def read_table(table: str) -> DataFrame:
        if table == SPEC_TABLE:
            return warehouse.read(spec_table)
        return control.read(table) if table in TABLES else warehouse.read(table)

    return REPORTS[name].compute(*map(read_table, REPORTS[name].tables))


def _report_mismatches(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """Count mismatches per compared column."""
    return compare_entity(warehouse, spec).mismatches_by_column()


def _report_top_differences(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """List the most frequent value differences per column."""
    return top_differences(compare_entity(warehouse, spec))


def _report_pairs(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """List every joined row pair, with a mismatch flag and both values per column."""
    return compare_entity(warehouse, spec).diff_relation("key_value")


def _report_unmatched_keys(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """Find keys that exist only in bronze or only in silver."""
    cursor_pairs = (
        KeyPair(rule.name, rule.target)
        for rule in spec.columns
        if rule.name == spec.cursor_column
    )
    return key_reports.find_unmatched_keys(
        *_read_layers(warehouse, spec), spec.keys[0], next(cursor_pairs, None)
    )


def _report_duplicate_keys(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """Find duplicate keys, which cause join fan-out."""
    return key_reports.find_duplicate_keys(*_read_layers(warehouse, spec), spec.keys[0])


def _report_key_overlap(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """Estimate the distinct and shared key counts of bronze and silver."""
    return estimates.key_overlap(*_read_layers(warehouse, spec), spec.keys[0])


def _report_refresh_preview(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """List the rows that a refresh would add to or remove from silver."""
    bronze_df, silver_df = _read_layers(warehouse, spec)
    return key_reports.find_row_differences(
        quality.filter_valid_rows(
            map_columns(bronze_df, spec.columns), spec.expectations
        ),
        silver_df,
    )


def _report_rejected_rows(warehouse: Warehouse, spec: EntitySpec) -> DataFrame:
    """List the rows rejected by drop rules, with the rules they fail."""
    return quality.filter_rejected_rows(
        map_columns(warehouse.read(spec.bronze_table), spec.columns), spec.expectations
    )


def _read_layers(warehouse: Warehouse, spec: EntitySpec) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(spec.bronze_table), warehouse.read(spec.silver_table)


ENTITY_REPORTS = {
    "mismatches": _report_mismatches,
    "top-differences": _report_top_differences,
    "pairs": _report_pairs,
    "unmatched-keys": _report_unmatched_keys,
    "repeated-keys": _report_duplicate_keys,
    "key-overlap": _report_key_overlap,
    "refresh-preview": _report_refresh_preview,
    "rejected-rows": _report_rejected_rows,
}


def build_entity_report(
    warehouse: Warehouse,
    name: str,
    source: str,
    entity: str,
    spec_table: str = SPEC_TABLE,
) -> DataFrame:
    """Build the named report from ``ENTITY_REPORTS`` to explain the match rates of a reconcilable entity."""
    spec = load_source(warehouse.read(spec_table), source).required(entity)[0]
    refuse_problems(spec, RECON_BLOCKING_PROBLEMS)
    with spec_error_context(spec.dataflow_id):
        return ENTITY_REPORTS[name](warehouse, spec)
