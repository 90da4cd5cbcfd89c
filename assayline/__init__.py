"""Spec-driven ingestion, data quality and reconciliation on Apache Spark."""

from assayline.operators.comparison import Comparison
from assayline.plans.discovery import discover_schemas
from assayline.plans.drift_check import check_drift, halt_on_drift
from assayline.plans.ingest import dry_run, ingest_entity, ingest_source
from assayline.plans.reconcile import close_abandoned_runs, reconcile_source
from assayline.plans.replay import replay_entity
from assayline.plans.workflow import run_workflow
from assayline.runtime import build_session
from assayline.sources.feeds import Feed, LandingZone
from assayline.sources.table_folder import TableFolder
from assayline.sources.warehouse import Warehouse
from assayline.spec import ENGINE_VERSION, ColumnRule, EntitySpec, Expectation, KeyPair

__all__ = [
    "ENGINE_VERSION",
    "ColumnRule",
    "Comparison",
    "EntitySpec",
    "Expectation",
    "Feed",
    "KeyPair",
    "LandingZone",
    "TableFolder",
    "Warehouse",
    "build_session",
    "check_drift",
    "close_abandoned_runs",
    "discover_schemas",
    "dry_run",
    "halt_on_drift",
    "ingest_entity",
    "ingest_source",
    "reconcile_source",
    "replay_entity",
    "run_workflow",
]
