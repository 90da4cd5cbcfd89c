"""End-to-end workflow for one source, tracked under a single run ID."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from assayline.plans.drift_check import check_drift, halt_on_drift
from assayline.plans.ingest import DEFAULT_ENV, IngestReport, ingest_specs
from assayline.plans.reconcile import ReconReport, reconcile_specs
from assayline.plans.run_log import DEFAULT_TRIGGER, error_detail, log_specs
from assayline.runtime import run_concurrently, utc_now
from assayline.sources.control import ControlTables
from assayline.sources.feeds import LandingZone
from assayline.sources.spec_table import SourceSpecs, load_source
from assayline.sources.warehouse import Warehouse
from assayline.spec import SPEC_TABLE


@dataclass(frozen=True)
class WorkflowReport:
    ingest: IngestReport
    reconciliation: ReconReport


def run_workflow(
    warehouse: Warehouse,
    source: str,
    run_id: str,
    spec_table: str = SPEC_TABLE,
    env: str = DEFAULT_ENV,
    zone: LandingZone | None = None,
    trigger_type: str = DEFAULT_TRIGGER,
) -> WorkflowReport:
    """Check schema drift, ingest, then reconcile and log concurrently. Record the outcome in ``workflow_runs``.

    If a step fails, its downstream steps are skipped and the error is raised. The run log depends only
    on ingestion, so it is written even if reconciliation fails. A failed run can be retried.
    """
    with _track_workflow_run(warehouse, source, run_id):
        specs = _enforce_drift_policy(warehouse, source, run_id, spec_table)
        ingest_report = ingest_specs(warehouse, specs, env, zone)
        recon_report, *_ = run_concurrently(
            warehouse.spark,
            lambda: reconcile_specs(warehouse, specs.required(), run_id=run_id),
            lambda: log_specs(warehouse, specs, run_id, trigger_type),
            lambda: _record_expectations(warehouse, ingest_report, run_id),
        )
    return WorkflowReport(ingest_report, recon_report)


def ingest_with_drift_check(
    warehouse: Warehouse,
    source: str,
    run_id: str,
    spec_table: str = SPEC_TABLE,
    env: str = DEFAULT_ENV,
    zone: LandingZone | None = None,
) -> IngestReport:
    """Run the first half of the workflow: record schema drift, then ingest unless the drift policy blocks it."""
    with _track_workflow_run(warehouse, source, run_id):
        return ingest_specs(
            warehouse,
            _enforce_drift_policy(warehouse, source, run_id, spec_table),
            env,
            zone,
        )


def _enforce_drift_policy(
    warehouse: Warehouse, source: str, run_id: str, spec_table: str
) -> SourceSpecs:
    """Record schema drift for all entities of a source and return its specs. Raise if the policy requires a halt."""
    specs, detected_drift = run_concurrently(
        warehouse.spark,
        lambda: load_source(warehouse.read(spec_table), source),
        lambda: check_drift(warehouse, [source], run_id, spec_table),
    )
    halt_on_drift(detected_drift)
    return specs


@contextmanager
def _track_workflow_run(
    warehouse: Warehouse, source: str, run_id: str
) -> Iterator[None]:
    run = {
        "run_id": run_id,
        "source": source,
        "status": "failed",
        "started_at": utc_now(),
    }
    try:
        yield
        run["status"] = "succeeded"
    except Exception as error:
        run["detail"] = error_detail(error)
        raise
    finally:
        ControlTables(warehouse).record(
            "workflow_runs", [{**run, "finished_at": utc_now()}]
        )


def _record_expectations(
    warehouse: Warehouse, ingest_report: IngestReport, run_id: str
) -> None:
    audit_fields = {
        "run_id": run_id,
        "source": ingest_report.specs.source,
        "created_at": utc_now(),
    }
    results = [
        {
            **audit_fields,
            "entity": spec.entity,
            "rule_name": rule.name,
            "rule_action": rule.action,
            "passed_rows": ingest_report.quality[spec.dataflow_id].rows_in
            - failed_count,
            "failed_rows": failed_count,
        }
        for spec in ingest_report.specs.entities
        for rule, failed_count in ingest_report.quality[
            spec.dataflow_id
        ].failures.items()
    ]
    ControlTables(warehouse).record("expectation_results", results)
