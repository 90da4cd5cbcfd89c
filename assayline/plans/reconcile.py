"""Reconcile each silver table of a source against its bronze table."""

from __future__ import annotations

import logging
import uuid
from collections import deque
from collections.abc import Sequence
from concurrent.futures import wait
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import functions as F

from assayline.errors import spec_error_context
from assayline.functions.expressions import timestamp_ntz_literal
from assayline.operators.comparison import Comparison
from assayline.runtime import job_pool, run_concurrently, utc_now
from assayline.sources.control import ControlTables
from assayline.sources.spec_table import load_source, refuse_problems
from assayline.sources.warehouse import Warehouse
from assayline.spec import SPEC_TABLE, EntitySpec, KeyPair

log = logging.getLogger(__name__)

# Whether to join on the first column of the business key or on all of its columns.
KEY_MODES = ("first", "all")
ABANDONED_AFTER = timedelta(hours=24)

# Spec validation problems that block reconciliation.
RECON_BLOCKING_PROBLEMS = {
    "no_bronze_table",
    "no_silver_table",
    "bad_keys",
    "no_key",
    "bad_transforms",
    "incomplete_transform",
}
# Results are written in order. After one completes, wait up to this long to batch others into the same write.
_BATCH_WINDOW_SECONDS = 5
_RESULT_COLUMNS = [
    "source_count",
    "target_count",
    "key_match_rate",
    "row_match_rate",
    "attr_match_rate",
]


@dataclass(frozen=True)
class EntityResult:
    """An entity's counts, match rates and sample mismatches (at most 25 records per column)."""

    entity: str
    summary: dict[str, Any]
    samples: list[dict[str, Any]]


@dataclass(frozen=True)
class ReconReport:
    recon_id: str
    run_id: str
    summaries: list[dict[str, Any]]


def reconcile_source(
    warehouse: Warehouse,
    source: str,
    spec_table: str = SPEC_TABLE,
    entity: str | None = None,
    recon_id: str | None = None,
    run_id: str | None = None,
    key_mode: str = "first",
) -> ReconReport:
    """Reconcile every active entity of a source, or only ``entity`` if given, and record the run."""
    entities = load_source(warehouse.read(spec_table), source).required(entity)
    return reconcile_specs(warehouse, entities, recon_id, run_id, key_mode)


def reconcile_specs(
    warehouse: Warehouse,
    entities: Sequence[EntitySpec],
    recon_id: str | None = None,
    run_id: str | None = None,
    key_mode: str = "first",
) -> ReconReport:
    """Record a run as ``running``, write each entity's result, then mark the run ``succeeded`` or ``failed``.

    Low match rates do not fail a run; an entity that cannot be compared does. In that case, results
    for earlier entities are kept, none are written for later ones, and the error is re-raised.
    """
    control = ControlTables(warehouse)
    recon_id = recon_id or str(uuid.uuid4())
    run = {"recon_id": recon_id, "run_id": run_id or recon_id, "started_at": utc_now()}
    spec_metadata = {
        "spec_id": entities[0].dataflow_id,
        "spec_version": entities[0].spec_version,
    }
    control.record("recon_runs", [{**run, **spec_metadata, "status": "running"}])
    summaries, status = [], "failed"
    try:
        with job_pool(warehouse.spark) as submit:
            futures = deque(
                submit(reconcile_entity, warehouse, spec, key_mode) for spec in entities
            )
            while futures:
                batch = [futures.popleft().result()]
                wait(futures, timeout=_BATCH_WINDOW_SECONDS)
                while futures and futures[0].done() and not futures[0].exception():
                    batch.append(futures.popleft().result())
                _write_results(control, recon_id, batch)
                summaries += [
                    {"entity": result.entity, **result.summary} for result in batch
                ]
        status = "succeeded"
    finally:
        control.finish_runs(
            control.frame(
                "recon_runs", [{**run, "status": status, "finished_at": utc_now()}]
            )
        )
    return ReconReport(recon_id, run["run_id"], summaries)


def reconcile_entity(
    warehouse: Warehouse, spec: EntitySpec, key_mode: str = "first"
) -> EntityResult:
    """Compare an entity's bronze and silver tables without writing the result."""
    comparison = compare_entity(warehouse, spec, key_mode)
    totals, samples_df = comparison.report()
    mismatches_by_column = {
        rule.target: count
        for rule, count in zip(comparison.sides.cells, totals.mismatches)
    }
    summary = {name: totals[name] for name in _RESULT_COLUMNS} | {
        "pairs": totals.pairs,
        "mismatches": mismatches_by_column,
    }
    result = EntityResult(
        spec.entity, summary, [row.asDict() for row in samples_df.collect()]
    )
    log.info("%s: %s", spec.dataflow_id, result.summary)
    return result


def compare_entity(
    warehouse: Warehouse, spec: EntitySpec, key_mode: str = "first"
) -> Comparison:
    refuse_problems(spec, RECON_BLOCKING_PROBLEMS)
    bronze_df = warehouse.read(spec.bronze_table)
    silver_df = warehouse.read(spec.silver_table)
    with spec_error_context(spec.dataflow_id):
        return Comparison(
            bronze_df, silver_df, get_join_keys(spec.keys, key_mode), spec.columns
        )


def get_join_keys(keys: Sequence[KeyPair], key_mode: str) -> Sequence[KeyPair]:
    if key_mode not in KEY_MODES:
        raise ValueError(f"key_mode must be one of {KEY_MODES}, not {key_mode!r}")
    return keys if key_mode == "all" else keys[:1]


def close_abandoned_runs(
    warehouse: Warehouse,
    now: datetime | None = None,
    timeout: timedelta = ABANDONED_AFTER,
) -> None:
    """Mark runs as failed if a killed job has left them ``running`` for longer than ``timeout``."""
    now = now or utc_now()
    control = ControlTables(warehouse)
    abandoned_df = control.read("recon_runs").filter(
        (F.col("status") == "running")
        & (F.col("started_at") < timestamp_ntz_literal(now - timeout))
    )
    control.finish_runs(
        abandoned_df.withColumns(
            {"status": F.lit("failed"), "finished_at": timestamp_ntz_literal(now)}
        )
    )


def _write_results(
    control: ControlTables, recon_id: str, results: Sequence[EntityResult]
) -> None:
    if not results:
        return
    audit_fields = {"recon_id": recon_id, "created_at": utc_now()}
    summaries = [
        {**audit_fields, "entity": result.entity, **result.summary}
        for result in results
    ]
    samples = [
        {**audit_fields, "entity": result.entity, **sample}
        for result in results
        for sample in result.samples
    ]
    run_concurrently(
        control.warehouse.spark,
        lambda: control.record("recon_entity_result", summaries),
        lambda: control.record("recon_record_diff", samples),
    )
