"""Schema drift check. Runs before ingestion so that a contract violation can stop a source from loading."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.errors import BlockedSourceError, DriftError, MissingTableError
from assayline.functions import spec_fields
from assayline.functions.expressions import timestamp_ntz_literal
from assayline.operators import drift
from assayline.runtime import (
    truncate_lineage,
    create_local_df,
    run_concurrently,
    utc_now,
)
from assayline.sources.control import ControlTables
from assayline.sources.warehouse import Warehouse
from assayline.spec import ENGINE_VERSION, SPEC_TABLE

log = logging.getLogger(__name__)

DESCRIBES_TABLE = "source_describes"
POLICY_TABLE = "batch_config"

_OPTIONAL_INPUTS = {
    DESCRIBES_TABLE: """fetch_id bigint, connection_name string, object_name string,
                        fetched_at timestamp_ntz, http_status int, body string""",
    POLICY_TABLE: "source string, drift_policy string",
}
_UNCHECKED_REASONS = {
    "skipped": "no readable description",
    "blocked": "their source needs a newer engine",
}
_NAMES_PER_MESSAGE = 20


def check_drift(
    warehouse: Warehouse,
    sources: Sequence[str] | None,
    run_id: str,
    spec_table: str = SPEC_TABLE,
) -> DataFrame:
    """Check ``sources`` (all if None) for drift in one pass, record events and verdicts, and return the findings.

    Entities without a readable description and sources that need a newer engine are reported and
    skipped. Drift does not raise here; pass the findings to :func:`halt_on_drift` to enforce the policy.
    """
    specs = warehouse.read(spec_table)
    describes, policies = [
        _read_optional(warehouse, table) for table in (DESCRIBES_TABLE, POLICY_TABLE)
    ]
    if sources is not None:
        specs = specs.filter(F.col("dataflow_group").isin(list(sources)))
        policies = policies.filter(F.col("source").isin(list(sources)))
        connections = specs.select(spec_fields.connection().alias("connection_name"))
        describes = describes.join(connections, "connection_name", "left_semi")

    audit_cols = {
        "run_id": F.lit(run_id),
        "detected_at": timestamp_ntz_literal(utc_now()),
    }
    findings = truncate_lineage(
        drift.build_drift_findings(specs, describes, policies)
    ).withColumns(audit_cols)
    control = ControlTables(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: control.append(
            "drift_events", drift.build_drift_events(findings).withColumns(audit_cols)
        ),
        lambda: control.append("drift_verdicts", findings),
        lambda: _warn_unchecked_entities(findings),
    )
    return findings


def halt_on_drift(findings: DataFrame) -> None:
    """Raise ``DriftError`` if a source with the ``fail`` drift policy is missing a column."""
    failed_entities = _summarize_entity_names(findings.filter(drift.halts_source()))
    if failed_entities:
        raise DriftError(
            f"contract columns are missing at the source of {failed_entities}; see drift_events"
        )


def raise_if_blocked(findings: DataFrame) -> None:
    """Raise ``BlockedSourceError`` if a source was not checked because it requires a newer engine."""
    blocked_entities = _summarize_entity_names(
        findings.filter(F.col("verdict") == "blocked")
    )
    if blocked_entities:
        raise BlockedSourceError(
            f"the source of {blocked_entities} needs an engine newer than {ENGINE_VERSION}"
        )


def _read_optional(warehouse: Warehouse, table: str) -> DataFrame:
    """Read an optional input table, falling back to an empty DataFrame.

    Without policies, drift only triggers warnings. Without descriptions, every entity is skipped.
    """
    schema = _OPTIONAL_INPUTS[table]
    try:
        return warehouse.read(table).select(StructType.fromDDL(schema).names)
    except (MissingTableError, AnalysisException) as error:
        log.warning("going on without %s: %s", table, error)
        return create_local_df(warehouse.spark, [], schema)


def _warn_unchecked_entities(findings: DataFrame) -> None:
    unchecked = findings.filter(F.col("verdict").isin(*_UNCHECKED_REASONS)).groupBy(
        "verdict"
    )
    for verdict, entity_count, first_entity in unchecked.agg(
        F.count("*"), F.min(F.concat_ws(".", "source", "entity"))
    ).collect():
        names = _format_names([first_entity], entity_count)
        log.warning(
            "drift check skipped for %s: %s; see drift_verdicts",
            names,
            _UNCHECKED_REASONS[verdict],
        )


def _summarize_entity_names(findings: DataFrame) -> str:
    """Format a truncated list of entity names for a message, with a count of any omitted."""
    rows = (
        findings.select("source", "entity")
        .orderBy("source", "entity")
        .take(_NAMES_PER_MESSAGE)
    )
    names = [f"{row.source}.{row.entity}" for row in rows]
    return _format_names(
        names, findings.count() if len(rows) == _NAMES_PER_MESSAGE else len(rows)
    )


def _format_names(names: Sequence[str], total: int) -> str:
    return ", ".join(names) + (
        f" and {total - len(names)} more" if total > len(names) else ""
    )
