"""Ingest raw data into bronze, and bronze into a mapped, quality-checked silver table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from assayline.errors import (
    ExpectationError,
    MissingTableError,
    SpecError,
    spec_error_context,
)
from assayline.operators import quality
from assayline.operators.layout import resolve_cluster_columns, cluster_by_range
from assayline.operators.mapping import map_columns, select_columns
from assayline.runtime import create_local_df, run_concurrently, run_with_dependencies
from assayline.sources.feeds import LandingZone
from assayline.sources.spec_table import SourceSpecs, load_source, refuse_problems
from assayline.sources.warehouse import Warehouse
from assayline.spec import (
    ENGINE_VERSION,
    FAIL,
    SNAPSHOT,
    SPEC_TABLE,
    STREAM,
    EntitySpec,
    Expectation,
)
from assayline.streaming.landing import BronzeTable, land_feed

log = logging.getLogger(__name__)

DEFAULT_ENV = "dev"

# Spec validation problems that block ingestion.
INGEST_BLOCKING_PROBLEMS = {
    "no_bronze_table",
    "no_silver_table",
    "bad_transforms",
    "no_transforms",
    "incomplete_transform",
    "repeated_target",
    "bad_expectations",
}


@dataclass(frozen=True)
class QualityReport:
    """Data quality results for one refresh. Every rule is evaluated on all rows, before any are dropped."""

    rows_in: int
    rows_kept: int
    failures: dict[Expectation, int]


@dataclass(frozen=True)
class IngestReport:
    """The specs of an ingested source and their quality reports, keyed by ``dataflow_id``."""

    specs: SourceSpecs
    quality: dict[str, QualityReport]


def ingest_source(
    warehouse: Warehouse,
    source: str,
    spec_table: str = SPEC_TABLE,
    env: str = DEFAULT_ENV,
    zone: LandingZone | None = None,
    full_refresh: bool = False,
) -> IngestReport:
    """Refresh bronze and silver for every active entity of a source. Safe to rerun.

    ``full_refresh`` reloads all feed files, for example to backfill a newly selected column.
    """
    return ingest_specs(
        warehouse,
        load_source(warehouse.read(spec_table), source),
        env,
        zone,
        full_refresh,
    )


def ingest_specs(
    warehouse: Warehouse,
    specs: SourceSpecs,
    env: str = DEFAULT_ENV,
    zone: LandingZone | None = None,
    full_refresh: bool = False,
) -> IngestReport:
    """Refresh entities concurrently, starting each as soon as its upstream dependency finishes.

    Invalid specs, dependency cycles and missing inputs raise before anything is written.
    """
    specs_by_id = {spec.dataflow_id: spec for spec in specs.entities}

    def ingest(dataflow_id: str) -> QualityReport:
        return ingest_entity(
            warehouse, specs_by_id[dataflow_id], env, zone, full_refresh
        )

    return IngestReport(
        specs,
        run_with_dependencies(
            warehouse.spark, ingest, _resolve_dependencies(warehouse, specs.entities)
        ),
    )


def dry_run(
    warehouse: Warehouse,
    source: str,
    spec_table: str = SPEC_TABLE,
    zone: LandingZone | None = None,
) -> dict[str, StructType | None]:
    """Validate a source's column selections, transforms and rules against its input schemas without writing.

    Returns the expected schema of each silver table. The schema is None for a feed that does not
    declare one, and for its downstream entities, since it can only be inferred from the data.
    """
    planned_tables: dict[str, DataFrame | None] = {}

    def resolve_input(spec: EntitySpec) -> DataFrame | None:
        if spec.landing == STREAM:
            declared_schema = (zone or LandingZone()).feed(spec).schema
            return (
                create_local_df(warehouse.spark, [], declared_schema)
                if declared_schema
                else None
            )
        table_id = warehouse.identifier(spec.input_table)
        return (
            planned_tables[table_id]
            if table_id in planned_tables
            else warehouse.read(spec.input_table)
        )

    schemas = {}
    specs_by_id = {
        spec.dataflow_id: spec
        for spec in load_source(warehouse.read(spec_table), source).entities
    }
    for spec in map(
        specs_by_id.get, _resolve_dependencies(warehouse, list(specs_by_id.values()))
    ):
        bronze_df, silver_df = resolve_input(spec), None
        if bronze_df is not None:
            with spec_error_context(spec.dataflow_id):
                bronze_df = select_columns(
                    bronze_df, spec.select_columns if spec.owns_bronze else ()
                )
                silver_df = map_columns(bronze_df, spec.columns)
                _count_rule_failures(silver_df, spec)
        planned_tables[warehouse.identifier(spec.bronze_table)] = bronze_df
        planned_tables[warehouse.identifier(spec.silver_table)] = silver_df
        schemas[spec.dataflow_id] = (
            None if silver_df is None else silver_df.schema.toNullable()
        )
    return schemas


def ingest_entity(
    warehouse: Warehouse,
    spec: EntitySpec,
    env: str = DEFAULT_ENV,
    zone: LandingZone | None = None,
    full_refresh: bool = False,
) -> QualityReport:
    """Load an entity's bronze table, if the engine manages it, and rebuild its silver table."""
    with spec_error_context(spec.dataflow_id):
        land_bronze(warehouse, spec, env, zone, full_refresh)
        return refresh_silver(warehouse, spec, env)


def land_bronze(
    warehouse: Warehouse,
    spec: EntitySpec,
    env: str = DEFAULT_ENV,
    zone: LandingZone | None = None,
    full_refresh: bool = False,
) -> None:
    """Overwrite bronze with a snapshot, or append a feed's new files. External bronze tables are skipped.

    ``full_refresh`` reloads all feed files into a staging table; readers see the old table until it completes.
    """
    table = BronzeTable(
        spec.bronze_table,
        spec.select_columns,
        spec.cluster_by,
        aliases=[(rule.target, rule.name) for rule in spec.columns],
        properties=table_properties(spec, env),
    )
    if spec.landing == STREAM and full_refresh:
        with warehouse.rebuilding(table.name) as staging_table:
            land_feed(
                warehouse,
                (zone or LandingZone()).feed(spec),
                replace(table, name=staging_table),
            )
    elif spec.landing == STREAM:
        land_feed(warehouse, (zone or LandingZone()).feed(spec), table)
    elif spec.landing == SNAPSHOT:
        snapshot_df = select_columns(
            warehouse.read(spec.input_table), spec.select_columns
        )
        warehouse.replace(table.name, table.arranged(snapshot_df), table.properties)


def refresh_silver(
    warehouse: Warehouse,
    spec: EntitySpec,
    env: str = DEFAULT_ENV,
    rejected_table: str | None = None,
) -> QualityReport:
    """Rebuild silver from the full bronze table, writing dropped rows to ``rejected_table`` if given.

    Violating a ``FAIL`` rule raises before anything is written, so readers still see the previous table.
    """
    mapped_df = map_columns(warehouse.read(spec.bronze_table), spec.columns)
    report = check_quality(mapped_df, spec)
    writes = [
        lambda: publish_silver(
            warehouse,
            spec,
            quality.filter_valid_rows(mapped_df, spec.expectations),
            env,
        )
    ]
    if rejected_table:
        rejected_df = quality.filter_rejected_rows(mapped_df, spec.expectations)
        writes.append(
            lambda: warehouse.replace(
                rejected_table, rejected_df, table_properties(spec, env)
            )
        )
    run_concurrently(warehouse.spark, *writes)
    return report


def publish_silver(
    warehouse: Warehouse, spec: EntitySpec, df: DataFrame, env: str = DEFAULT_ENV
) -> None:
    """Overwrite silver with ``df``, applying the spec's clustering and table properties."""
    cluster_columns = resolve_cluster_columns(
        spec.cluster_by, df.columns, [(rule.name, rule.target) for rule in spec.columns]
    )
    warehouse.replace(
        spec.silver_table,
        cluster_by_range(df, cluster_columns),
        table_properties(spec, env),
    )


def check_quality(mapped_df: DataFrame, spec: EntitySpec) -> QualityReport:
    """Count and log failures per rule, and raise if any ``FAIL`` rule is violated.

    This pass reads only the columns the rules reference. Unlike metrics observed during the write,
    its counts stay exact when tasks are retried, and a failing refresh avoids the cost of writing.
    """
    counts = _count_rule_failures(mapped_df, spec).collect()[0]
    failures = dict(zip(spec.expectations, counts.failures))
    for rule, failed_count in failures.items():
        level = logging.WARNING if failed_count else logging.INFO
        log.log(
            level,
            "%s: %d of %d rows fail %s (%s)",
            spec.dataflow_id,
            failed_count,
            counts.rows_in,
            rule.name,
            rule.action,
        )
    violations = {
        rule.name: failed_count
        for rule, failed_count in failures.items()
        if failed_count and rule.action == FAIL
    }
    if violations:
        raise ExpectationError(spec.dataflow_id, violations)
    return QualityReport(counts.rows_in, counts.rows_kept, failures)


def table_properties(spec: EntitySpec, env: str = DEFAULT_ENV) -> dict[str, str]:
    """Return the spec's table properties, overlaid with provenance metadata linking the table to its spec."""
    return {
        **spec.table_properties,
        "generated_by": "ingest_engine",
        "ingest.dataflow_id": spec.dataflow_id,
        "ingest.spec_version": str(spec.spec_version),
        "ingest.framework_version": ENGINE_VERSION,
        "ingest.env": env,
    }


def _count_rule_failures(mapped_df: DataFrame, spec: EntitySpec) -> DataFrame:
    try:
        return quality.compute_quality_counts(mapped_df, spec.expectations)
    except AnalysisException as error:
        raise SpecError(f"a quality rule is unusable: {error.getMessage()}") from error


def _resolve_dependencies(
    warehouse: Warehouse, entities: Sequence[EntitySpec]
) -> dict[str, list[str]]:
    """Map each ``dataflow_id`` to the dataflow that writes its input, if any. Keys are in topological order."""
    writer_by_table: dict[str, str] = {}
    for spec in entities:
        refuse_problems(spec, INGEST_BLOCKING_PROBLEMS)
        for table in spec.written_tables:
            table_id = warehouse.identifier(table)
            if table_id in writer_by_table:
                raise SpecError(
                    f"table {table} is written by both {writer_by_table[table_id]} and {spec.dataflow_id}"
                )
            writer_by_table[table_id] = spec.dataflow_id

    dependencies = {}
    for spec in entities:
        upstream_id = spec.input_table and writer_by_table.get(
            warehouse.identifier(spec.input_table)
        )
        if spec.input_table and not upstream_id and not warehouse.has(spec.input_table):
            raise MissingTableError(
                f"table {spec.input_table}, the input of {spec.dataflow_id}, does not exist"
            )
        dependencies[spec.dataflow_id] = [upstream_id] if upstream_id else []
    try:
        return {
            dataflow_id: dependencies[dataflow_id]
            for dataflow_id in TopologicalSorter(dependencies).static_order()
        }
    except CycleError as error:
        raise SpecError(
            f"specs feed each other in a loop: {' -> '.join(error.args[1])}"
        ) from None
