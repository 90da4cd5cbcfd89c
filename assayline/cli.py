"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame

from assayline.errors import AssaylineError
from assayline.operators.estimates import profile_columns
from assayline.operators.spec_inference import infer_spec
from assayline.plans.discovery import discover_schemas
from assayline.plans.drift_check import (
    DESCRIBES_TABLE,
    check_drift,
    halt_on_drift,
    raise_if_blocked,
)
from assayline.plans.ingest import (
    DEFAULT_ENV,
    IngestReport,
    QualityReport,
    dry_run,
    ingest_source,
)
from assayline.plans.reconcile import KEY_MODES, close_abandoned_runs, reconcile_source
from assayline.plans.replay import replay_entity
from assayline.plans.reports import (
    ENTITY_REPORTS,
    REPORTS,
    build_entity_report,
    build_warehouse_report,
)
from assayline.plans.run_log import DEFAULT_TRIGGER, log_source
from assayline.plans.workflow import run_workflow
from assayline.runtime import build_session
from assayline.sources.control import TABLES, ControlTables
from assayline.sources.feeds import LandingZone
from assayline.sources.spec_table import rules_as_json
from assayline.sources.table_folder import TableFolder
from assayline.sources.warehouse import SESSION_CATALOG, Warehouse
from assayline.spec import SPEC_TABLE

log = logging.getLogger("assayline")

PREVIEW_ROWS = 50

Outcome = dict[str, Any]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its result as JSON. The exit code is 1 if the job is rejected or fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(f"assayline {options.command}")
    inputs = TableFolder(spark, options.inputs) if options.inputs else None
    warehouse = Warehouse(
        spark,
        options.warehouse,
        options.database,
        inputs,
        options.catalog,
        options.control_schema,
    )
    try:
        outcome = options.job(warehouse, options)
    except AssaylineError as error:
        log.error("%s", error)
        return 1
    print(json.dumps({"job": options.command, **(outcome or {})}, default=str))
    return 0


def _run_workflow(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Check drift, ingest, reconcile and log one source under one run id."""
    landing_zone = LandingZone(options.landing_zone)
    report = run_workflow(
        warehouse,
        options.source,
        options.run_id,
        options.spec_table,
        options.env,
        landing_zone,
        options.trigger_type,
    )
    return {**_format_ingest_report(report.ingest), **asdict(report.reconciliation)}


def _run_drift_check(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Record schema drift, and fail if it halts a source or a requested source cannot be checked."""
    drift_df = check_drift(
        warehouse, options.source, options.run_id, options.spec_table
    )
    halt_on_drift(drift_df)
    if options.source:
        raise_if_blocked(drift_df)
    return {"verdicts": dict(drift_df.groupBy("verdict").count().collect())}


def _run_ingest(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Refresh a source's bronze and silver tables."""
    landing_zone = LandingZone(options.landing_zone)
    if options.dry_run:
        schemas = dry_run(warehouse, options.source, options.spec_table, landing_zone)
        return {
            "silver_schemas": {
                dataflow_id: schema and schema.toDDL()
                for dataflow_id, schema in schemas.items()
            }
        }
    report = ingest_source(
        warehouse,
        options.source,
        options.spec_table,
        options.env,
        landing_zone,
        options.full_refresh,
    )
    return _format_ingest_report(report)


def _run_reconcile(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Reconcile a source's silver tables against its bronze tables."""
    kwargs = {
        name: getattr(options, name)
        for name in ("entity", "recon_id", "run_id", "key_mode")
    }
    return asdict(
        reconcile_source(warehouse, options.source, options.spec_table, **kwargs)
    )


def _run_log(warehouse: Warehouse, options: Namespace) -> None:
    """Log a source's row counts and upsert its watermarks."""
    log_source(
        warehouse,
        options.source,
        options.run_id,
        options.spec_table,
        options.trigger_type,
    )


def _run_replay(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Merge the bronze rows changed since an entity's watermark into its silver table."""
    lookback = timedelta(hours=options.lookback_hours)
    return _format_quality_report(
        replay_entity(
            warehouse,
            options.source,
            options.entity,
            options.spec_table,
            options.env,
            lookback,
        )
    )


def _run_discover(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Export the schemas of described source objects as JSON."""
    describes_df = warehouse.read(DESCRIBES_TABLE)
    return {
        "objects": discover_schemas(
            describes_df, options.output, options.connection, options.object or ()
        ).count()
    }


def _run_profile(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Compute null counts and approximate distinct counts for every column of a table."""
    return {
        "columns": [
            row.asDict()
            for row in profile_columns(warehouse.read(options.table)).collect()
        ]
    }


def _run_suggest(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Infer a spec's JSON columns from existing bronze and silver tables."""
    draft = infer_spec(warehouse.read(options.bronze), warehouse.read(options.silver))
    return {
        **rules_as_json([draft.key], draft.columns, draft.drop_rules),
        "agreement": draft.agreement,
    }


def _run_report(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Report on the specs, schemas or run history of all sources."""
    return _output_rows(
        build_warehouse_report(warehouse, options.name, options.spec_table),
        options.output,
    )


def _run_explain(warehouse: Warehouse, options: Namespace) -> Outcome:
    """Diagnose differences between an entity's silver and bronze tables."""
    report_df = build_entity_report(
        warehouse, options.name, options.source, options.entity, options.spec_table
    )
    return _output_rows(report_df, options.output)


def _close_abandoned_runs(warehouse: Warehouse, _: Namespace) -> None:
    """Mark reconciliations that have been running for over a day as failed."""
    close_abandoned_runs(warehouse)


def _import_history(warehouse: Warehouse, options: Namespace) -> None:
    """Import historical rows from an external control table."""
    ControlTables(warehouse).import_history(options.into, warehouse.read(options.table))


def _compact_table(warehouse: Warehouse, options: Namespace) -> None:
    """Compact a table's small files. Run only while no job is appending to the table."""
    warehouse.compact(options.table)


def _list_unused_folders(warehouse: Warehouse, options: Namespace) -> Outcome:
    """List the folders that a table no longer references, for a retention job to delete."""
    return {"folders": warehouse.unused_folders(options.table)}


def _format_ingest_report(report: IngestReport) -> Outcome:
    entities = {
        dataflow_id: _format_quality_report(quality)
        for dataflow_id, quality in report.quality.items()
    }
    return {"ingested": entities, "tombstoned": report.specs.tombstoned}


def _format_quality_report(report: QualityReport) -> Outcome:
    failures = {
        f"{rule.action}.{rule.name}": row_count
        for rule, row_count in report.failures.items()
    }
    return {
        "rows_in": report.rows_in,
        "rows_kept": report.rows_kept,
        "failures": failures,
    }


def _output_rows(df: DataFrame, output_path: str | None) -> Outcome:
    if output_path:
        df.write.parquet(output_path)
        return {"output": output_path}
    preview = [row.asDict(recursive=True) for row in df.take(PREVIEW_ROWS)]
    total_rows = df.count() if len(preview) == PREVIEW_ROWS else len(preview)
    return {
        "rows": preview,
        "has_more": total_rows > len(preview),
        "total_rows": total_rows,
    }


def _build_parser() -> ArgumentParser:
    common, source, entity, run, env, zone, trigger, table = [
        ArgumentParser(add_help=False) for _ in range(8)
    ]
    common.add_argument(
        "--warehouse", required=True, help="folder under which tables are written"
    )
    common.add_argument(
        "--database", default="ctl", help="database of plain table names"
    )
    common.add_argument(
        "--catalog",
        default=SESSION_CATALOG,
        help="what three-part names call the session's catalog",
    )
    common.add_argument(
        "--control-schema",
        help="[catalog.]schema of the control tables; default: the database",
    )
    common.add_argument(
        "--inputs", help="folder of read-only tables stored as <name>.parquet"
    )
    common.add_argument("--spec-table", default=SPEC_TABLE, help="default: %(default)s")
    source.add_argument("--source", required=True, help="the dataflow_group to run")
    entity.add_argument(
        "--entity", required=True, help="an active entity of the source"
    )
    run.add_argument(
        "--run-id", required=True, help="ties together what the jobs of one run record"
    )
    env.add_argument(
        "--env",
        default=DEFAULT_ENV,
        help="recorded in the properties of written tables",
    )
    zone.add_argument(
        "--landing-zone", help="folder that relative feed paths start from"
    )
    trigger.add_argument(
        "--trigger-type",
        default=DEFAULT_TRIGGER,
        help="such as build, schedule or manual",
    )
    table.add_argument("--table", required=True, help="a plain or dotted table name")

    parser = ArgumentParser(
        prog="assayline", description="Spec-driven ingestion and reconciliation."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")

    def add_command(
        name: str, job: Callable[..., Outcome | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common, *parents], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("workflow", _run_workflow, source, run, env, zone, trigger)
    add_command("drift", _run_drift_check, run).add_argument(
        "--source", action="append", help="may be repeated; default: all"
    )
    ingest = add_command("ingest", _run_ingest, source, env, zone)
    ingest.add_argument(
        "--dry-run", action="store_true", help="check the specs' SQL and write nothing"
    )
    ingest.add_argument(
        "--full-refresh", action="store_true", help="land all files of the feeds anew"
    )
    reconcile = add_command("reconcile", _run_reconcile, source)
    reconcile.add_argument("--entity", help="default: all active entities")
    reconcile.add_argument("--recon-id", help="default: a new UUID")
    reconcile.add_argument("--run-id", help="default: the recon id")
    reconcile.add_argument(
        "--key-mode",
        choices=KEY_MODES,
        default="first",
        help="key columns to pair rows on",
    )
    add_command("log", _run_log, source, run, trigger)
    replay = add_command("replay", _run_replay, source, entity, env)
    replay.add_argument(
        "--lookback-hours",
        type=float,
        default=0,
        help="how far before a time watermark to start",
    )
    discover = add_command("discover", _run_discover)
    discover.add_argument(
        "--output", required=True, help="new folder for the JSON documents"
    )
    discover.add_argument("--connection", help="default: all")
    discover.add_argument(
        "--object", action="append", help="may be repeated; default: all"
    )
    add_command("profile", _run_profile, table)
    suggest = add_command("suggest", _run_suggest)
    suggest.add_argument("--bronze", required=True, help="the table that was landed")
    suggest.add_argument(
        "--silver", required=True, help="the table that an earlier job made from it"
    )
    _add_report_choices(
        add_command("report", _run_report),
        {name: report.purpose for name, report in REPORTS.items()},
    )
    explain = add_command("explain", _run_explain, source, entity)
    _add_report_choices(
        explain, {name: report.__doc__ for name, report in ENTITY_REPORTS.items()}
    )
    add_command("close-abandoned", _close_abandoned_runs)
    history = add_command("import-history", _import_history, table)
    history.add_argument(
        "--into", required=True, choices=TABLES, help="the control table to fill"
    )
    add_command("compact", _compact_table, table)
    add_command("unused-folders", _list_unused_folders, table)
    return parser


def _add_report_choices(
    parser: ArgumentParser, descriptions: Mapping[str, str]
) -> None:
    parser.add_argument(
        "name", choices=descriptions, metavar="name", help="one of the reports below"
    )
    parser.add_argument(
        "--output",
        help=f"new folder for all rows as Parquet; default: print {PREVIEW_ROWS} rows",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        [
            "reports:",
            *[
                f"  {name:22}{description}"
                for name, description in descriptions.items()
            ],
        ]
    )
