"""Reconciliation runs driven by the spec table."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.errors import MissingTableError, SpecError
from assayline.operators.skew import union_by_name
from assayline.plans.reconcile import compare_entity, reconcile_source, reconcile_specs
from assayline.queries.entities import INVOICE_LINE, RECON_ID, RUN_ID, read_table
from assayline.runtime import create_local_df, parallel_map, run_concurrently
from assayline.sources.control import ControlTables
from assayline.sources.spec_table import load_source
from assayline.sources.warehouse import Warehouse
from assayline.spec import SPEC_TABLE, ColumnRule, EntitySpec

log = logging.getLogger(__name__)

_ROUND_JPY_NORMALIZER = "if(upper(src.currency) = 'JPY', round(value), value)"
_IGNORE_RESELLERS_NORMALIZER = "if(src.channel = 'reseller', NULL, lower(value))"

LINE_WITH_CONTEXT_NORMALIZERS = replace(
    INVOICE_LINE,
    columns=[
        ColumnRule(
            "amount",
            "net_amount",
            "round(src.amount, 2)",
            normalize=_ROUND_JPY_NORMALIZER,
        ),
        ColumnRule("status", "line_status", normalize=_IGNORE_RESELLERS_NORMALIZER),
        ColumnRule("qty", "quantity"),
    ],
)


def reconcile_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every billing entity, and return the stored counts and key, row and attribute match rates."""
    warehouse = Warehouse.scratch(spark, data_dir)
    reconcile_source(warehouse, "billing", recon_id=RECON_ID)
    return warehouse.read("recon_entity_result").drop("created_at")


def reconcile_record_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile only the invoice lines, and return the stored samples of mismatched records."""
    warehouse = Warehouse.scratch(spark, data_dir)
    reconcile_source(warehouse, "billing", entity="invoice_line", recon_id=RECON_ID)
    return warehouse.read("recon_record_diff").drop("created_at")


def reconcile_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the whole ledger and, separately, its tax contacts; return each stored result with its run's status.

    Some ledger specs reference missing tables, so the full ledger run fails after writing partial results.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    control = ControlTables(warehouse)
    ledger, _ = run_concurrently(
        spark,
        lambda: load_source(warehouse.read(SPEC_TABLE), "ledger"),
        lambda: control.import_history(
            "recon_runs", read_table(spark, data_dir, "recon_runs")
        ),
    )

    def try_reconcile(
        recon_id: str, run_id: str | None = None, entity: str | None = None
    ) -> None:
        try:
            reconcile_specs(warehouse, ledger.required(entity), recon_id, run_id)
        except (MissingTableError, SpecError) as error:
            log.error("reconciliation %s failed: %s", recon_id, error)

    run_concurrently(
        spark,
        lambda: try_reconcile(RECON_ID, RUN_ID),
        lambda: try_reconcile("rec-2", entity="tax_contact"),
    )
    runs = control.read("recon_runs").filter(F.col("recon_id").isin(RECON_ID, "rec-2"))
    latest_runs = runs.groupBy("recon_id").agg(
        F.max_by(F.struct("run_id", "status"), "started_at").alias("run")
    )
    return latest_runs.join(control.read("recon_entity_result"), "recon_id").select(
        "recon_id",
        "run.*",
        "entity",
        "source_count",
        "key_match_rate",
        "row_match_rate",
    )


def reconcile_context_normalizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice lines with currency- and channel-specific normalizers, and count mismatches per column."""
    [summary] = reconcile_specs(
        Warehouse.scratch(spark, data_dir), [LINE_WITH_CONTEXT_NORMALIZERS], RECON_ID
    ).summaries
    rows = [
        {**summary, "column_name": name, "mismatches": count}
        for name, count in summary["mismatches"].items()
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, pairs bigint, mismatches bigint, row_match_rate double",
    )


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per billing entity and column, with and without the column's normalizer and tolerance."""
    warehouse = Warehouse.scratch(spark, data_dir)

    def count_mismatches(spec: EntitySpec) -> DataFrame:
        lenient_rules = [rule for rule in spec.columns if rule.compared]
        strict_rules = [
            replace(rule, normalize=None, tolerance=None) for rule in lenient_rules
        ]
        unique_rules = list(dict.fromkeys([*lenient_rules, *strict_rules]))
        counts = F.col("mismatches")
        count_structs = [
            F.struct(
                F.lit(rule.target),
                counts[unique_rules.index(rule)],
                counts[unique_rules.index(strict_rule)],
            )
            for rule, strict_rule in zip(lenient_rules, strict_rules)
        ]
        stats = F.array(*count_structs).cast(
            "array<struct<column_name: string, lenient: bigint, strict: bigint>>"
        )
        summary = compare_entity(
            warehouse, replace(spec, columns=unique_rules)
        ).summary()
        return summary.select("pairs", F.inline(stats)).select(
            F.lit(spec.entity).alias("entity"),
            "column_name",
            "pairs",
            F.col("lenient").alias("mismatches"),
            F.col("strict").alias("strict_mismatches"),
        )

    return union_by_name(
        *parallel_map(
            spark,
            count_mismatches,
            load_source(warehouse.read(SPEC_TABLE), "billing").required(),
        )
    )
