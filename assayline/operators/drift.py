"""Detect schema drift between the columns selected by contracts and the live source schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions import spec_fields
from assayline.functions.expressions import is_true, null_to_empty_array
from assayline.operators import descriptions
from assayline.operators.skew import lookup_join
from assayline.operators.spec_reports import (
    filter_active_specs,
    with_version_compatibility,
)

DEFAULT_POLICY = "warn"
HALTING_POLICY = "fail"
MAX_RENAME_DISTANCE = 3


def column_drift(selected_columns: Column, live_columns: Column) -> dict[str, Column]:
    """Return ``missing_columns`` (in contract order, with duplicates) and ``added_columns`` (distinct, sorted).

    Names must match exactly. Both results are null when ``live_columns`` is null, so that an unknown
    schema is not reported as missing every column.
    """
    contract_columns = null_to_empty_array(selected_columns)
    missing = F.filter(
        contract_columns, lambda name: ~is_true(F.array_contains(live_columns, name))
    )
    return {
        "missing_columns": F.when(live_columns.isNotNull(), missing),
        "added_columns": F.sort_array(F.array_except(live_columns, contract_columns)),
    }


def with_drift(specs: DataFrame, describes: DataFrame) -> DataFrame:
    """Add each spec's drift against its live schema description, and a ``describable`` flag."""
    live_schemas_df = descriptions.get_live_descriptions(
        describes, descriptions.NAME_ATTRIBUTES
    ).select(*descriptions.OBJECT_KEY, F.col("fields.name").alias("live_columns"))
    keyed_specs_df = specs.withColumns(
        {
            "connection_name": spec_fields.connection(),
            "object_name": spec_fields.described_object(),
        }
    )
    joined_df = lookup_join(
        keyed_specs_df, live_schemas_df, descriptions.OBJECT_KEY
    ).withColumn("describable", F.col("object_name").isNotNull())
    return joined_df.withColumns(
        column_drift(F.col("select_columns"), F.col("live_columns"))
    )


def build_drift_findings(
    specs: DataFrame, describes: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return ``source``, ``entity``, ``policy`` and ``verdict`` for each active spec, plus its drift if checked.

    If a source has several rows in ``policies``, the lexicographically smallest non-empty policy is used.
    """
    source_policies_df = (
        policies.filter(F.col("drift_policy") != "")
        .groupBy(F.col("source").alias("dataflow_group"))
        .agg(F.min("drift_policy").alias("policy"))
    )
    drift_df = lookup_join(
        with_drift(with_version_compatibility(specs), describes),
        source_policies_df,
        "dataflow_group",
    )
    missing, added = [
        F.when(~F.col("group_blocked"), F.col(name))
        for name in ("missing_columns", "added_columns")
    ]
    verdict = (
        F.when(F.col("group_blocked"), "blocked")
        .when(~F.col("describable"), "not_describable")
        .when(missing.isNull(), "skipped")
        .when(F.size(missing) > 0, "missing")
        .when(F.size(added) > 0, "added")
        .otherwise("ok")
    )
    return drift_df.select(
        F.col("dataflow_group").alias("source"),
        "entity",
        verdict.alias("verdict"),
        F.array_size(missing).cast("bigint").alias("missing_count"),
        F.array_size(added).cast("bigint").alias("added_count"),
        F.coalesce("policy", F.lit(DEFAULT_POLICY)).alias("policy"),
        missing.alias("missing_columns"),
        added.alias("added_columns"),
    )


def halts_source() -> Column:
    """Return a predicate for findings that must halt their source. Added columns and unknown schemas never do."""
    return (F.col("policy") == HALTING_POLICY) & (F.col("verdict") == "missing")


def build_drift_verdicts(findings: DataFrame) -> DataFrame:
    """Drop the findings' column lists and add ``source_halts``, which is true on every row of a halted source."""
    halt_flags_df = findings.groupBy("source").agg(
        F.bool_or(halts_source()).alias("source_halts")
    )
    return lookup_join(
        findings.drop("missing_columns", "added_columns"), halt_flags_df, "source"
    )


def build_drift_events(findings: DataFrame) -> DataFrame:
    """Explode each finding into one row per missing or added column."""
    columns_by_kind = F.create_map(
        F.lit("missing"), "missing_columns", F.lit("added"), "added_columns"
    )
    exploded_df = findings.select(
        "source",
        "entity",
        "policy",
        F.explode(columns_by_kind).alias("kind", "columns"),
    )
    return exploded_df.select(
        "source", "entity", "kind", F.explode("columns").alias("column_name"), "policy"
    )


def detect_table_drift(
    specs: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the schema drift of each active spec whose input table is in ``columns_by_table``."""
    schemas = F.map_from_arrays(
        F.lit(list(columns_by_table)),
        F.lit([list(c) for c in columns_by_table.values()]),
    )
    active_specs_df = filter_active_specs(specs).withColumn(
        "input_table", spec_fields.input_table()
    )
    return (
        active_specs_df.filter(F.col("input_table").isin(list(columns_by_table)))
        .withColumns(
            column_drift(F.col("select_columns"), schemas[F.col("input_table")])
        )
        .select("dataflow_id", "input_table", "missing_columns", "added_columns")
    )


def find_impacted_columns(specs: DataFrame, describes: DataFrame) -> DataFrame:
    """Report the silver columns, key, cursor and clustering that depend on each missing contract column."""
    drift_df = with_drift(filter_active_specs(specs), describes)
    has_missing = F.size("missing_columns") > 0
    parsed_df = drift_df.withColumns(
        {
            "rules": F.when(has_missing, spec_fields.column_names()),
            "keys": F.when(has_missing, spec_fields.key_pairs()),
        }
    )
    column = F.col("column_name")
    target_columns = F.filter("rules", lambda rule: rule["name"] == column)["target"]
    return parsed_df.withColumn(
        "column_name", F.explode(F.array_distinct("missing_columns"))
    ).select(
        "dataflow_id",
        "column_name",
        null_to_empty_array(
            F.sort_array(F.array_distinct(F.array_compact(target_columns)))
        ).alias("silver_columns"),
        is_true(F.array_contains("keys.source", column)).alias("breaks_key"),
        is_true(spec_fields.source_detail("cursor_column") == column).alias(
            "breaks_cursor"
        ),
        is_true(F.array_contains("cluster_by", column)).alias("breaks_clustering"),
    )


def find_rename_candidates(
    specs: DataFrame, describes: DataFrame, max_distance: int = MAX_RENAME_DISTANCE
) -> DataFrame:
    """Match each missing contract column to the same entity's closest added column by Levenshtein distance.

    Case and underscores are ignored. Matching happens within each spec's row, so it needs no shuffle.
    """

    def normalize_name(name: Column) -> Column:
        return F.replace(F.lower(name), F.lit("_"))

    def score_candidate(candidate: Column) -> Column:
        distance = F.levenshtein(
            normalize_name(F.col("missing_column")), normalize_name(candidate)
        )
        return F.struct(
            distance.alias("edit_distance"), candidate.alias("candidate_column")
        )

    missing_df = with_drift(filter_active_specs(specs), describes).select(
        "dataflow_id",
        "added_columns",
        F.explode(F.array_distinct("missing_columns")).alias("missing_column"),
    )
    candidates = F.filter(
        F.transform("added_columns", score_candidate),
        lambda candidate: candidate["edit_distance"] <= max_distance,
    )
    return missing_df.withColumn("best", F.array_min(candidates)).select(
        "dataflow_id", "missing_column", "best.candidate_column", "best.edit_distance"
    )
