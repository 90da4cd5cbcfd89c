"""Reports over the spec table: active entities, blocked sources and rules flattened from the JSON columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline import spec
from assayline.functions import spec_fields
from assayline.functions.expressions import is_true
from assayline.operators.skew import lookup_join


def filter_active_specs(specs: DataFrame) -> DataFrame:
    return specs.filter(F.col("is_active"))


def summarize_sources(specs: DataFrame) -> DataFrame:
    """Return each source's active entities, tombstoned dataflow IDs and entity counts by landing mode."""
    is_active = spec_fields.is_active()
    landing_counts = [
        F.count_if(is_active & (spec_fields.landing() == mode)).alias(f"{mode}_count")
        for mode in (spec.STREAM, spec.SNAPSHOT, spec.EXTERNAL)
    ]
    return specs.groupBy("dataflow_group").agg(
        F.sort_array(F.collect_list(F.when(is_active, F.col("entity")))).alias(
            "active_entities"
        ),
        F.sort_array(F.collect_list(F.when(~is_active, F.col("dataflow_id")))).alias(
            "tombstoned_ids"
        ),
        *landing_counts,
    )


def with_version_compatibility(specs: DataFrame) -> DataFrame:
    """Return active specs with ``too_new`` (needs a newer engine) and ``group_blocked`` (any spec in its source does)."""
    flagged = filter_active_specs(specs).withColumn(
        "too_new", spec_fields.needs_newer_engine()
    )
    blocked_groups = (
        flagged.filter("too_new")
        .select("dataflow_group", F.lit(True).alias("group_blocked"))
        .distinct()
    )
    return lookup_join(flagged, blocked_groups, "dataflow_group").withColumn(
        "group_blocked", is_true(F.col("group_blocked"))
    )


def explode_column_rules(specs: DataFrame) -> DataFrame:
    """Return one row per mapped column of each spec, with runtime defaults applied."""
    return _explode_with_position(specs, spec_fields.column_rules()).select(
        "dataflow_id",
        "position",
        F.col("element.name").alias("source_column"),
        F.col("element.target").alias("target_column"),
        F.col("element.type").alias("declared_type"),
        F.col("element.transform").alias("transform_sql"),
        F.col("element.compared").alias("compared"),
        F.col("element.normalize").alias("normalize_sql"),
        is_true(F.col("element.normalize").contains(spec.PLACEHOLDER)).alias(
            "normalize_applies"
        ),
        F.col("element.tolerance").alias("max_gap"),
    )


def explode_quality_rules(specs: DataFrame) -> DataFrame:
    """Return one row per effective data quality rule of each spec."""
    rules = F.inline(spec_fields.expectations()).alias(
        "rule_action", "rule_name", "predicate_sql"
    )
    return specs.select("dataflow_id", rules)


def explode_key_pairs(specs: DataFrame) -> DataFrame:
    """Return one row per business key column of each spec. Reconciliation joins on the first by default."""
    keys = specs.select("dataflow_id", spec_fields.key_pairs().alias("keys"))
    return _explode_with_position(
        keys, F.col("keys"), F.size("keys").alias("key_width")
    ).select(
        "dataflow_id",
        "position",
        F.col("element.source").alias("source_column"),
        F.col("element.target").alias("target_column"),
        "key_width",
        (F.col("position") == 1).alias("used_for_matching"),
    )


def find_spec_problems(specs: DataFrame) -> DataFrame:
    """Return one row per active spec and ``problem`` that would break its ingestion or reconciliation."""
    active_specs = filter_active_specs(specs)
    parsed = active_specs.withColumns(
        {"rules": spec_fields.column_names(), "keys": spec_fields.key_pairs()}
    )
    problems = spec_fields.validate_spec_row(
        F.col("rules"), F.col("keys"), spec_fields.quality_actions()
    )
    row_problems = parsed.select("dataflow_id", F.explode(problems).alias("problem"))

    targets = active_specs.select(
        "dataflow_id", spec_fields.target_detail("silver_table").alias("table")
    ).dropna()
    duplicate_targets = targets.groupBy("table").count().filter("count > 1")
    target_conflicts = lookup_join(
        targets, duplicate_targets, "table", "left_semi"
    ).select("dataflow_id", F.lit("shared_silver_table"))
    return row_problems.union(target_conflicts)


def _explode_with_position(
    specs: DataFrame, array_col: Column, *extra_cols: Column
) -> DataFrame:
    """Explode ``array_col`` into one row per ``element``, with a 1-based ``position``."""
    # With a non-outer explode, Spark would parse the JSON again just to check that the array is non-empty.
    exploded = specs.select(
        "dataflow_id",
        *extra_cols,
        F.posexplode_outer(array_col).alias("index", "element"),
    )
    return exploded.filter(F.col("index").isNotNull()).withColumn(
        "position", F.col("index") + 1
    )
