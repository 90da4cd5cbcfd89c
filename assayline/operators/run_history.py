"""Reports over the run log, the reconciliation runs and the watermarks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions import spec_fields
from assayline.functions.expressions import is_true, timestamp_ntz_literal, total
from assayline.functions.watermark_text import stored_time
from assayline.operators.skew import lookup_join, union_by_name, with_previous
from assayline.operators.spec_reports import filter_active_specs

ENTITY_KEY_COLUMNS = ["source", "entity"]
STALE_AFTER = timedelta(hours=48)


def correlate_runs(ingestion_runs: DataFrame, recon_runs: DataFrame) -> DataFrame:
    """Summarize ingestion and reconciliation results for each run ID in either table, deduplicating retries."""
    latest_attempts = ingestion_runs.groupBy("run_id", *ENTITY_KEY_COLUMNS).agg(
        F.min(
            F.struct(
                _descending_time_key("started_at"),
                _descending_time_key("finished_at"),
                "state",
                F.col("bronze_count").isNull().alias("uncounted"),
                F.bitwise_not("bronze_count").alias("largest_first"),
                "bronze_count",
            )
        ).alias("attempt")
    )
    latest_recons = recon_runs.groupBy("run_id", "recon_id").agg(
        F.min(F.struct(_descending_time_key("started_at"), "status")).alias("recon")
    )
    return (
        union_by_name(
            latest_attempts.select("run_id", "attempt"),
            latest_recons.select("run_id", "recon"),
        )
        .groupBy("run_id")
        .agg(
            F.count("attempt").alias("entity_count"),
            F.count_if(F.col("attempt.state") == "failed").alias("failed_entities"),
            total("attempt.bronze_count").alias("bronze_rows"),
            F.count("recon").alias("recon_count"),
            F.min("recon")["status"].alias("recon_status"),
        )
    )


def compute_entity_health(specs: DataFrame, ingestion_runs: DataFrame) -> DataFrame:
    """Return attempt counts, latest state and failures since the last success for each active entity."""
    attempts = ingestion_runs.groupBy(*ENTITY_KEY_COLUMNS, "started_at").agg(
        F.bool_and(F.col("state") == "succeeded").alias("succeeded")
    )
    history = attempts.groupBy(ENTITY_KEY_COLUMNS).agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("succeeded")).alias("failed_attempts"),
        F.max(F.when(F.col("succeeded"), F.col("started_at"))).alias("last_success_at"),
    )
    failures = lookup_join(
        attempts.filter("NOT succeeded"),
        history.select(*ENTITY_KEY_COLUMNS, "last_success_at"),
        ENTITY_KEY_COLUMNS,
    )
    unresolved_failures = failures.filter(
        ~is_true(F.col("started_at") < F.col("last_success_at"))
    )
    history_aggs = [
        F.max(name).alias(name)
        for name in ("attempts", "failed_attempts", "last_success_at")
    ]
    totals = (
        union_by_name(
            history,
            unresolved_failures.select(
                *ENTITY_KEY_COLUMNS, F.lit(1).alias("failure_streak")
            ),
        )
        .groupBy(ENTITY_KEY_COLUMNS)
        .agg(*history_aggs, total("failure_streak").alias("failure_streak"))
    )
    last_state = (
        F.when(F.col("attempts") == 0, "never_run")
        .when(F.col("failure_streak") > 0, "failed")
        .otherwise("succeeded")
    )
    health = lookup_join(
        _select_active_entities(specs), totals, ENTITY_KEY_COLUMNS
    ).fillna(0, ["attempts", "failed_attempts", "failure_streak"])
    return health.select(
        *ENTITY_KEY_COLUMNS,
        "attempts",
        "failed_attempts",
        last_state.alias("last_state"),
        "last_success_at",
        "failure_streak",
    )


def get_runs_with_counts(ingestion_runs: DataFrame) -> DataFrame:
    """Return one row per successful attempt with a bronze count, with the preceding one in ``previous``."""
    run_counts = (
        ingestion_runs.filter(
            (F.col("state") == "succeeded") & F.col("bronze_count").isNotNull()
        )
        .groupBy(*ENTITY_KEY_COLUMNS, "started_at")
        .agg(
            F.max("bronze_count").alias("bronze_count"),
            F.max("silver_count").alias("silver_count"),
        )
    )
    return with_previous(
        run_counts,
        ENTITY_KEY_COLUMNS,
        "started_at",
        F.struct("started_at", "bronze_count", "silver_count"),
    )


def compute_row_count_deltas(ingestion_runs: DataFrame) -> DataFrame:
    """Convert the logged row counts to per-run deltas, setting ``shrank`` when either count decreased."""
    bronze_change = F.col("bronze_count") - F.col("previous.bronze_count")
    silver_change = F.col("silver_count") - F.col("previous.silver_count")
    return get_runs_with_counts(ingestion_runs).select(
        *ENTITY_KEY_COLUMNS,
        "started_at",
        "bronze_count",
        "silver_count",
        bronze_change.alias("bronze_change"),
        silver_change.alias("silver_change"),
        F.try_divide("silver_count", "bronze_count").alias("kept_share"),
        is_true((bronze_change < 0) | (silver_change < 0)).alias("shrank"),
    )


def validate_watermarks(
    specs: DataFrame,
    watermarks: DataFrame,
    now: datetime,
    max_age: timedelta = STALE_AFTER,
) -> DataFrame:
    """Check whether each active entity with a cursor column can safely resume from its watermark."""
    entities = _select_active_entities(
        specs, spec_fields.source_detail("cursor_column").alias("wanted_cursor")
    )
    parsed_watermarks = watermarks.select(
        *ENTITY_KEY_COLUMNS,
        "cursor_column",
        stored_time(F.col("last_value")).alias("marked_at"),
    )
    watermark_ts = F.col("marked_at")
    status = (
        F.when(F.col("cursor_column").isNull(), "no_watermark")
        .when(F.col("cursor_column") != F.col("wanted_cursor"), "cursor_changed")
        .when(watermark_ts.isNull(), "not_a_time")
        .when(watermark_ts > timestamp_ntz_literal(now), "future")
        .when(watermark_ts < timestamp_ntz_literal(now - max_age), "stale")
        .otherwise("fresh")
    )
    joined = lookup_join(
        entities.dropna(subset="wanted_cursor"), parsed_watermarks, ENTITY_KEY_COLUMNS
    )
    return joined.select(*ENTITY_KEY_COLUMNS, "marked_at", status.alias("verdict"))


def to_epoch_micros(time_col: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, independent of the session time zone."""
    since_epoch = (
        F.col(time_col) if isinstance(time_col, str) else time_col
    ) - timestamp_ntz_literal(datetime(1970, 1, 1))
    return (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def _descending_time_key(time_col: str) -> Column:
    return (-to_epoch_micros(time_col)).alias(f"{time_col}_order")


def _select_active_entities(specs: DataFrame, *extra_cols: Column) -> DataFrame:
    return filter_active_specs(specs).select(
        F.col("dataflow_group").alias("source"), "entity", *extra_cols
    )
