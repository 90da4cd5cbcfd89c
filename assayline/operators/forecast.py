"""Forecast row counts from each entity's history in the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import share
from assayline.operators.run_history import (
    ENTITY_KEY_COLUMNS,
    get_runs_with_counts,
    to_epoch_micros,
)

MIN_POINTS = 6
ANOMALY_THRESHOLD = 0.25


def forecast_latest_counts(ingestion_runs: DataFrame) -> DataFrame:
    """Return the latest bronze row count and its forecast for each entity with enough history.

    Assumes linear growth. Run logs also contain one-off drops and spikes, so the growth rate is fitted
    only on stable runs, whose relative count change is below ``ANOMALY_THRESHOLD``, and extrapolated
    from the most recent one. An entity with no stable runs falls back to all its historical runs.
    The latest count is held out and used only to evaluate the forecast.
    """
    row_count = F.col("bronze_count")
    started_at_micros = to_epoch_micros("started_at")
    deltas_df = get_runs_with_counts(ingestion_runs).select(
        *ENTITY_KEY_COLUMNS,
        "is_latest",
        F.struct(started_at_micros.alias("time"), "started_at", "bronze_count").alias(
            "point"
        ),
        (row_count.cast("decimal(20,0)") - F.col("previous.bronze_count")).alias(
            "gained"
        ),
        (started_at_micros - to_epoch_micros("previous.started_at")).alias("elapsed"),
    )
    is_historical = ~F.col("is_latest")
    is_stable = is_historical & (
        F.abs("gained") < ANOMALY_THRESHOLD * F.col("point.bronze_count")
    )
    trends = [
        F.when(
            F.bool_or(condition),
            F.struct(
                F.max(F.when(condition, F.col("point"))).alias("start"),
                share(
                    F.sum(F.when(condition, F.col("gained"))),
                    F.sum(F.when(condition, F.col("elapsed"))),
                ).alias("rate"),
            ),
        )
        for condition in (is_stable, is_historical)
    ]
    fitted_df = deltas_df.groupBy(ENTITY_KEY_COLUMNS).agg(
        F.count("*").alias("points"),
        F.max("point").alias("latest"),
        F.coalesce(*trends).alias("trend"),
    )

    growth = F.col("trend.rate") * (F.col("latest.time") - F.col("trend.start.time"))
    expected = F.greatest(F.col("trend.start.bronze_count") + growth, F.lit(0.0))
    actual = F.col("latest.bronze_count")
    return fitted_df.filter(F.col("points") >= MIN_POINTS).select(
        *ENTITY_KEY_COLUMNS,
        "latest.started_at",
        "latest.bronze_count",
        expected.alias("expected_count"),
        (
            F.abs(expected - actual) / F.greatest(actual, F.lit(1)) > ANOMALY_THRESHOLD
        ).alias("unusual"),
    )
