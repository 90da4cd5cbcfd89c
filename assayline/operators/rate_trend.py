"""Compute match rate trends for each entity across reconciliation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.expressions import is_true
from assayline.operators.quantiles import weighted_quantiles
from assayline.operators.skew import broadcast_if_small, lookup_join, union_by_name
from assayline.runtime import truncate_lineage

METRICS = ["key_match_rate", "row_match_rate", "attr_match_rate"]
RATE_DROP_THRESHOLD = 0.01

# Maximum number of results for one source and entity to process in a single task.
SHORT_HISTORY_THRESHOLD = 4096


def compute_rate_trends(
    results: DataFrame,
    runs: DataFrame,
    specs: DataFrame,
    fall: float = RATE_DROP_THRESHOLD,
) -> DataFrame:
    """Return the latest rate, previous rate and median of all earlier rates per source, entity and metric.

    ``fell`` is true when the latest rate is more than ``fall`` below that median. Each result is assigned
    to the first source, in sort order, among the runs with its ``recon_id``, and is excluded if there is
    none. Null and non-finite rates are ignored. If several rates share a timestamp, the minimum is used.
    """
    spec_groups = specs.select(F.col("dataflow_id").alias("spec_id"), "dataflow_group")
    sources_by_recon = lookup_join(
        runs.select("recon_id", "spec_id"), spec_groups, "spec_id", "inner"
    ).groupBy("recon_id")
    rates_df = lookup_join(
        results,
        sources_by_recon.agg(F.min("dataflow_group").alias("source")),
        "recon_id",
        "inner",
    )
    finite_rates = [
        F.when(F.abs(name) < float("inf"), F.col(name)).alias(name) for name in METRICS
    ]
    rates_df = truncate_lineage(
        rates_df.select(
            F.struct("source", "entity").alias("history"), "created_at", *finite_rates
        )
    )
    series_df = truncate_lineage(_build_metric_series(rates_df))
    latest_df = series_df.groupBy("group").agg(
        F.max("created_at").alias("latest_at"),
        F.max_by("value", "created_at").alias("latest_rate"),
        (F.count("*") - 1).alias("earlier_points"),
        F.max_by("value", F.when(F.col("is_earlier"), F.col("created_at"))).alias(
            "previous_rate"
        ),
    )
    earlier_df = series_df.filter("is_earlier").select(
        "group", "value", F.lit(1).alias("weight")
    )
    baselines_df = weighted_quantiles(earlier_df, [0.5]).select(
        "group", F.col("quantiles")[0].alias("baseline_rate")
    )
    trends_df = latest_df.join(baselines_df, "group", "left")
    has_rate_drop = is_true(F.col("baseline_rate") - F.col("latest_rate") > fall)
    return trends_df.select(
        "group.*", *trends_df.columns[1:], has_rate_drop.alias("fell")
    )


def _build_metric_series(rates_df: DataFrame) -> DataFrame:
    """Return the minimum ``value`` per ``group`` and timestamp, flagging all but the latest as ``is_earlier``.

    A group is one metric of a ``history`` (a source and entity). Metrics are unpivoted only after the
    shuffles. A short history is shuffled once into a single partition, so later aggregations reduce it
    before they shuffle. A long history is distributed across tasks and joined to its latest timestamps.
    """
    history_counts = rates_df.groupBy("history").count()
    long_histories = _broadcast_histories_if_small(
        history_counts.filter(F.col("count") > SHORT_HISTORY_THRESHOLD).select(
            "history"
        )
    )
    short_history_df = rates_df.join(
        long_histories, "history", "left_anti"
    ).repartition("history")
    long_history_df = rates_df.join(long_histories, "history", "left_semi")

    latest_at_exprs = {
        f"{name}_at": F.max(F.when(F.isnotnull(name), F.col("created_at")))
        for name in METRICS
    }
    long_latest_df = _broadcast_histories_if_small(
        long_history_df.groupBy("history").agg(
            *[expr.alias(name) for name, expr in latest_at_exprs.items()]
        )
    )
    with_latest_df = union_by_name(
        _min_rates_per_timestamp(short_history_df).withColumns(
            {
                name: expr.over(Window.partitionBy("history"))
                for name, expr in latest_at_exprs.items()
            }
        ),
        _min_rates_per_timestamp(long_history_df).join(long_latest_df, "history"),
    )
    metric_structs = [
        f"struct('{name}' AS metric, {name} AS value, {name}_at AS latest_at)"
        for name in METRICS
    ]
    is_earlier = (F.col("created_at") < F.col("latest_at")).alias("is_earlier")
    return (
        with_latest_df.selectExpr(
            "history.*", "created_at", f"inline(array({', '.join(metric_structs)}))"
        )
        .filter(F.isnotnull("value"))
        .select(
            F.struct("source", "entity", "metric").alias("group"),
            "created_at",
            "value",
            is_earlier,
        )
    )


def _min_rates_per_timestamp(rates_df: DataFrame) -> DataFrame:
    return rates_df.groupBy("history", "created_at").agg(
        *[F.min(name).alias(name) for name in METRICS]
    )


def _broadcast_histories_if_small(histories_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        truncate_lineage(histories_df), F.octet_length(F.to_json(F.struct("*")))
    )
