"""Test match rate trends over short and long histories."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from assayline.operators import rate_trend
from assayline.operators.rate_trend import (
    METRICS,
    SHORT_HISTORY_THRESHOLD,
    compute_rate_trends,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    frame,
    override_spark_conf,
    measure_shuffle_bytes,
)

SCHEMA = f"recon_id string, entity string, created_at timestamp_ntz, {', '.join(f'{name} double' for name in METRICS)}"
SOURCES = {"r1": "a", "r2": "b", "r3": None}
START = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def runs_and_specs(spark):
    runs = [
        ("r1", "b.x"),
        ("r1", "a.x"),
        ("r1", "a.x"),
        ("r2", "b.x"),
        ("r3", "c.x"),
        ("r4", None),
        (None, "a.x"),
    ]
    specs = [("a.x", "a"), ("b.x", "b"), ("b.x", "b"), ("c.x", None), (None, "d")]
    return (
        frame(spark, "recon_id string, spec_id string", runs),
        frame(spark, "dataflow_id string, dataflow_group string", specs),
    )


def reference_trends(results):
    groups = defaultdict(dict)
    for recon_id, entity, created_at, *rates in results:
        for metric, rate in zip(METRICS, rates):
            if recon_id in SOURCES and rate is not None and math.isfinite(rate):
                points = groups[SOURCES[recon_id], entity, metric]
                points[created_at] = min(rate, points.get(created_at, rate))
    for group, points in groups.items():
        *earlier, latest = sorted(point for point in points.items() if point[0]) or [
            (None, None)
        ]
        rates = [rate for _, rate in earlier]
        previous, baseline = (rates[-1], median_low(rates)) if rates else (None, None)
        yield *group, *latest, len(points) - 1, previous, baseline, bool(
            rates
        ) and baseline - latest[1] > 0.01


@pytest.mark.parametrize(
    "longest", [40, 3 * SHORT_HISTORY_THRESHOLD], ids=["short", "long"]
)
def test_trends_handle_nulls_duplicates_and_non_finite_rates(
    spark, runs_and_specs, longest
):
    rng = random.Random(7)

    def generate_history(recon_id, entity, num_rows):
        for _ in range(num_rows):
            created_at = (
                START + timedelta(minutes=rng.randrange(2 * num_rows))
                if rng.random() < 0.9
                else None
            )
            rates = [
                rng.choice([None, math.nan, math.inf, -math.inf, *[rng.random()] * 9])
                for _ in METRICS
            ]
            yield recon_id, entity, created_at, *rates

    results = [
        *generate_history("r1", "busy", longest),
        *generate_history("r3", None, longest),
    ]
    for recon_id in [*SOURCES, "r4", "unknown", None]:
        results += [
            row
            for num_rows in range(1, 7)
            for row in generate_history(recon_id, f"e{num_rows}", num_rows)
        ]
    results += [
        ("r1", "busy", datetime(2026, 1, 1), 0.1, None, math.nan),
        ("r1", "timeless", None, 1.0, 1.0, None),
    ]
    results += [("r2", "", START, None, math.nan, math.inf), *results[::5]]
    assert_same_rows(
        compute_rate_trends(frame(spark, SCHEMA, results), *runs_and_specs),
        reference_trends(results),
    )


def test_empty_input_returns_no_trends(spark, runs_and_specs):
    assert (
        compute_rate_trends(frame(spark, SCHEMA, []), *runs_and_specs).collect() == []
    )


def make_results_df(spark, entity_expr):
    rate_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000D AS {name}" for name in METRICS
    ]
    created_at_expr = (
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS created_at"
    )
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "'r1' AS recon_id",
        f"string({entity_expr}) AS entity",
        created_at_expr,
        *rate_exprs,
    )


def test_short_histories_are_not_reshuffled_per_metric_and_step(spark, runs_and_specs):
    results = make_results_df(spark, "id % 2000")
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        single_shuffle_bytes = measure_shuffle_bytes(
            spark,
            results.repartition("entity").write.format("noop").mode("overwrite").save,
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: compute_rate_trends(results, *runs_and_specs).collect()
            )
            < 3.5 * single_shuffle_bytes
        )


def test_long_history_is_distributed_across_partitions(spark):
    rates = make_results_df(spark, "if(id % 3 = 0, 0, id)").selectExpr(
        "struct('a' AS source, entity) AS history", "*"
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        points = rate_trend._build_metric_series(rates).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = [
            row["count"] for row in points.groupBy("task").count().collect()
        ]
    assert sum(partition_counts) == 180_000 and max(partition_counts) < 18_000
