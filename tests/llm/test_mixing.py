"""Tests for mixing sources into a time-varying curriculum."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline.errors import AssaylineError
from assayline.llm.mixing import (
    MixBudget,
    build_curriculum,
    assign_schedules_round_robin,
    assign_training_positions,
    word_count,
)
from assayline.llm.queries import source_mix
from assayline.operators import skew
from tests.llm.corpus import collect_column, make_documents_df, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    data_folder,
    frame,
    override_spark_conf,
)

DOC_SIZES_SCHEMA = "doc_id bigint, source string, words bigint"


def run_placement(spark, rows, schedules, **budget_kwargs):
    weights_df = frame(spark, "source string, weights array<double>", schedules.items())
    docs_df = with_conflicting_columns(frame(spark, DOC_SIZES_SCHEMA, rows))
    return assign_training_positions(
        docs_df, weights_df, F.col("words"), budget=MixBudget(**budget_kwargs)
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " a\tb\x0b\x0cc\r\n", "a\xa0b\u2003c"]
    assert collect_column(make_documents_df(spark, texts), word_count("text")) == [
        0,
        0,
        3,
        1,
    ]


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    sources = [
        *sorted(["Z", "a", "é", "", "src10", "src2", *map(str, range(300))]),
        None,
    ]
    sources_df = frame(
        spark, "source string", [(source,) for source in reversed(sources * 2)]
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        schedules_df = assign_schedules_round_robin(sources_df, [[5], [2], [1]])
        assert_same_rows(
            schedules_df,
            [(source, [[5.0, 2.0, 1.0][i % 3]]) for i, source in enumerate(sources)],
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 100, "b": 500, None: 1400, "c": 2000, "unscheduled": 400}
    rows = [
        (doc_id, source, 10)
        for source, size in sizes.items()
        for doc_id in range(size // 10)
    ]
    result_df = run_placement(
        spark, rows, {"a": [5], "b": [2, 0], None: [1], "c": [0, 2, 0]}
    )
    totals_df = result_df.groupBy("row.source", "source_size", "target").agg(
        F.sum(F.col("size") * F.size("positions"))
    )
    targets = {"a": 200, "b": 1000, None: 2700, "c": 2700, "unscheduled": 0}
    assert_same_rows(
        totals_df,
        [
            (source, sizes[source], float(target), target)
            for source, target in targets.items()
        ],
    )


def test_each_training_quarter_follows_schedules(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, source, rng.randint(5, 15))
        for source in ("fading", "late")
        for doc_id in range(2000)
    ]
    curriculum = build_curriculum(
        run_placement(spark, rows, {"fading": [2, 0], "late": [0, 0, 4]})
    ).collect()
    positions = [row.position for row in curriculum]
    token_shares = Counter()
    for row in curriculum:
        token_shares[row.source, int(row.position * 4)] += row.words / (
            0.75 * sum(size for *_, size in rows)
        )
    # Expected shares are the integrals of the schedules over each quarter.
    expected = {
        "fading": [7 / 16, 5 / 16, 3 / 16, 1 / 16],
        "late": [0, 0, 1 / 4, 3 / 4],
    }
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] <= 1
    for source, shares in expected.items():
        assert [token_shares[source, quarter] for quarter in range(4)] == pytest.approx(
            shares, abs=0.001
        )
    assert set(Counter((row.source, row.doc_id) for row in curriculum).values()) == {
        1,
        2,
    }


def test_edge_case_positions_do_not_depend_on_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice("aab"), rng.choice([None, -1, 0, 3, 40, 900]))
        for doc_id in range(200)
    ]
    rows += (
        [(None, "a", 7)] * 3
        + [(1, "b", 20)] * 30
        + [(2, "empty", 0), (3, "huge", 10**6)]
    )
    schedules = {"a": [1], "b": [1, 3], "empty": [1], "huge": [1]}
    baseline = run_placement(spark, rows, schedules, share=0.02).collect()
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert_same_rows(
            run_placement(spark, rows[::-1], schedules, share=0.02), baseline
        )
    assert len(baseline) == len(rows) and not any(
        row.positions for row in baseline if row.size in (0, 10**6)
    )
    assert build_curriculum(run_placement(spark, [], schedules)).isEmpty()


def test_skewed_source_is_spread_across_partitions_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = [(doc_id, "hot" if doc_id % 4 else "cold", 5) for doc_id in range(20_000)]
    with override_spark_conf(
        spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        partition_counts_df = (
            run_placement(spark, rows, {"hot": [1], "cold": [1]})
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(count for _, count in partition_counts_df.collect()) < len(rows) / 10


@pytest.mark.parametrize("weights", [None, [], [1, -1], [None], [float("nan")]])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(AssaylineError, match="source a needs"):
        run_placement(spark, [(1, "a", 1)], {"a": weights})


def test_source_mix_meets_per_source_targets(spark):
    mix_df = source_mix(spark, data_folder("sf0.1")).cache()
    source_totals = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        1.5 * sum(row.source_size for row in source_totals)
    )
    assert all(
        row.taken == pytest.approx(row.target, rel=0.005) for row in source_totals
    )
    assert mix_df.filter("taken > 2 * size OR target > 2 * source_size").isEmpty()
