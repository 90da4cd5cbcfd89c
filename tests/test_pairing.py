"""Check every pairing strategy against a brute-force Python reference."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline import ColumnRule, Comparison, KeyPair
from assayline.operators.map_entries import entry_mismatches
from assayline.operators.pairing.close_pairs import count_close_pairs
from assayline.operators.pairing.crowded_keys import repeated
from assayline.operators.pairing.key_load import JoinThresholds
from assayline.operators.value_differences import top_differences
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    executed_plan,
    frame,
    override_spark_conf,
)

SCHEMA = "k int, team string, word string, tags array<int>, price double, weight double"
KEY = [KeyPair("k", "k")]
RULES = [
    ColumnRule("word", "word", normalize="lower(value)"),
    ColumnRule("tags", "tags"),
    ColumnRule("price", "price", tolerance=0.01),
    ColumnRule("weight", "weight", tolerance=0.5),
]
# Plan name -> (thresholds that force it on small tables, expects count-based pairing, expects key salting).
PLANS = {
    "joined": (JoinThresholds(), False, False),
    "salted": (JoinThresholds(hot_rows=1, probe_share=1), False, True),
    "mixed": (
        JoinThresholds(hot_rows=1, pairs_per_row=20, pairs_per_key=0, probe_share=1),
        True,
        True,
    ),
    "counted": (
        JoinThresholds(
            pairs_per_row=0, pairs_per_key=0, broadcast_keys=0, probe_share=1
        ),
        True,
        False,
    ),
}


def random_rows(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, 1, 1, 2, None, 100 + seed, rng.randrange(3, 30)]),
            rng.choice(["red", "blue", None]),
            rng.choice(["a", "A", "b", "", None]),
            rng.choice([[1], [1], [1], [], [None], None]),
            rng.choice(
                [None, 0.0, 0.01, 1.0, 1.005, 1.01, 1.02, -0.01, math.nan, math.inf]
            ),
            rng.randrange(12) / 8,
        )
        for _ in range(count)
    ]


def mismatch_flags(source, target):
    def lower(word):
        return word and word.lower()

    def exceeds_tolerance(index, tolerance):
        return not abs((source[index] or 0.0) - (target[index] or 0.0)) <= tolerance

    return [
        lower(source[2]) != lower(target[2]),
        source[3] != target[3],
        exceeds_tolerance(4, 0.01),
        exceeds_tolerance(5, 0.5),
    ]


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return (
        str(value)
        .replace("None", "null")
        .replace("nan", "NaN")
        .replace("inf", "Infinity")
    )


BRONZE = random_rows(1, 240)
SILVER = random_rows(2, 200)
PAIRS = [
    (s, t, mismatch_flags(s, t))
    for s in BRONZE
    for t in SILVER
    if s[0] is not None and s[0] == t[0]
]
DIFFERENCES = Counter(
    (str(s[0]), rule.target, as_text(s[2 + index]), as_text(t[2 + index]))
    for s, t, flags in PAIRS
    for index, rule in enumerate(RULES)
    if flags[index]
)


def count_pairs_and_mismatches(pairs):
    return (
        len(pairs),
        sum(any(flags) for *_, flags in pairs),
        [sum(flags[i] for *_, flags in pairs) for i in range(4)],
    )


@pytest.fixture(scope="module", params=PLANS)
def comparison(spark, request):
    input_dfs = frame(spark, SCHEMA, BRONZE), frame(spark, SCHEMA, SILVER)
    thresholds, expect_counting, expect_salting = PLANS[request.param]
    result = Comparison(*input_dfs, KEY, RULES, carry=["team"], limits=thresholds)
    assert (
        result.split.crowded is not None,
        result.split.ordinary.blocks is not None,
    ) == (expect_counting, expect_salting)
    return result


def test_summary(comparison):
    summary = comparison.summary().select(
        "source_count", "target_count", "pairs", "differing_pairs", "mismatches"
    )
    assert_same_rows(
        summary, [(len(BRONZE), len(SILVER), *count_pairs_and_mismatches(PAIRS))]
    )


def test_breakdown(comparison):
    silver_keys = {row[0] for row in SILVER} - {None}
    expected = [
        (
            team,
            sum(row[1] == team for row in BRONZE),
            sum(row[1] == team and row[0] not in silver_keys for row in BRONZE),
            *count_pairs_and_mismatches([pair for pair in PAIRS if pair[0][1] == team]),
        )
        for team in ("red", "blue", None)
    ]
    actual_df = comparison.breakdown(["team"]).drop(
        "key_match_rate", "row_match_rate", "attr_match_rate"
    )
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        comparison.pair_counts(["team"]), [(row[0], *row[3:5]) for row in expected]
    )


@pytest.mark.parametrize("limit", [3, 1000])
def test_samples_are_distinct_differing_pairs(comparison, limit):
    summary, samples = comparison.report(limit)
    sample_counts = Counter(map(tuple, samples.collect()))
    assert (
        summary.pairs,
        summary.differing_pairs,
        summary.mismatches,
    ) == count_pairs_and_mismatches(PAIRS)
    assert sample_counts <= DIFFERENCES
    assert Counter(row[1] for row in sample_counts.elements()) == {
        rule.target: limit for rule in RULES
    }


def test_pairs_can_be_filtered_to_mismatches(comparison):
    pairs_df = comparison.pairs(
        [comparison.key, "team", *comparison.flags], where=comparison.differs
    )
    assert_same_rows(
        pairs_df, [(s[0], s[1], *flags) for s, _, flags in PAIRS if any(flags)]
    )


def test_diff_relation_returns_all_pairs_with_flags_and_values(comparison):
    def build_diff_values(source, target, flags):
        return [
            cell
            for flag, *values in zip(flags, source[2:], target[2:])
            for cell in (flag, *map(as_text, values))
        ]

    assert_same_rows(
        comparison.diff_relation("k"),
        [(pair[0][0], *build_diff_values(*pair)) for pair in PAIRS],
    )


def test_top_differences_are_ranked_by_frequency(comparison):
    counts = Counter(diff[1:] for diff in DIFFERENCES.elements())

    def sort_key(combination):
        return -counts[combination], *[
            (value is not None, value or "") for value in combination[1:]
        ]

    expected = [
        (rule.target, rank, *combination[1:], counts[combination])
        for rule in RULES
        for rank, combination in zip(
            (1, 2),
            sorted((diff for diff in counts if diff[0] == rule.target), key=sort_key),
        )
    ]
    assert_same_rows(top_differences(comparison, 2), expected)


def test_single_mismatch_in_hot_key_is_sampled(spark):
    bronze = frame(
        spark,
        "k int, v double",
        [(1, 0.5 + step / 1000) for step in range(200)] + [(1, 0.0)],
    )
    silver = frame(
        spark,
        "k int, v double",
        [(1, 0.5 + step / 1000) for step in range(200)] + [(1, 1.25)],
    )
    comparison = Comparison(
        bronze,
        silver,
        KEY,
        [ColumnRule("v", "v", tolerance=1)],
        limits=PLANS["counted"][0],
    )
    assert_same_rows(comparison.report()[1], [("1", "v", "0.0", "1.25")])


def test_hot_key_is_detected_and_counted_without_materializing_pairs(spark):
    num_rows, hot_rows = 300_000, 100_000
    skewed_df = spark.range(num_rows).selectExpr(
        f"if(id < {hot_rows}, -1, id) AS k", "id AS serial", "double(id) AS amount"
    )
    rules = [
        ColumnRule("serial", "serial"),
        ColumnRule("amount", "amount", tolerance=1),
    ]
    summary = Comparison(skewed_df, skewed_df, KEY, rules).summary().first()
    assert summary.pairs == hot_rows * hot_rows + num_rows - hot_rows
    assert summary.mismatches == [
        hot_rows * hot_rows - hot_rows,
        hot_rows * hot_rows - (3 * hot_rows - 2),
    ]


@pytest.mark.parametrize("hot_side", [0, 1], ids=["bronze", "silver"])
def test_hot_key_duplicates_on_one_side_are_distributed_across_partitions(
    spark, hot_side
):
    num_rows = 300_000
    input_dfs = [
        spark.range(0, num_rows, 1, 32).selectExpr(
            "id AS k", "'same' AS v", "0 AS team"
        )
    ] * 2
    input_dfs[hot_side] = input_dfs[hot_side].withColumn(
        "k", F.expr("if(k % 3 = 0, 0, k)")
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        comparison = Comparison(
            *input_dfs,
            KEY,
            [ColumnRule("v", "v")],
            carry=["team"],
            limits=JoinThresholds(hot_rows=1000),
        )
        partition_counts = (
            comparison.pairs([F.spark_partition_id().alias("task")])
            .groupBy("task")
            .count()
            .collect()
        )
        counts = (
            comparison.breakdown(["team"])
            .select("source_count", "unmatched_rows", "pairs")
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == num_rows
    assert max(row["count"] for row in partition_counts) < num_rows / 10
    assert counts == [(num_rows, hot_side * (num_rows // 3 - 1), num_rows)]


def test_small_batch_filters_silver_before_shuffle(spark):
    silver = spark.range(5000).selectExpr("id AS k", "id AS v")
    batch = frame(
        spark,
        "k bigint, v bigint, team int",
        [(1, 1, 0), (1, 2, 0), (-1, 0, 0), (None, 0, 0)],
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        comparison = Comparison(
            batch,
            silver,
            KEY,
            [ColumnRule("v", "v")],
            ["team"],
            JoinThresholds(broadcast_keys=10),
        )
        counts = comparison.breakdown(["team"]).select(
            "source_count", "unmatched_rows", "pairs", "differing_pairs"
        )
        assert "LeftSemi" in executed_plan(counts)
        assert counts.collect() == [(4, 2, 2, 1)]
        assert comparison.summary().first().target_count == 5000


@pytest.mark.parametrize("plan", ["joined", "salted", "counted"])
def test_map_entries_compare_like_columns(spark, plan):
    rng = random.Random(6)
    map_keys = ["a", "b", "never"]

    def random_map():
        keys = rng.sample(["a", "b", "unlisted"], rng.randrange(4))
        return rng.choice(
            [None, *[{key: rng.choice(["x", "x", "", None]) for key in keys}] * 4]
        )

    bronze, silver = [
        [(rng.choice([1, 1, 2, 3, None]), random_map()) for _ in range(40)]
        for _ in range(2)
    ]
    flags = [
        [
            (source or {}).get(map_key) != (target or {}).get(map_key)
            for map_key in map_keys
        ]
        for source_key, source in bronze
        for target_key, target in silver
        if source_key is not None and source_key == target_key
    ]
    rates = 1 - sum(map(any, flags)) / len(flags), 1 - sum(map(sum, flags)) / len(
        flags
    ) / len(map_keys)
    input_dfs = [
        frame(spark, "k int, m map<string,string>", rows) for rows in (bronze, silver)
    ]
    assert_same_rows(
        entry_mismatches(*input_dfs, KEY, KeyPair("m", "m"), map_keys, PLANS[plan][0]),
        [
            (map_key, sum(entry_flags), len(flags), *rates)
            for map_key, entry_flags in zip(map_keys, zip(*flags))
        ],
    )
    no_pairs_df = entry_mismatches(
        input_dfs[0],
        input_dfs[1].limit(0),
        KEY,
        KeyPair("m", "m"),
        map_keys,
        PLANS[plan][0],
    )
    assert_same_rows(no_pairs_df, [(map_key, 0, 0, 0.0, 0.0) for map_key in map_keys])


@pytest.mark.parametrize("tolerance", [0, 1e-9, 0.3, 1e300, -1])
def test_count_close_pairs_handles_extreme_doubles(spark, tolerance):
    rng = random.Random(3)
    values = [
        0.0,
        -0.0,
        5e-324,
        1e-9,
        -1e-9,
        0.1,
        0.4,
        1e16,
        1e16 + 2,
        1.7e308,
        -1.7e308,
        1e300,
        math.nan,
        math.inf,
    ]
    values += [rng.gauss(0, 1) for _ in range(150)]
    points = frame(
        spark, "g int, x double, copies bigint", [(0, value, 2) for value in values]
    )
    pair_count = (
        count_close_pairs(points, points, ["g"], [], {"x": tolerance})
        .first()
        .close_pairs
    )
    assert (pair_count or 0) == 4 * sum(
        abs(a - b) <= tolerance for a in values for b in values
    )


def test_repeated_expands_rows_to_exact_copy_count(spark):
    copy_counts = [(1, 1), (2, 1024), (3, 1025), (4, 2_100_000)]
    assert_same_rows(
        repeated(frame(spark, "k int, copies bigint", copy_counts))
        .groupBy("k")
        .agg(F.count("*")),
        copy_counts,
    )
