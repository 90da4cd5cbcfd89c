"""Tests for results and query plans with hot keys on both sides of a join."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from assayline import ColumnRule, Comparison, KeyPair
from assayline.functions.expressions import as_bigint, pair_count
from assayline.operators.causes import mismatches_by_version
from assayline.operators.gaps import gap_quantiles
from assayline.operators.quantiles import weighted_quantiles
from assayline.operators.risk import score_recent_pairs
from assayline.operators.skew import salted_block_join
from assayline.operators.spec_inference import infer_spec
from assayline.operators.value_differences import top_differences
from tests.support import LARGE_DATA_CONF, assert_same_rows, frame, override_spark_conf
from tests.test_pairing import BRONZE, KEY, PAIRS, PLANS, RULES, SCHEMA, SILVER


@pytest.fixture(scope="module")
def tables(spark):
    return frame(spark, SCHEMA, BRONZE), frame(spark, SCHEMA, SILVER)


@pytest.mark.parametrize("plan", PLANS)
def test_normalizers_can_reference_bronze_columns(tables, plan):
    rules = [
        ColumnRule(
            "word", "word", normalize="if(src.team = 'red', lower(value), value)"
        ),
        ColumnRule(
            "weight", "weight", normalize="if(TEAM IS NULL, 0, value)", tolerance=0.5
        ),
    ]

    def get_flags(source, target):
        words = [
            word.lower() if word and source[1] == "red" else word
            for word in (source[2], target[2])
        ]
        return (
            words[0] != words[1],
            source[1] is not None and abs(source[5] - target[5]) > 0.5,
        )

    expected = [get_flags(source, target) for source, target, _ in PAIRS]
    comparison = Comparison(*tables, KEY, rules, carry=["team"], limits=PLANS[plan][0])
    summary, samples = comparison.report(5)
    assert (summary.pairs, summary.mismatches) == (
        len(PAIRS),
        [sum(column) for column in zip(*expected)],
    )
    assert comparison.breakdown(["team"]).agg(F.sum("differing_pairs")).first()[
        0
    ] == sum(map(any, expected))
    assert_same_rows(comparison.pairs(comparison.flags), expected)
    word_diffs = {
        (str(source[0]), "word", source[2], target[2])
        for source, target, _ in PAIRS
        if get_flags(source, target)[0]
    }
    assert (
        samples.count() == 10
        and set(samples.filter("column_name = 'word'").collect()) <= word_diffs
    )


@pytest.mark.parametrize("plan", PLANS)
def test_supports_multiple_rules_per_column(tables, plan):
    rules = [
        ColumnRule("word", "word", normalize="lower(value)"),
        ColumnRule(
            "word", "word", normalize="if(src.team = 'red', coalesce(value, ''), value)"
        ),
        ColumnRule("word", "word"),
        ColumnRule("word", "word", "upper(src.word)"),
        ColumnRule("weight", "weight"),
        ColumnRule("weight", "weight", tolerance=0.5),
    ]

    def get_flags(source, target, lenient_flags):
        words = [
            (word or "") if source[1] == "red" else word
            for word in (source[2], target[2])
        ]
        strict_flags = (
            source[2] != target[2],
            (source[2] and source[2].upper()) != target[2],
            source[5] != target[5],
        )
        return lenient_flags[0], words[0] != words[1], *strict_flags, lenient_flags[3]

    expected = [sum(column) for column in zip(*(get_flags(*pair) for pair in PAIRS))]
    summary = Comparison(*tables, KEY, rules, limits=PLANS[plan][0]).summary().first()
    assert (summary.pairs, summary.mismatches) == (len(PAIRS), expected)
    unmatched_summary = (
        Comparison(tables[0], tables[1].limit(0), KEY, rules).summary().first()
    )
    assert (unmatched_summary.pairs, unmatched_summary.mismatches) == (
        0,
        [0] * len(rules),
    )


@pytest.mark.parametrize("plan", ["joined", "mixed"])
def test_mismatches_are_split_by_version(tables, plan):
    def count_mismatches(index):
        teams = [
            (source[1], target[1]) for source, target, flags in PAIRS if flags[index]
        ]
        causes = Counter(
            "unknown" if None in pair else pair[0] == pair[1] for pair in teams
        )
        return len(teams), causes[True], causes[False], causes["unknown"]

    actual_df = mismatches_by_version(
        *tables, KEY, RULES[:2], KeyPair("team", "team"), PLANS[plan][0]
    )
    assert_same_rows(
        actual_df,
        [
            (rule.target, *count_mismatches(index))
            for index, rule in enumerate(RULES[:2])
        ],
    )


def test_risk_scores_are_unchanged_by_hot_key_handling(tables):
    def score_pairs(plan):
        bronze = tables[0].withColumn("early", F.col("weight") < 1.2)
        comparison = Comparison(
            bronze,
            tables[1],
            KEY,
            RULES[:2],
            carry=["team", "early"],
            limits=PLANS[plan][0],
        )
        return (
            score_recent_pairs(comparison, ["team"], "early", "k")
            .withColumn("risk", F.round("risk", 9))
            .collect()
        )

    assert len(expected := score_pairs("joined")) == sum(
        source[5] >= 1.2 for source, _, _ in PAIRS
    )
    assert_same_rows(score_pairs("mixed"), expected)


def test_top_differences_for_hot_keys_sharing_bronze_values(spark):
    rng = random.Random(1)
    bronze = [(key, f"b{i}") for key in (1, 2) for i in range(300)]
    silver = [(key, f"s{rng.randrange(3000)}") for key in (1, 2) for _ in range(300)]
    counts = Counter(
        (source, target)
        for (src_key, source), (tgt_key, target) in product(bronze, silver)
        if src_key == tgt_key
    )
    top_pairs = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:10]
    dfs = (frame(spark, "k int, word string", rows) for rows in (bronze, silver))
    actual_df = top_differences(
        Comparison(*dfs, KEY, [ColumnRule("word", "word")], limits=PLANS["counted"][0])
    )
    assert_same_rows(
        actual_df,
        [
            ("word", rank, *values, count)
            for rank, (values, count) in enumerate(top_pairs, start=1)
        ],
    )


def test_hot_key_does_not_affect_quantiles_of_other_groups(spark):
    regular_rows = [(key, "calm", float(key)) for key in range(10, 3010)]
    hot_rows = [(1, "busy", float(i)) for i in range(200)]

    def get_quantiles(rows):
        bronze = frame(spark, "k int, team string, price double", rows).coalesce(1)
        silver = bronze.withColumn("price", F.col("price") * 3)
        comparison = Comparison(
            bronze, silver, KEY, RULES[2:3], carry=["team"], limits=PLANS["mixed"][0]
        )
        return (
            gap_quantiles(comparison, "team", {"p50": 0.5, "p99": 0.99})
            .filter("team = 'calm'")
            .first()
        )

    assert (
        get_quantiles(regular_rows + hot_rows)
        == get_quantiles(regular_rows)
        == ("calm", 3000, 6018.0, 3018.0, 5958.0)
    )


def test_weighted_quantiles_are_exact(spark):
    rng = random.Random(2)
    probabilities = [0.0, 0.25, 0.5, 1.0]
    rows = [
        (rng.randrange(3), rng.random() * 10.0 ** rng.randint(-9, 9), rng.randint(1, 5))
        for _ in range(900)
    ]
    rows += [(0, math.inf, 1), (1, -math.inf, 1), (3, 7.0, 2)]
    by_group = {
        group: sorted(
            value for key, value, weight in rows if key == group for _ in range(weight)
        )
        for group in range(4)
    }
    expected = {
        group: [values[max(math.ceil(p * len(values)), 1) - 1] for p in probabilities]
        for group, values in by_group.items()
    }
    actual_df = weighted_quantiles(
        frame(spark, "group int, value double, weight int", rows), probabilities
    )
    assert dict(actual_df.collect()) == expected


def test_weighted_quantiles_with_mixed_group_sizes(spark):
    rng = random.Random(4)
    probabilities = [0.0, 0.25, 0.5, 1.0]
    rows = [
        (group, rng.random() * 10.0 ** rng.randint(-9, 9), rng.randint(1, 5))
        for group, size in enumerate([6000, 4096, 4096, 2])
        for _ in range(size)
    ]
    rows += [(0, math.inf, 1), (1, -math.inf, 1)]
    by_group = [
        sorted(
            value for key, value, weight in rows if key == group for _ in range(weight)
        )
        for group in range(4)
    ]
    expected = [
        [values[max(math.ceil(p * len(values)), 1) - 1] for p in probabilities]
        for values in by_group
    ]
    with_nulls = [(4, None, 3), (4, 1.0, 1), (4, 2.0, 1), (5, None, 1)]
    actual_df = weighted_quantiles(
        frame(spark, "group int, value double, weight int", rows + with_nulls),
        probabilities,
    )
    assert sorted(actual_df.collect()) == [
        *enumerate(expected),
        (4, [1.0, 2.0, 2.0, 2.0]),
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(603).selectExpr("greatest(id - 599, 0) AS k", f"id AS {name}")
        for name in "ab"
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        pairs_df = (
            salted_block_join(left, right, ["k"], block_rows=50)
            .withColumn("task", F.spark_partition_id())
            .cache()
        )
        assert (
            pairs_df.count()
            == pairs_df.select("a", "b").distinct().count()
            == 600 * 600 + 3
        )
        assert (
            pairs_df.groupBy("task").count().agg(F.max("count")).first()[0]
            < 600 * 600 / 10
        )


def test_bigint_count_overflow_raises_instead_of_returning_null(spark):
    with pytest.raises(SparkRuntimeException, match="exceeds bigint"):
        spark.range(2**32, 2**32 + 1).select(
            as_bigint(pair_count(F.col("id"), F.col("id")))
        ).collect()


def test_spec_inference_uses_all_versions_of_duplicate_keys(spark):
    bronze = spark.range(3000).selectExpr(
        "if(id < 1000, -1, id DIV 3) AS id",
        "'w' || id % 97 AS word",
        "id % 89 + 0.25D AS price",
        "id % 2 = 0 AS even",
    )
    spec = infer_spec(bronze, bronze.toDF("key", "label", "cost", "flag"))
    assert (
        spec.key == KeyPair("id", "key")
        and [rule.name for rule in spec.columns] == bronze.columns
    )
    assert set(spec.agreement.values()) == {1.0} and not spec.drop_rules
