"""Tests for exact agreement scores of candidate rules and their shuffle cost."""

import random

import pytest

from assayline import ColumnRule, KeyPair
from assayline.operators import agreement, skew
from assayline.operators.agreement import AgreementScorer
from assayline.operators.rule_inference import KEY, RetentionCounts, infer_drop_rules
from tests.support import frame, override_spark_conf, measure_shuffle_bytes

SCHEMA = "id int, word string, price double"
WORD_RULES = [
    ColumnRule("word", "word"),
    ColumnRule("word", "word", normalize="LOWER(value)"),
]
PRICE_RULES = [
    ColumnRule("price", "price", tolerance=tolerance)
    for tolerance in (0.001, 0.01, 0.1)
]


def random_rows(seed):
    rng = random.Random(seed)
    keys = [None] * 5 + [-1] * 80 + rng.choices(range(150), k=300)
    prices = [None, *(step * 0.0037 for step in range(200))]
    return [
        (key, rng.choice(["a", "A", "b", None]), rng.choice(prices)) for key in keys
    ]


@pytest.mark.parametrize(
    ("gathered_rows", "broadcast_bytes"),
    [(0, 1 << 20), (3, 0), (64, 1 << 20), (1000, 0)],
)
def test_scores_match_brute_force_for_any_hot_key_threshold(
    spark, monkeypatch, gathered_rows, broadcast_bytes
):
    monkeypatch.setattr(agreement, "GATHERED_ROWS", gathered_rows)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    bronze, silver = random_rows(1), random_rows(2)
    key_matches = [
        (target, [row for row in bronze if row[0] == target[0]])
        for target in silver
        if target[0] is not None
    ]

    def match_rate(predicate):
        matched = [
            any(predicate(source, target) for source in sources)
            for target, sources in key_matches
            if sources
        ]
        return sum(matched) / len(matched)

    expected = [
        match_rate(lambda a, b: a[1] == b[1]),
        match_rate(lambda a, b: str(a[1]).lower() == str(b[1]).lower()),
    ]
    expected += [
        match_rate(
            lambda a, b, rule=rule: abs((a[2] or 0) - (b[2] or 0)) <= rule.tolerance
        )
        for rule in PRICE_RULES
    ]
    scorer = AgreementScorer(
        frame(spark, SCHEMA, bronze), frame(spark, SCHEMA, silver), KeyPair("id", "id")
    )
    assert scorer.exact([*WORD_RULES, *PRICE_RULES]) == expected


def test_additional_tolerances_do_not_increase_shuffle_size(spark):
    df = spark.range(20_000).selectExpr("id", "id * 0.37D AS price")
    scorer = AgreementScorer(df, df, KeyPair("id", "id"))
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        one_rule_bytes = measure_shuffle_bytes(
            spark, lambda: scorer.exact(PRICE_RULES[:1])
        )
        three_rule_bytes = measure_shuffle_bytes(
            spark, lambda: scorer.exact(PRICE_RULES)
        )
    assert three_rule_bytes < 1.1 * one_rule_bytes and three_rule_bytes < 100 * 20_000


def test_infers_drop_rule_when_candidates_exceed_bitmask_word_size(spark):
    filler_columns = [f"id + 1 AS filler{i}" for i in range(25)]
    mapped_df = spark.range(200).selectExpr(
        f"id AS {KEY}", *filler_columns, "id % 10 AS quantity"
    )
    rules, retention = infer_drop_rules(
        mapped_df, mapped_df.filter("quantity > 0").select(KEY)
    )
    assert [rule.name for rule in rules] == [
        "positive_quantity"
    ] and retention == RetentionCounts(200, 180)
