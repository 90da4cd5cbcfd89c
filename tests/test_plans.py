"""Test column pruning, predicate pushdown and shuffles in physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from assayline import ColumnRule, Comparison, EntitySpec, Expectation, KeyPair
from assayline.operators import estimates, quality
from assayline.operators.causes import mismatches_by_version
from assayline.operators.map_entries import entry_mismatches
from assayline.operators.mapping import map_columns
from assayline.operators.pairing.key_load import JoinThresholds
from assayline.operators.pairing.sides import Sides
from assayline.operators.risk import score_recent_pairs
from assayline.plans.replay import changed_since_watermark
from assayline.spec import DROP
from tests.support import (
    LARGE_DATA_CONF,
    executed_plan,
    frame,
    override_spark_conf,
    measure_shuffle_bytes,
)

KEY = [KeyPair("id", "id")]
STRICT_RULES = [ColumnRule("sku", "sku"), ColumnRule("qty", "qty")]
LENIENT_RULES = [
    ColumnRule("sku", "sku", normalize="lower(value)"),
    ColumnRule("qty", "qty", tolerance=1),
]


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plans") / "lines")
    columns = [
        "id",
        "id % 5 AS qty",
        "string(id) AS sku",
        "'long' AS memo",
        "TIMESTAMP_NTZ '2025-01-01' AS changed",
    ]
    spark.range(200).selectExpr(*columns).write.parquet(path)
    return spark.read.parquet(path)


def columns_read(plan):
    return {
        name
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


def test_drop_rules_are_pushed_down_through_column_rename(lines):
    mapped_df = map_columns(
        lines, [ColumnRule("id", "key"), ColumnRule("qty", "quantity")]
    )
    plan = executed_plan(
        quality.filter_valid_rows(
            mapped_df, [Expectation("positive", "quantity > 0", DROP)]
        )
    )
    assert "GreaterThan(qty,0)" in plan and "Exchange" not in plan
    assert columns_read(plan) == {"id", "qty"}


def test_quality_counts_read_only_referenced_columns(lines):
    rules = [Expectation("positive", "qty > 0", DROP), Expectation("small", "qty < 3")]
    assert columns_read(
        executed_plan(quality.compute_quality_counts(lines, rules))
    ) == {"qty"}


def test_watermark_filter_is_pushed_down(spark, lines):
    watermarks = frame(
        spark,
        "source string, entity string, last_value string",
        [("shop", "line", "2024-12-31 00:00:00")],
    )
    spec = EntitySpec("shop.line", "line", source_details={"cursor_column": "changed"})
    assert "GreaterThan(changed," in executed_plan(
        lines.filter(changed_since_watermark(watermarks, "shop", spec))
    )


def test_column_excluded_from_comparison_is_pruned(lines):
    rules = [ColumnRule("qty", "qty"), ColumnRule("memo", "memo", compared=False)]
    assert columns_read(
        executed_plan(Comparison(lines, lines, KEY, rules).summary())
    ) == {"id", "qty"}


def test_column_with_two_rules_is_shuffled_once(spark, lines):
    def get_shuffle_bytes(rules):
        return measure_shuffle_bytes(
            spark,
            Comparison(lines, lines, KEY, rules)
            .summary()
            .select("differing_pairs")
            .collect,
        )

    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert (
            0
            < get_shuffle_bytes([*LENIENT_RULES, *STRICT_RULES])
            == get_shuffle_bytes(STRICT_RULES)
        )


def test_diff_relation_does_not_shuffle_normalized_values(spark, lines):
    def get_shuffle_bytes(rules):
        return measure_shuffle_bytes(
            spark, Comparison(lines, lines, KEY, rules).diff_relation("id").collect
        )

    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert 0 < get_shuffle_bytes(LENIENT_RULES) == get_shuffle_bytes(STRICT_RULES)


def test_samples_scan_only_lowest_keys_and_mismatched_columns(lines):
    silver = lines.selectExpr("id", "sku", "qty + 1 AS qty")
    _, samples = Comparison(
        lines, silver, KEY, [ColumnRule("sku", "sku"), ColumnRule("qty", "qty")]
    ).report()
    plan = executed_plan(samples)
    assert "LessThanOrEqual(id,24)" in plan
    assert columns_read(plan) == {"id", "qty"}
    assert {row.column_name for row in samples.collect()} == {"qty"}


@pytest.mark.parametrize(
    "limits",
    [JoinThresholds(), JoinThresholds(hot_rows=1, probe_share=1)],
    ids=["plain", "salted"],
)
def test_samples_skip_rescan_when_no_mismatches(lines, limits):
    _, samples = Comparison(
        lines,
        lines,
        [KeyPair("qty", "qty")],
        [ColumnRule("memo", "memo")],
        limits=limits,
    ).report()
    assert "FileScan" not in executed_plan(samples)


def test_sketches_do_not_shuffle_raw_values(spark, lines):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        for df in (
            estimates.key_overlap(lines, lines, KEY[0]),
            estimates.profile_columns(lines),
        ):
            assert "hashpartitioning" not in executed_plan(df)


@pytest.mark.parametrize("broadcast_keys", [50, 4], ids=["keys", "bitmap"])
def test_silver_is_prefiltered_regardless_of_batch_size(spark, lines, broadcast_keys):
    batch = lines.filter("id BETWEEN 20 AND 119 AND qty = 0").withColumn(
        "id", F.col("id").cast("int")
    )
    comparison = Comparison(
        batch,
        lines,
        KEY,
        [ColumnRule("sku", "sku")],
        limits=JoinThresholds(broadcast_keys=broadcast_keys),
    )
    filtered_df = comparison.split.ordinary.target.rows
    assert "GreaterThanOrEqual(id,20), LessThanOrEqual(id,115)" in executed_plan(
        filtered_df
    )
    assert 20 <= filtered_df.count() < 40 and comparison.summary().first().pairs == 20


def test_version_and_map_entry_mismatches_each_use_single_join(spark, lines):
    map_df = lines.selectExpr("id", "map('a', sku) AS extras")
    with override_spark_conf(spark, LARGE_DATA_CONF):
        for df in (
            mismatches_by_version(
                lines,
                lines,
                KEY,
                [ColumnRule("sku", "sku")],
                KeyPair("changed", "changed"),
            ),
            entry_mismatches(
                map_df, map_df, KEY, KeyPair("extras", "extras"), ["a", "b"]
            ),
        ):
            assert executed_plan(df).count("Join") == 1


def test_risk_training_and_scoring_share_one_materialized_join(lines, monkeypatch):
    join_calls, original_joined = [], Sides.joined
    monkeypatch.setattr(
        Sides,
        "joined",
        lambda sides: join_calls.append(sides) or original_joined(sides),
    )
    bronze = lines.withColumn("early", F.col("id") < 100)
    comparison = Comparison(
        bronze, lines, KEY, [ColumnRule("sku", "sku")], carry=["qty", "early"]
    )
    assert "FileScan" not in executed_plan(
        score_recent_pairs(comparison, ["qty"], "early", "id")
    )
    assert len(join_calls) == 1
