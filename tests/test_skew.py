"""Test skew-resistant joins and window operations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayline.operators.skew import top_n_per_group, lookup_join, with_previous
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    executed_plan,
    frame,
    override_spark_conf,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition(spark, how):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS k", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(100_000).selectExpr("id DIV 2 AS k").groupBy("k").count()
    with override_spark_conf(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "k", how)
        assert "skew=true" in executed_plan(
            joined_df.agg(F.max(F.xxhash64(*joined_df.columns)))
        )


def test_with_previous_matches_standard_window(spark):
    rng = random.Random(5)
    timestamps = [
        datetime(2025, 1, 1) + timedelta(minutes=3 * rng.randrange(900))
        for _ in range(300)
    ]
    events = [
        (rng.choice("aaab") if serial else "c", timestamp, serial)
        for serial, timestamp in enumerate(timestamps)
    ]
    events_df = frame(spark, "k string, at timestamp_ntz, serial int", events)
    window = Window.partitionBy("k").orderBy("at", "serial")
    expected_df = events_df.select(
        "*", F.lag("serial").over(window), F.lead("serial").over(window).isNull()
    )
    assert_same_rows(
        with_previous(events_df, ["k"], "at", F.col("serial"), ["serial"]),
        expected_df.collect(),
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).selectExpr("id % 2 AS k", "id"), ["k"], [F.desc("id")], 2
    )
    assert_same_rows(top_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "Partial" in executed_plan(top_df).split("Exchange")[1]
