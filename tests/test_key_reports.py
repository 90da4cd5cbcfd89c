"""Tests for key reports and control totals, using small tables with nulls and duplicates."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assayline import Expectation, KeyPair
from assayline.operators import key_reports
from assayline.spec import DROP
from tests.support import assert_same_rows, executed_plan, frame

KEY = KeyPair("k", "k")


@pytest.fixture(scope="module")
def layers(spark):
    bronze_rows = [(1, 1), (1, 2), (2, 0), (3, 9), (4, 5), (4, None), (None, 7)]
    silver_rows = [(1, 1), (1, 1), (1, 1), (5, None), (None, 3), (None, 4)]
    return [frame(spark, "k int, n int", rows) for rows in (bronze_rows, silver_rows)]


def test_candidate_key_match_rates_are_computed_without_a_join(layers):
    rates_df = key_reports.key_match_rates(*layers, [KEY, KeyPair("n", "n")])
    assert_same_rows(rates_df, [("k", 7, 6, 6, 2, 6 / 7), ("n", 7, 6, 3, 1, 3 / 7)])
    assert "Join" not in executed_plan(rates_df)


def test_null_keys_are_unmatched_on_both_sides(layers):
    source_only = [(2, 1, 0), (3, 1, 9), (4, 2, 5), (None, 1, 7)]
    target_only = [(5, 1, None), (None, 2, 4)]
    assert_same_rows(
        key_reports.find_unmatched_keys(*layers, KEY, changed_at=KeyPair("n", "n")),
        [("source_only", *row) for row in source_only]
        + [("target_only", *row) for row in target_only],
    )


def test_missing_rows_are_assigned_first_matching_reason(layers):
    missing_df = key_reports.find_missing_rows(
        *layers, KEY, [Expectation("positive", "n > 0", DROP)], F.col("n") > 6
    )
    reasons = [
        "dropped_by_rule",
        "not_yet_published",
        "lost",
        "dropped_by_rule",
        "null_key",
    ]
    assert_same_rows(missing_df, zip([2, 3, 4, 4, None], [0, 9, 5, None, 7], reasons))


def test_duplicate_key_report_distinguishes_versions_by_null_position(spark):
    versions = [
        (1, None, ["a", None], [("x", 1), ("y", 2)]),
        (None, 1, ["a", None], [("x", 1), ("y", 2)]),
        (None, 1, [None, "a"], [("x", 1), ("y", 2)]),
        (None, 1, [], []),
        (None, 1, None, []),
    ]
    duplicate_version = (1, None, ["a", None], [("y", 2), ("x", 1)])
    rows = [
        (7, *version, serial)
        for serial, version in enumerate([*versions, duplicate_version])
    ]
    bronze_df = frame(
        spark,
        "k int, a int, b int, tags array<string>, m map<string,int>, serial int",
        rows,
    )
    assert_same_rows(
        key_reports.find_duplicate_keys(
            bronze_df, bronze_df.limit(2), KEY, ignore=["serial"]
        ),
        [(7, 6, 2, 5, 12)],
    )


def test_control_totals_match_null_groups_across_layers(layers):
    totals_df = key_reports.control_totals(*layers, ["k"], KeyPair("n", "n")).filter(
        "k IS NULL OR k = 5"
    )
    assert_same_rows(
        totals_df, [(None, 1, 2, Decimal(7), Decimal(7), 0), (5, 0, 1, 0, 0, 0)]
    )
