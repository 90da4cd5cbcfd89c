"""Tests that compare estimates with exact results and evaluate models on held-out data."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pandas as pd
import pytest

from assayline import ColumnRule, Comparison, KeyPair
from assayline.errors import SpecError
from assayline.operators import estimates
from assayline.operators.forecast import forecast_latest_counts
from assayline.operators.gaps import gap_quantiles
from assayline.operators.pairing.key_load import JoinThresholds
from assayline.operators.pairing.sides import prepare_sides
from assayline.operators.risk import RiskModel
from assayline.operators.spec_inference import infer_spec
from assayline.queries import estimates as queries
from assayline.queries.entities import LINE_COLUMN_RULES, LINE_KEY, read_invoice_lines
from assayline.queries.entities_sql import LINE_PAIRS, abs_diff
from tests.support import assert_same_rows, data_folder, frame, create_duckdb_connection

KEY = [KeyPair("k", "k")]


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request):
    return data_folder(request.param)


def exact(folder, query):
    return create_duckdb_connection(folder).sql(f"WITH {LINE_PAIRS} {query}").fetchall()


def assert_quantiles(row, abs_diffs):
    abs_diffs = sorted(abs_diffs)
    assert (row.pairs, row.max_gap) == (len(abs_diffs), abs_diffs[-1])
    for name, probability in queries.GAP_QUANTILES.items():
        min_rank = bisect_left(abs_diffs, row[name]) + 1
        max_rank = bisect_right(abs_diffs, row[name])
        rank_tolerance = 0.002 * len(abs_diffs) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(abs_diffs)
            <= max_rank + rank_tolerance
        )


def area_under_roc(labeled_scores):
    pdf = pd.DataFrame(labeled_scores, columns=["differs", "score"])
    positives = pdf.differs.sum()
    negatives = (~pdf.differs).sum()
    return (pdf.score.rank()[pdf.differs].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_sampled_match_rates(spark, folder):
    [(key_count, found_count, clean_count)] = exact(
        folder,
        """SELECT (SELECT count(DISTINCT line_id) FROM bronze_invoice_lines), count(*), count(*) FILTER (NOT differs)
           FROM (SELECT bool_or(differs) AS differs FROM line_pairs GROUP BY line_id)""",
    )
    exact_rates = {"found": found_count / key_count, "clean": clean_count / key_count}
    sides = prepare_sides(
        *read_invoice_lines(spark, folder), [LINE_KEY], LINE_COLUMN_RULES
    )
    full_sample_rates_df = estimates.sampled_match_rates(sides, 1.0)
    assert_same_rows(
        full_sample_rates_df,
        [(metric, key_count, rate) for metric, rate in exact_rates.items()],
    )

    sampled_rates = queries.estimate_match_rates(spark, folder).collect()
    assert sampled_rates == queries.estimate_match_rates(spark, folder).collect()
    for row in sampled_rates:
        assert abs(row.sampled_keys - key_count / 10) <= 1.5 * math.sqrt(key_count) + 1
        assert abs(row.estimate - exact_rates[row.metric]) <= 2 / math.sqrt(
            row.sampled_keys
        )


def test_key_is_clean_only_if_all_row_pairs_match(spark):
    rows_by_key = {
        "same": ([("a", None, 1.0)] * 2, [("a", None, 1.25), ("a", None, 0.75)]),
        "null is zero": ([(None, None, None)], [(None, None, 0.0)]),
        "null moved": ([("a", None, 1.0)], [(None, "a", 1.0)]),
        "one version apart": ([("a", "b", 1.0), ("a", "b", 2.0)], [("a", "b", 1.0)]),
        "not a number": ([("a", "b", math.nan)], [("a", "b", math.nan)]),
        "lost": ([("a", "b", 1.0)], []),
        "left over": ([], [("a", "b", 1.0)]),
        None: ([("a", "b", 1.0)], [("a", "b", 1.0)]),
    }
    bronze_df, silver_df = [
        frame(
            spark,
            "k string, x string, y string, v double",
            [(key, *row) for key in rows_by_key for row in rows_by_key[key][side]],
        )
        for side in (0, 1)
    ]
    rules = [
        ColumnRule("x", "x"),
        ColumnRule("y", "y"),
        ColumnRule("v", "v", tolerance=0.25),
    ]
    sides = prepare_sides(bronze_df, silver_df, KEY, rules)
    assert_same_rows(
        estimates.sampled_match_rates(sides, 1.0),
        [("found", 6, 5 / 6), ("clean", 6, 2 / 6)],
    )
    assert_same_rows(
        estimates.sampled_match_rates(sides, 0.0),
        [("found", 0, None), ("clean", 0, None)],
    )


def test_key_overlap(spark, folder):
    key_columns = {
        "invoice_line": ("line_id", "line_key"),
        "contact": ("contact_id", "contact_key"),
    }
    for row in queries.estimate_key_overlap(spark, folder).collect():
        key_table_pairs = zip(key_columns[row.entity], queries.LAYERS[row.entity])
        keys_by_layer = [
            exact(folder, f"SELECT {key} FROM {table}")
            for key, table in key_table_pairs
        ]
        source_keys, target_keys = [set(keys) - {(None,)} for keys in keys_by_layer]
        assert [row.source_count, row.target_count] == list(map(len, keys_by_layer))
        assert row[3:6] == pytest.approx(
            (len(source_keys), len(target_keys), len(source_keys | target_keys)),
            rel=0.02,
        )
        assert abs(row.shared_keys - len(source_keys & target_keys)) <= 0.03 * len(
            source_keys | target_keys
        )


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = frame(spark, "k string", [("",), ("",), (None,), ("a",), ("A",)])
    assert_same_rows(
        estimates.key_overlap(df, df.limit(0), KEY[0]), [(5, 0, 3, 0, 3, 0)]
    )
    assert_same_rows(estimates.profile_columns(df), [("k", 5, 1, 1, 3)])
    assert_same_rows(estimates.profile_columns(df.limit(0)), [("k", 0, 0, None, 0)])


def test_column_profiles(spark, folder):
    profiles = queries.profile_bronze_columns(spark, folder).collect()
    assert len(profiles) == 24
    for row in profiles:
        name = row.column_name
        [(*expected_stats, distinct_count)] = exact(
            folder,
            f"""SELECT count(*), count(*) - count({name}),
                       max(length({name}::varchar)) FILTER (typeof({name}) = 'VARCHAR'),
                       count(DISTINCT {name})
                FROM {row.table_name}""",
        )
        assert [row.row_count, row.null_count, row.max_length] == expected_stats
        assert row.distinct_estimate == pytest.approx(distinct_count, rel=0.05)


def test_gap_quantiles(spark, folder):
    diffs_by_currency = dict(
        exact(
            folder,
            f"SELECT currency, list({abs_diff('amount', 'net_amount')}) FROM line_pairs GROUP BY 1",
        )
    )
    for row in queries.estimate_gap_quantiles(spark, folder).collect():
        assert_quantiles(row, diffs_by_currency.pop(row.currency))
    assert not diffs_by_currency


def test_gap_quantiles_with_skewed_join_key(spark):
    rng = random.Random(4)
    bronze_rows = [(0, "common", rng.expovariate(0.1)) for _ in range(2600)] + [
        (0, "rare", 3.0),
        (0, None, None),
    ]
    bronze_rows += [
        (key, rng.choice(["common", "apart"]), rng.random()) for key in range(1, 300)
    ]
    silver_rows = [(0, rng.gauss(5, 2)) for _ in range(2700)] + [
        (key, rng.random()) for key in range(100, 400)
    ]
    comparison = Comparison(
        frame(spark, "k int, currency string, v double", bronze_rows),
        frame(spark, "k int, v double", silver_rows),
        KEY,
        [ColumnRule("v", "v", tolerance=0)],
        carry=["currency"],
        limits=JoinThresholds(probe_share=1),
    )
    quantile_rows = gap_quantiles(
        comparison, "currency", queries.GAP_QUANTILES
    ).collect()
    assert comparison.split.crowded
    assert {row.currency for row in quantile_rows} == {"common", "rare", "apart", None}
    for row in quantile_rows:
        currency_rows = [
            (key, value or 0)
            for key, currency, value in bronze_rows
            if currency == row.currency
        ]
        assert_quantiles(
            row,
            [
                abs(value - silver_value)
                for key, value in currency_rows
                for silver_key, silver_value in silver_rows
                if key == silver_key
            ],
        )


def test_forecast_ignores_outliers_and_latest_count(spark):
    counts_by_entity = {
        "steady": [100, 110, 120, 130, 140, 150],
        "collapsed": [100, 110, 120, 130, 140, 0],
        "glitch": [100, 110, 120, 130, 0, 150],
        "doubling": [0, 10, 20, 30, 40, 50],
        "draining": [50, 40, 30, 20, 0, 0],
        "young": [1, 2, 3, 4, 5],
    }
    runs = [
        (
            "shop",
            entity,
            "succeeded",
            datetime(2025, 1, 1) + timedelta(days=day),
            count,
            None,
        )
        for entity, counts in counts_by_entity.items()
        for day, count in enumerate(counts)
    ]
    schema = """source string, entity string, state string, started_at timestamp_ntz,
                bronze_count bigint, silver_count bigint"""
    assert_same_rows(
        forecast_latest_counts(frame(spark, schema, runs * 2)).select(
            "entity", "expected_count", "unusual"
        ),
        [
            ("steady", 150.0, False),
            ("collapsed", 150.0, True),
            ("glitch", 150.0, False),
            ("doubling", 50.0, False),
            ("draining", 0.0, False),
        ],
    )


def test_risk_model_holdout_auc_is_comparable_to_segment_rate_baseline(spark, folder):
    holdout_rows = exact(
        folder,
        """SELECT line_id, differs, coalesce(avg(if(landed_at < DATE '2025-05-01', differs::int, NULL))
                                             OVER (PARTITION BY channel, currency), 0)
           FROM line_pairs QUALIFY landed_at >= DATE '2025-05-01'""",
    )
    predictions = queries.mismatch_risk_model(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [row[:2] for row in holdout_rows]
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    assert (
        area_under_roc([row[1:] for row in predictions])
        >= area_under_roc([row[1:] for row in holdout_rows]) - 0.02
    )


def test_risk_model_scores_unseen_segments_by_feature_values(spark):
    training_rows = (
        [("web", "USD", 0)] * 50 + [("fax", "USD", 1)] * 20 + [("web", None, 1)] * 20
    )
    bronze_df = frame(
        spark,
        "k int, channel string, currency string, v int",
        [(k, *row) for k, row in enumerate(training_rows)],
    )
    features = ["channel", "currency"]
    comparison = Comparison(
        bronze_df,
        bronze_df.selectExpr("k", "0 AS v"),
        KEY,
        [ColumnRule("v", "v")],
        carry=features,
    )
    expected_order = [("web", "USD"), ("new", "new"), ("fax", "new"), ("fax", None)]
    scored_df = RiskModel.fit(comparison, features).score(
        frame(spark, "channel string, currency string", expected_order)
    )
    assert scored_df.orderBy("risk").drop("risk").collect() == expected_order


def test_infer_spec_recovers_key_mappings_and_drop_rules(spark):
    bronze_df = spark.range(400).selectExpr(
        "CAST(id % 7 - 1 AS int) AS a",
        "id * 3 + 1000 AS b",
        "concat(' Item', id % 50) AS c",
        "id / 7 AS d",
        "'x' AS e",
    )
    silver_df = bronze_df.where("a > 0").selectExpr(
        "upper(trim(c)) AS label", "b AS key", "a AS qty", "d + 0.004 AS price"
    )
    inferred_spec = infer_spec(bronze_df.union(bronze_df.where("b = 1006")), silver_df)
    assert inferred_spec.key == KeyPair("b", "key")
    assert inferred_spec.columns == [
        ColumnRule("c", "label", "UPPER(TRIM(src.`c`))"),
        ColumnRule("b", "key", compared=False),
        ColumnRule("a", "qty"),
        ColumnRule("d", "price", tolerance=0.01),
    ]
    assert [rule.predicate for rule in inferred_spec.drop_rules] == ["`qty` > 0"]
    with pytest.raises(SpecError, match="key"):
        infer_spec(bronze_df, silver_df.limit(0))


def test_infer_spec_skips_redundant_drop_rule_for_correlated_column(spark):
    bronze_df = spark.range(400).selectExpr(
        "if(id % 40 = 0, NULL, id) AS k",
        "id % 9 - 2 AS qty",
        "double(id % 9 - 1) AS amount",
        "string(id % 5) AS n",
    )
    silver_df = bronze_df.where("qty > 0 AND k IS NOT NULL").selectExpr(
        "k", "qty", "amount", "int(n) AS n"
    )
    inferred_spec = infer_spec(bronze_df, silver_df)
    assert [rule.predicate for rule in inferred_spec.drop_rules] == [
        "`k` IS NOT NULL",
        "`qty` > 0",
    ]
    assert inferred_spec.columns[-1] == ColumnRule("n", "n", "TRY_CAST(src.`n` AS INT)")
    assert set(inferred_spec.agreement.values()) == {1.0}


def test_infer_spec_selects_first_nearly_unique_column_as_key(spark):
    df = spark.range(200).selectExpr(
        "greatest(id, 2) AS number", "concat('ref-', id) AS code"
    )
    assert infer_spec(df, df).key == KeyPair("number", "number")


def test_suggested_specs_recover_expected_keys_and_mappings(spark):
    suggested_specs = {
        row.entity: row
        for row in queries.suggest_entity_spec(spark, data_folder("odd")).collect()
    }
    assert json.loads(suggested_specs["contact"].primary_keys) == [
        {"source": "contact_id", "target": "contact_key"}
    ]
    mapping = {
        rule["name"]: rule["target"]
        for rule in json.loads(suggested_specs["invoice_line"].column_transforms)
    }
    assert mapping.items() >= {
        ("line_id", "line_key"),
        ("sku", "product_code"),
        ("memo", "line_note"),
    }
    assert "`quantity` > 0" in suggested_specs["invoice_line"].data_quality_expectations
