"""Tests for value comparison, match rates and mismatch samples on small hand-written tables."""

from dataclasses import replace
from decimal import Decimal

import pytest

from assayline import ColumnRule, Comparison, KeyPair
from assayline.errors import SpecError
from tests.support import assert_same_rows, executed_plan, frame

KEY = [KeyPair("k", "k")]
RULES = [
    ColumnRule("name", "name", "upper(src.name)"),
    ColumnRule("email", "email", normalize="lower(value)"),
    ColumnRule("amount", "amount", "CAST(amount AS double)", tolerance=0.01),
]
NAN = float("nan")


@pytest.fixture(scope="module")
def people(spark):
    # The names and email addresses are synthetic test data.
    bronze = frame(
        spark,
        "k string, name string, email string, amount string",
        [
            ("1", "ann", "A@X.EXAMPLE", "10.00"),
            ("2", "bob", "b@x.example", "20.00"),
            ("3", "o'neil", None, None),
            ("4", "dee", "d@x.example", "40.00"),
            ("5", "eve", "e@x.example", "-5.00"),
            (None, "nil", "n@x.example", "1.00"),
        ],
    )
    silver = frame(
        spark,
        "k string, name string, email string, amount double",
        [
            ("1", "ANN", "a@x.example", 10.005),
            ("2", "Bob", "b@x.example", 20.5),
            ("3", "O'NEIL", None, 0.0),
            ("4", "DEE", None, 40.0),
            ("9", "ZED", "z@x.example", 9.0),
        ],
    )
    return bronze, silver


def get_match_rates(comparison):
    return tuple(
        comparison.summary()
        .select("key_match_rate", "row_match_rate", "attr_match_rate")
        .first()
    )


def flags(spark, data_type, cases, **rule_options):
    """Return a mismatch flag for each (bronze value, silver value) pair."""
    dfs = [
        frame(spark, f"k int, v {data_type}", enumerate(values))
        for values in zip(*cases)
    ]
    diff_df = Comparison(
        *dfs, KEY, [ColumnRule("v", "v", **rule_options)]
    ).diff_relation("k")
    return [bool(row.diff_v) for row in diff_df.orderBy("k").collect()]


def test_summary_counts_rows_pairs_and_mismatches(people):
    assert_same_rows(
        Comparison(*people, KEY, RULES).summary(),
        [(6, 5, 4, 2, [1, 1, 1], 4 / 6, 0.5, 0.75)],
    )


def test_samples_show_values_after_transform_and_before_normalization(people):
    summary, samples = Comparison(*people, KEY, RULES).report()
    assert (summary.pairs, summary.row_match_rate) == (4, 0.5)
    assert_same_rows(
        samples,
        [
            ("2", "name", "BOB", "Bob"),
            ("4", "email", "d@x.example", None),
            ("2", "amount", "20.0", "20.5"),
        ],
    )


def test_match_rates_are_zero_when_no_keys_match(people):
    bronze, silver = people
    assert get_match_rates(Comparison(bronze.limit(0), silver, KEY, RULES)) == (
        0.0,
        0.0,
        0.0,
    )
    assert get_match_rates(
        Comparison(bronze, silver.filter("k = '9'"), KEY, RULES)
    ) == (0.0, 0.0, 0.0)


def test_rows_and_attributes_match_when_no_columns_are_compared(people):
    bronze, silver = people
    disabled_rules = [replace(rule, compared=False) for rule in RULES]
    assert get_match_rates(Comparison(bronze, silver, KEY, disabled_rules)) == (
        4 / 6,
        1.0,
        1.0,
    )
    assert get_match_rates(
        Comparison(bronze.limit(0), silver, KEY, disabled_rules)
    ) == (0.0, 1.0, 1.0)
    assert Comparison(bronze, silver, KEY, disabled_rules).report()[1].collect() == []


def test_duplicate_keys_cause_join_fan_out(people):
    bronze, silver = people
    assert (
        get_match_rates(Comparison(bronze, silver.union(silver), KEY, RULES))[0]
        == 8 / 6
    )


def test_join_key_is_not_transformed(spark):
    bronze = frame(spark, "k string", [("a",)])
    silver = frame(spark, "k string", [("A",)])
    assert (
        get_match_rates(
            Comparison(bronze, silver, KEY, [ColumnRule("k", "k", "upper(src.k)")])
        )[0]
        == 0.0
    )


def test_exact_comparison_is_null_safe(spark):
    cases = [(1.0, 1.0), (None, None), (NAN, NAN), (0.0, -0.0), (None, 0.0), (1.0, 2.0)]
    assert flags(spark, "double", cases) == [False, False, False, False, True, True]


def test_tolerance_is_strict_on_doubles_and_treats_null_as_zero(spark):
    cases = [
        (1.0, 1.005),
        (None, 0.0),
        (1.01, 1.0),
        (NAN, NAN),
        (float("inf"), float("inf")),
    ]
    assert flags(spark, "double", cases, tolerance=0.01) == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert flags(spark, "int", [(None, 0), (1, 2)], tolerance=0) == [False, True]


def test_normalizer_runs_before_tolerance_check(spark):
    cases = [(Decimal("-5.00"), Decimal("5.00"))]
    assert flags(
        spark, "decimal(4,2)", cases, normalize="abs(value)", tolerance=0.1
    ) == [False]


@pytest.mark.parametrize("template", ["lowercase", "LOWER(VALUE)", ""])
def test_normalizer_without_placeholder_is_ignored(spark, template):
    assert flags(spark, "string", [("A", "a")], normalize=template) == [True]


def test_placeholder_in_string_literal_is_not_substituted(spark):
    assert flags(
        spark,
        "string",
        [(None, "no value")],
        normalize="coalesce(value, 'no value') -- note",
    ) == [False]


def test_map_comparison_ignores_entry_order_at_any_depth(spark):
    ordered = [("a", 1), ("b", 2)]
    reordered = [("b", 2), ("a", 1)]
    cases = [(ordered, reordered), ([], None), ([("a", None)], []), (None, None)]
    assert flags(spark, "map<string,int>", cases) == [False, True, True, False]
    nested_cases = [([{"m": ordered}], [{"m": reordered}]), ([{"m": None}], [None])]
    assert flags(spark, "array<struct<m: map<string,int>>>", nested_cases) == [
        False,
        True,
    ]


def test_special_column_names_are_treated_literally(spark):
    df = frame(spark, "`the key` int, `a.b` string, value string", [(1, "x", "y")])
    rules = [
        ColumnRule("a.b", "a.b", normalize="upper(value)"),
        ColumnRule("value", "value"),
    ]
    assert get_match_rates(
        Comparison(df, df, [KeyPair("the key", "the key")], rules)
    ) == (1.0, 1.0, 1.0)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_samples_are_capped_per_column_and_complete_below_the_cap(spark, key_type):
    ids_df = spark.range(-3000, 3000)
    bronze = ids_df.selectExpr(
        f"CAST(id AS {key_type}) AS k", "id AS often", "id AS rarely"
    )
    silver = ids_df.selectExpr(
        "id AS k", "id + 1 AS often", "if(pmod(id, 1021) = 7, 0, id) AS rarely"
    )
    rules = [ColumnRule("often", "often"), ColumnRule("rarely", "rarely")]
    samples = Comparison(bronze, silver, KEY, rules).report()[1].collect()
    assert len({row.key_value for row in samples if row.column_name == "often"}) == 25
    rare_mismatch_keys = sorted(
        int(row.key_value) for row in samples if row.column_name == "rarely"
    )
    assert rare_mismatch_keys == [key for key in range(-3000, 3000) if key % 1021 == 7]
    assert len(samples) == 25 + len(rare_mismatch_keys)


def test_invalid_rules_raise_spec_error(people):
    with pytest.raises(SpecError, match="business key"):
        Comparison(*people, [], RULES)
    with pytest.raises(SpecError, match="nickname"):
        Comparison(*people, KEY, [ColumnRule("nickname", "name")])


def test_uses_single_join_regardless_of_column_count(spark):
    column_names = [f"c{i}" for i in range(150)]
    df = spark.range(100).selectExpr(
        "id AS k", *[f"id + {i} AS {name}" for i, name in enumerate(column_names)]
    )
    plan = executed_plan(
        Comparison(
            df, df, KEY, [ColumnRule(name, name) for name in column_names]
        ).summary()
    )
    assert plan.count("Join ") == 1
    assert "Python" not in plan
