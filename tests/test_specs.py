"""Test spec row parsing: versions, defaults, malformed JSON and validation."""

import pytest
from assayline.operators import spec_reports
from assayline.spec import DROP
from tests.support import assert_same_rows, make_spec_df, spec_row

# Values that are not non-empty JSON arrays of objects. The malformed documents are synthetic test data.
INVALID_OBJECT_LISTS = [
    None,
    "",
    "[]",
    '[{"name": "a"',
    '{"name": "a"}',
    '[{"name": "a"}, 1]',
    "[null]",
    '[{"name": "a"}] x',
]


def make_specs_with_values(spark, column, values):
    return make_spec_df(
        spark,
        *[
            spec_row(f"s{index}.e", **{column: value})
            for index, value in enumerate(values)
        ],
    )


def test_version_comparison_uses_up_to_three_numeric_components(spark):
    incompatible = [
        "1.3.1",
        "1.10.0",
        "3",
        " 1.4.0 ",
        "+2.-1",
        "1.5.0.beta",
        "1. 4\t",
        "9" * 50,
    ]
    compatible = [
        None,
        "",
        "1.3.0",
        "1.3",
        "1.3.0.7",
        "0.9.0",
        "v2",
        "2.",
        "4.0.0-beta",
        "-2",
        "2e0",
        "01.03.-0",
    ]
    compatibility_df = spec_reports.with_version_compatibility(
        make_specs_with_values(
            spark, "framework_min_version", incompatible + compatible
        )
    )
    expected = [
        (version, version in incompatible) for version in incompatible + compatible
    ]
    assert_same_rows(
        compatibility_df.select("framework_min_version", "too_new"), expected
    )


def test_only_active_specs_block_their_dataflow_group(spark):
    specs = make_spec_df(
        spark,
        spec_row("a.new", framework_min_version="2"),
        spec_row("a.old"),
        spec_row("b.retired", framework_min_version="2", is_active=None),
        spec_row("b.old"),
    )
    compatibility_df = spec_reports.with_version_compatibility(specs).select(
        "dataflow_id", "group_blocked"
    )
    assert_same_rows(
        compatibility_df, [("a.new", True), ("a.old", True), ("b.old", False)]
    )


def test_column_rule_defaults_are_applied(spark):
    transforms = [
        {"name": "a", "target": "b"},
        {"name": "a", "target": "b", "transform": "", "compare": None},
        {
            "target": "b",
            "type": "int",
            "transform": "1",
            "compare": {"enabled": None, "normalize": "", "tolerance": 0},
        },
        {"compare": {"enabled": False, "normalize": "LOWER(VALUE)"}},
        {"compare": {"enabled": True, "normalize": "LOWER(value)", "tolerance": 0.01}},
    ]
    assert_same_rows(
        spec_reports.explode_column_rules(
            make_specs_with_values(spark, "column_transforms", [transforms])
        ).drop("dataflow_id"),
        [
            (1, "a", "b", None, None, True, None, False, None),
            (2, "a", "b", None, None, True, None, False, None),
            (3, None, "b", "int", "1", False, "", False, 0.0),
            (4, None, None, None, None, False, "LOWER(VALUE)", False, None),
            (5, None, None, None, None, True, "LOWER(value)", True, 0.01),
        ],
    )


def test_invalid_object_lists_yield_no_rules_or_keys(spark):
    assert (
        spec_reports.explode_column_rules(
            make_specs_with_values(spark, "column_transforms", INVALID_OBJECT_LISTS)
        ).collect()
        == []
    )
    assert (
        spec_reports.explode_key_pairs(
            make_specs_with_values(spark, "primary_keys", INVALID_OBJECT_LISTS)
        ).collect()
        == []
    )


def test_expect_or_warn_alias_is_used_only_as_fallback(spark):
    documents = [
        {
            "expect_or_warn": {"a": "x > 0"},
            "expect_or_fail": {"a": "y IS NOT NULL"},
            "Expect": {"b": "1"},
        },
        {"expect": {"a": "1"}, "expect_or_warn": {"b": "2"}, "expect_or_drop": None},
        '{"expect": { }, "expect_or_warn": {"a": "first", "b": "2", "a": "last"}}',
        {"expect": {"a": "1"}, "expect_or_drop": "x > 0"},
        '{"expect": {"a": "1"}',
        "[]",
        None,
    ]
    assert_same_rows(
        spec_reports.explode_quality_rules(
            make_specs_with_values(spark, "data_quality_expectations", documents)
        ),
        [
            ("s0.e", "expect", "a", "x > 0"),
            ("s0.e", "expect_or_fail", "a", "y IS NOT NULL"),
            ("s1.e", "expect", "a", "1"),
            ("s2.e", "expect", "a", "last"),
            ("s2.e", "expect", "b", "2"),
        ],
    )


def test_validation_reports_each_problem_once(spark):
    valid_config = {
        "source_format": "delta",
        "source_details": {"raw_table": "raw"},
        "select_columns": ["a"],
        "primary_keys": [{"source": "a", "target": "a"}],
        "column_transforms": [{"name": "a", "target": "a"}],
    }

    def make_spec(name, silver_table, **overrides):
        tables = {"bronze_table": "b", "silver_table": silver_table}
        return spec_row(
            f"s.{name}", target_details=tables, **{**valid_config, **overrides}
        )

    specs = make_spec_df(
        spark,
        make_spec("sound", "own"),
        make_spec("retired", "own", is_active=False),
        make_spec(
            "mapping",
            "shared",
            column_transforms=[{"name": "A", "target": "x"}, {"target": "x"}, {}],
        ),
        make_spec(
            "json",
            "shared",
            column_transforms="[",
            primary_keys="{}",
            data_quality_expectations="[]",
        ),
        spec_row("s.blank"),
    )
    expected = {
        "s.mapping": [
            "shared_silver_table",
            "incomplete_transform",
            "repeated_target",
            "unselected_column",
        ],
        "s.json": [
            "shared_silver_table",
            "bad_transforms",
            "bad_keys",
            "bad_expectations",
        ],
        "s.blank": ["no_bronze_table", "no_silver_table", "no_transforms", "no_key"],
    }
    assert_same_rows(
        spec_reports.find_spec_problems(specs),
        [
            (spec_id, problem)
            for spec_id, problems in expected.items()
            for problem in problems
        ],
    )


def test_json_with_trailing_content_is_malformed(spark):
    # The malformed documents are synthetic test data.
    malformed_config = {
        "primary_keys": '[{"source": "a", "target": "b"}],"k":1',
        "column_transforms": '[{"name": "a", "target": "b"}],"k":1',
        "data_quality_expectations": '{"expect": {"a": "true"}},"k":1',
    }
    specs = make_spec_df(spark, spec_row("s.a", **malformed_config))
    assert all(
        report(specs).isEmpty()
        for report in (
            spec_reports.explode_key_pairs,
            spec_reports.explode_column_rules,
            spec_reports.explode_quality_rules,
        )
    )
    assert {"bad_keys", "bad_transforms", "bad_expectations"} <= {
        row.problem for row in spec_reports.find_spec_problems(specs).collect()
    }


def test_double_encoded_json_object_yields_no_rules(spark):
    specs = make_spec_df(
        spark, spec_row("s.a", data_quality_expectations={"expect": '{"a": "true"}'})
    )
    assert spec_reports.explode_quality_rules(specs).isEmpty()
