"""Tests for describe responses, schema drift detection and the drift job."""

import json
import logging
from datetime import datetime

import pytest

from assayline import check_drift, discover_schemas, halt_on_drift
from assayline.errors import DriftError
from assayline.operators import descriptions, drift
from tests.support import assert_same_rows, frame, make_spec_df, spec_row

DESCRIBE_CALLS_SCHEMA = """
    fetch_id bigint, connection_name string, object_name string, fetched_at timestamp_ntz, http_status int, body string
"""


def describe_call_row(fetch_id, object_name, fields, day=1, status=200):
    if isinstance(fields, list):
        fields = json.dumps(
            {
                "fields": [
                    {"name": field} if isinstance(field, str) else field
                    for field in fields
                ]
            }
        )
    return fetch_id, "shop_sample", object_name, datetime(2025, 1, day), status, fields


def contract_spec_row(entity, columns, **overrides):
    defaults = {
        "source_format": "delta",
        "source_details": {"source_object": entity},
        "select_columns": columns,
    }
    return spec_row(f"shop.{entity}", **{**defaults, **overrides})


@pytest.fixture
def drifting(spark, warehouse):
    specs = [
        contract_spec_row("item", ["Id", "Name", "Gone"]),
        contract_spec_row("hidden", ["Id"]),
    ]
    warehouse.replace(
        "dataflow_spec", make_spec_df(spark, *specs, spec_row("other.item"))
    )
    warehouse.replace(
        "source_describes",
        frame(
            spark,
            DESCRIBE_CALLS_SCHEMA,
            [describe_call_row(1, "item", ["Id", "Name", "Other", "New"])],
        ),
    )
    return warehouse


def test_drift_findings_report_verdicts_and_changed_columns(spark):
    specs_df = make_spec_df(
        spark,
        contract_spec_row("lost", ["z", "Id", "id", "z"]),
        contract_spec_row("open", None),
        contract_spec_row("same", ["Id"]),
        contract_spec_row("emptied", ["Id"]),
        contract_spec_row("failing", ["Id"]),
        contract_spec_row("nameless", ["Id"]),
        contract_spec_row("feed", ["Id"], source_format="cloudfiles"),
    )
    calls = [
        describe_call_row(1, "lost", ["b", "Id", "B", "b"]),
        describe_call_row(2, "open", ["Id"]),
        describe_call_row(4, "same", ["Id"], day=2),
        describe_call_row(3, "same", ["tied but earlier"], day=2),
        describe_call_row(9, "same", ["older"]),
        describe_call_row(5, "emptied", []),
        describe_call_row(6, "failing", ["Id"]),
        describe_call_row(7, "failing", ["Id"], day=2, status=503),
        describe_call_row(8, "nameless", ["Id", {"type": "id"}]),
    ]
    findings_df = drift.build_drift_findings(
        specs_df,
        frame(spark, DESCRIBE_CALLS_SCHEMA, calls),
        frame(spark, "source string, drift_policy string", []),
    )
    assert_same_rows(
        findings_df.select("entity", "verdict", "missing_columns", "added_columns"),
        [
            ("lost", "missing", ["z", "id", "z"], ["B", "b"]),
            ("open", "added", [], ["Id"]),
            ("same", "ok", [], []),
            ("emptied", "missing", ["Id"], []),
            ("failing", "skipped", None, None),
            ("nameless", "skipped", None, None),
            ("feed", "not_describable", None, None),
        ],
    )


@pytest.mark.parametrize("policy", ["warn", "pass", "FAIL", "fail"])
def test_all_policies_record_events_and_only_fail_raises(spark, drifting, policy):
    policies_df = frame(
        spark, "source string, drift_policy string", [("shop", policy), ("shop", "")]
    )
    drifting.replace("batch_config", policies_df)
    findings = check_drift(drifting, ["shop"], "run")
    if policy == "fail":
        with pytest.raises(DriftError, match="shop.item"):
            halt_on_drift(findings)
    else:
        halt_on_drift(findings)
    events_df = drifting.read("drift_events").select("kind", "column_name", "policy")
    assert_same_rows(
        events_df,
        [
            ("missing", "Gone", policy),
            ("added", "New", policy),
            ("added", "Other", policy),
        ],
    )


def test_policy_defaults_to_warn_and_each_run_appends_events(drifting, caplog):
    with caplog.at_level(logging.WARNING):
        for run_id in ("first", "second"):
            halt_on_drift(check_drift(drifting, None, run_id))
    assert "skipped for shop.hidden" in caplog.text
    counts_df = drifting.read("drift_events").groupBy("run_id", "policy").count()
    assert_same_rows(counts_df, [("first", "warn", 3), ("second", "warn", 3)])


def test_discovery_writes_one_document_per_object(spark, tmp_path):
    picklist_values = [
        {"value": "Open", "active": True},
        {"value": "Old", "active": False},
        {"value": "Unflagged"},
    ]
    fields = [
        {"name": "Id", "type": "id", "nillable": False, "length": 18},
        {"name": "Stage", "nillable": None, "picklistValues": picklist_values},
        {"name": "Home", "type": "address", "calculated": "true"},
        {"name": "Score", "calculated": True, "picklistValues": None},
    ]
    # The truncated response body is synthetic test data.
    calls = [
        describe_call_row(1, "item", fields),
        describe_call_row(1, "item", fields),
        describe_call_row(2, "bare", []),
        describe_call_row(3, "cut", '{"fields": ['),
    ]
    catalog_df = discover_schemas(
        frame(spark, DESCRIBE_CALLS_SCHEMA, calls), str(tmp_path / "catalog")
    )
    assert_same_rows(
        descriptions.build_field_catalog(catalog_df).drop(*descriptions.OBJECT_KEY),
        [
            (1, "Id", "id", False, 18, [], False, False),
            (2, "Stage", None, None, None, ["Open"], False, False),
            (3, "Home", "address", True, None, [], False, True),
            (4, "Score", None, True, None, [], True, False),
        ],
    )
    part_files = (tmp_path / "catalog").glob("*.json")
    documents = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert {
        document["object_name"]: len(document["fields"]) for document in documents
    } == {"item": 4, "bare": 0}


def test_field_changes_compare_consecutive_valid_responses(spark):
    type_change_call = describe_call_row(
        2,
        "item",
        [{"name": "b"}, {"name": "a", "type": "int"}, {"name": "a", "type": "date"}],
        day=3,
    )
    calls = [
        describe_call_row(7, "item", ["a", "b"]),
        describe_call_row(1, "item", [], day=2, status=500),
        type_change_call,
        type_change_call,
        describe_call_row(3, "item", [{"name": "c", "type": "id"}, "b"], day=3),
        describe_call_row(4, "item", ["b", {"name": "c", "type": "id"}], day=9),
    ]
    assert_same_rows(
        descriptions.detect_field_changes(
            frame(spark, DESCRIBE_CALLS_SCHEMA, calls)
        ).drop(*descriptions.OBJECT_KEY, "fetched_at"),
        [
            (2, "a", "retyped", None, "int"),
            (3, "a", "removed", "int", None),
            (3, "c", "added", None, "id"),
        ],
    )


def test_rename_candidates_ignore_case_and_underscores(spark):
    specs_df = make_spec_df(
        spark, contract_spec_row("item", ["unit_price", "größe", "unrelated"])
    )
    calls_df = frame(
        spark,
        DESCRIBE_CALLS_SCHEMA,
        [describe_call_row(1, "item", ["unitprice", "UnitPrice", "Grösse"])],
    )
    assert_same_rows(
        drift.find_rename_candidates(specs_df, calls_df).drop("dataflow_id"),
        [
            ("unit_price", "UnitPrice", 0),
            ("größe", "Grösse", 2),
            ("unrelated", None, None),
        ],
    )


def test_values_are_validated_against_field_constraints(spark):
    fields = [
        {"name": "id", "nillable": False, "length": 1},
        {
            "name": "stage",
            "length": 4,
            "picklistValues": [{"value": "Open", "active": True}],
        },
        {"name": "stage", "nillable": False},
        {"name": "Id", "nillable": False},
    ]
    calls_df = frame(
        spark, DESCRIBE_CALLS_SCHEMA, [describe_call_row(1, "item", fields)]
    )
    df = frame(
        spark,
        "id int, stage string",
        [(10, "Open"), (None, "Open "), (2, "öpen"), (3, None)],
    )
    assert_same_rows(
        descriptions.count_description_violations(df, calls_df, "shop_sample", "item"),
        [
            ("id", "required", 4, 1),
            ("stage", "length", 4, 1),
            ("stage", "picklist", 4, 2),
        ],
    )
    assert (
        descriptions.count_description_violations(
            df, calls_df, "shop_sample", "unknown"
        ).collect()
        == []
    )
