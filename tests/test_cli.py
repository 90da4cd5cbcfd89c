"""End-to-end tests for CLI arguments, JSON output and exit codes."""

import json
import uuid

import pytest

from assayline import Warehouse
from assayline.cli import main
from assayline.plans.reports import ENTITY_REPORTS, REPORTS
from tests.support import assert_same_rows, frame, make_spec_df, spec_row

ITEMS_SCHEMA = "id int, version int, price int, labels map<string,string>"
INITIAL_ITEMS = [(1, 1, 5, {"a": "b"}), (1, 2, 6, None), (2, 3, -1, {})]
COLUMN_LISTING_SCHEMA = (
    "input_name string, position int, column_name string, data_type string"
)
ITEM_ARGS = ["--source", "shop", "--entity", "item"]
SPEC = spec_row(
    "shop.item",
    source_format="lakeflow_connect",
    source_details={"source_object": "Item", "cursor_column": "version"},
    target_details={"bronze_table": "items", "silver_table": "silver"},
    select_columns=["id", "price"],
    primary_keys=[{"source": "id", "target": "id"}],
    column_transforms=[
        {"name": name, "target": name} for name in ("id", "price", "labels")
    ],
    data_quality_expectations={"expect_or_drop": {"priced": "price > 0"}},
)
DESCRIBE_CALLS_SQL = """
    SELECT fetch_id, 'shop_sample' AS connection_name, 'Item' AS object_name, localtimestamp() AS fetched_at,
           200 AS http_status, '{"fields": [{"name": "id"}, {"name": "' || name || '"}]}' AS body
    FROM VALUES (1L, 'price'), (2L, 'Price') AS calls (fetch_id, name)
"""
REPORT_ROW_COUNTS = {
    "roster": 1,
    "spec-problems": 0,
    "column-rules": 3,
    "quality-rules": 1,
    "refresh-order": 1,
    "dry-run": 1,
    "column-lineage": 3,
    "rate-trend": 3,
    "tombstone-impact": 0,
    "drift-history": 2,
    "broken-columns": 1,
    "renames": 1,
    "health": 1,
    "runs": 1,
    "growth": 1,
    "unusual-counts": 0,
    "watermark-freshness": 1,
    "mismatches": 3,
    "top-differences": 4,
    "pairs": 4,
    "unmatched-keys": 1,
    "repeated-keys": 1,
    "key-overlap": 1,
    "refresh-preview": 0,
    "rejected-rows": 1,
}


def run_cli(warehouse, *args):
    return main(
        [*args, "--warehouse", warehouse.root, "--database", warehouse.database]
    )


def warehouse_after_first_run(warehouse):
    spark = warehouse.spark
    warehouse.replace("dataflow_spec", make_spec_df(spark, SPEC))
    warehouse.replace("source_describes", spark.sql(DESCRIBE_CALLS_SQL))
    warehouse.replace(
        "input_schemas",
        frame(spark, COLUMN_LISTING_SCHEMA, [("items", 1, "id", "int")]),
    )
    warehouse.replace("items", frame(spark, ITEMS_SCHEMA, INITIAL_ITEMS))
    assert run_cli(warehouse, "workflow", "--source", "shop", "--run-id", "first") == 0
    return warehouse


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a populated warehouse shared by the read-only tests."""
    return warehouse_after_first_run(
        Warehouse(
            spark, str(tmp_path_factory.mktemp("shop")), f"test_{uuid.uuid4().hex}"
        )
    )


@pytest.fixture
def outcome(capsys):
    def run_and_parse_output(warehouse, *args):
        capsys.readouterr()
        assert run_cli(warehouse, *args) == 0
        return json.loads(capsys.readouterr().out)

    return run_and_parse_output


def test_each_job_prints_json_result(warehouse, outcome, tmp_path):
    warehouse_after_first_run(warehouse)
    assert outcome(warehouse, "drift", "--run-id", "second")["verdicts"] == {
        "missing": 1
    }
    ingested = outcome(warehouse, "ingest", "--source", "shop")["ingested"]
    assert ingested == {
        "shop.item": {
            "rows_in": 3,
            "rows_kept": 2,
            "failures": {"expect_or_drop.priced": 1},
        }
    }
    assert (
        outcome(warehouse, "reconcile", *ITEM_ARGS)["summaries"][0]["key_match_rate"]
        == 4 / 3
    )
    assert (
        outcome(warehouse, "discover", "--output", str(tmp_path / "fields"))["objects"]
        == 1
    )
    outcome(warehouse, "log", "--source", "shop", "--run-id", "second")
    outcome(warehouse, "close-abandoned")
    outcome(warehouse, "compact", "--table", "watermark_log")
    assert (
        len(outcome(warehouse, "unused-folders", "--table", "watermark_log")["folders"])
        == 1
    )
    assert_same_rows(
        warehouse.read("watermarks").select("last_value", "last_run_id"),
        [("3", "second")],
    )


def test_unknown_source_or_table_exits_with_error(shop):
    assert run_cli(shop, "log", "--source", "unknown", "--run-id", "run") == 1
    assert run_cli(shop, "compact", "--table", "unknown") == 1


def test_drift_check_fails_when_explicit_source_requires_newer_framework(
    spark, warehouse
):
    warehouse.replace(
        "dataflow_spec", make_spec_df(spark, {**SPEC, "framework_min_version": "2"})
    )
    assert run_cli(warehouse, "drift", "--run-id", "all") == 0
    assert run_cli(warehouse, "drift", "--run-id", "one", "--source", "shop") == 1


def test_dry_run_prints_silver_schemas(shop, outcome):
    schemas = outcome(shop, "ingest", "--source", "shop", "--dry-run")["silver_schemas"]
    assert schemas["shop.item"].startswith("id INT,price INT")


def test_profile_reports_distinct_estimates(shop, outcome):
    profile = outcome(shop, "profile", "--table", "items")["columns"]
    assert [column["distinct_estimate"] for column in profile] == [2, 3, 3, 2]


def test_suggested_spec_reproduces_original_silver_table(spark, warehouse, outcome):
    warehouse.replace(
        "items",
        spark.range(60).selectExpr(
            "id % 6 - 1 AS qty", "id", "concat('s', id % 4) AS sku"
        ),
    )
    warehouse.replace(
        "old",
        warehouse.read("items")
        .filter("qty > 0")
        .selectExpr("id AS k", "upper(sku) AS s", "qty"),
    )
    inferred_spec = outcome(
        warehouse, "suggest", "--bronze", "items", "--silver", "old"
    )

    rules = {
        name: inferred_spec[name]
        for name in ("primary_keys", "column_transforms", "data_quality_expectations")
    }
    warehouse.replace("dataflow_spec", make_spec_df(spark, {**SPEC, **rules}))
    outcome(warehouse, "ingest", "--source", "shop")
    assert_same_rows(warehouse.read("silver"), warehouse.read("old").collect())


def test_replay_merges_rows_above_integer_watermark(spark, warehouse, outcome):
    warehouse_after_first_run(warehouse).append(
        "items", frame(spark, ITEMS_SCHEMA, [(2, 10, 7, None), (3, 3, 8, None)])
    )
    assert outcome(warehouse, "replay", *ITEM_ARGS)["rows_in"] == 2
    assert_same_rows(warehouse.read("silver").drop("labels"), [(1, 5), (1, 6), (2, 7)])


@pytest.mark.parametrize("name", REPORTS)
def test_global_reports_return_expected_row_counts(shop, outcome, name):
    assert len(outcome(shop, "report", name)["rows"]) == REPORT_ROW_COUNTS[name]


@pytest.mark.parametrize("name", ENTITY_REPORTS)
def test_entity_reports_write_expected_row_counts(spark, shop, outcome, tmp_path, name):
    output_path = outcome(
        shop, "explain", name, *ITEM_ARGS, "--output", str(tmp_path / "report")
    )["output"]
    assert spark.read.parquet(output_path).count() == REPORT_ROW_COUNTS[name]
