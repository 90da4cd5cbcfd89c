"""Check built-in queries against hand-computed results on small inputs."""

import json
from datetime import datetime
from decimal import Decimal

from assayline.queries import (
    comparisons,
    coverage,
    drift,
    landing,
    quality,
    reconciliation,
    streams,
)
from tests.support import assert_same_rows, spec_row, write_tables

JANUARY, APRIL, JUNE = (datetime(2025, month, 1) for month in (1, 4, 6))


def records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def test_drift_against_table_schemas(spark, tmp_path):
    for table in ("raw_accounts", "bronze_contacts", "bronze_invoice_lines"):
        spark.sql("SELECT 1 AS id, 2 AS email, 3 AS Zone").write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    external_config = {"target_details": {"bronze_table": "bronze_contacts"}}
    snapshot_config = {
        "source_format": "delta",
        "source_details": {"raw_table": "raw_accounts"},
    }
    specs = [
        spec_row(
            "s.a",
            select_columns=["z", "Email", "id", "z"],
            **snapshot_config,
            **external_config,
        ),
        spec_row("s.b", **external_config),
        spec_row(
            "s.stream",
            source_format="cloudfiles",
            source_details={"path": "p"},
            **external_config,
        ),
        spec_row("s.retired", is_active=False, **external_config),
    ]
    expected = [
        ("s.a", "raw_accounts", ["z", "Email", "z"], ["Zone", "email"]),
        ("s.b", "bronze_contacts", [], ["Zone", "email", "id"]),
    ]
    assert_same_rows(
        drift.drift_table_schemas(spark, write_tables(tmp_path, dataflow_spec=specs)),
        expected,
    )


def test_drift_reports_impact_of_missing_columns(spark, tmp_path):
    spec = spec_row(
        "s.a",
        source_format="delta",
        source_details={"source_object": "A", "cursor_column": "time"},
        select_columns=["id", "time", "id", "kept"],
        primary_keys=[{"source": "kept"}, {"source": "id"}],
        column_transforms=[{"name": "id", "target": name} for name in "baa"]
        + [{"name": "kept", "transform": "time"}],
        cluster_by=["time"],
    )
    body = json.dumps({"fields": [{"name": "kept"}, {"name": "ID"}]})
    responses = records(
        "fetch_id connection_name object_name fetched_at http_status body",
        (1, "s_sample", "A", JUNE, 200, body),
    )
    actual_df = drift.drift_broken_columns(
        spark, write_tables(tmp_path, dataflow_spec=[spec], source_describes=responses)
    )
    assert_same_rows(
        actual_df,
        [
            ("s.a", "id", ["a", "b"], True, False, False),
            ("s.a", "time", [], False, True, True),
        ],
    )


def test_schema_discovery_ignores_json_with_trailing_content(spark, tmp_path):
    # The malformed JSON is synthetic test data.
    malformed_json = '{"fields": [{"name": "id"}]},"k":1'
    responses = [
        dict(
            fetch_id=1,
            connection_name="c",
            object_name="A",
            fetched_at=JUNE,
            http_status=200,
            body=malformed_json,
        )
    ]
    lines = records(
        "file_path folder line_text", ("a", "landing/usage", malformed_json)
    )
    data_dir = write_tables(tmp_path, source_describes=responses, feed_lines=lines)
    assert (
        drift.discover_source_fields(spark, data_dir).isEmpty()
        and streams.stream_feed_drift(spark, data_dir).isEmpty()
    )


def test_reports_lines_without_known_account(spark, tmp_path):
    accounts = records(
        "account_id is_deleted",
        (1, True),
        (1, False),
        (2, True),
        (2, None),
        (None, False),
    )
    lines = records(
        "line_id account_id", (10, 1), (20, 2), (20, 2), (30, 3), (40, None)
    )
    actual_df = quality.expect_known_account(
        spark, write_tables(tmp_path, raw_accounts=accounts, bronze_invoice_lines=lines)
    )
    expected = [
        *[(20, "dropped_account")] * 2,
        (30, "unknown_account"),
        (40, "no_account"),
    ]
    assert_same_rows(actual_df.select("line_id", "reason"), expected)


def test_each_expectation_is_evaluated_on_all_rows(spark, tmp_path):
    lines = records(
        "line_id qty amount status memo currency",
        (1, 1, Decimal(0), "PAID", "é" * 255, "EUR"),
        (2, 1, None, "paid ", "x" * 256, None),
        (None, 1, Decimal(-1), "void", None, "EUR"),
        (4, 0, Decimal(1), None, None, None),
    )
    expected = [
        ("amount_not_negative", "expect", 2, 2, 1),
        ("known_status", "expect", 2, 2, 1),
        ("short_memo", "expect", 3, 1, 1),
        ("has_key", "expect_or_drop", 3, 1, 0),
        ("positive_quantity", "expect_or_drop", 3, 1, 0),
        ("has_currency", "expect_or_fail", 2, 2, 1),
    ]
    assert_same_rows(
        quality.expectation_metrics(
            spark, write_tables(tmp_path, bronze_invoice_lines=lines)
        ),
        expected,
    )


def test_refresh_preview_counts_current_and_refreshed_rows(spark, tmp_path):
    bronze = records(
        "line_id sku qty amount",
        (1, "ß", 1, Decimal("1.005")),
        *[(2, None, 1, None)] * 2,
        (3, "x", 0, None),
    )
    silver = records(
        "line_key product_code quantity net_amount",
        (1, "SS", 1, Decimal("1.01")),
        (2, None, 1, None),
        (None,) * 4,
    )
    data_dir = write_tables(
        tmp_path, bronze_invoice_lines=bronze, silver_invoice_lines=silver
    )
    assert_same_rows(
        coverage.silver_refresh_preview(spark, data_dir),
        [(2, None, 1, None, 1, 2), (*[None] * 4, 1, 0)],
    )


def test_strict_mismatch_counts_and_causes(spark, tmp_path):
    bronze = records(
        "line_id status qty modified_at",
        (1, "Paid", 1, JUNE),
        (1, "open", 2, APRIL),
        (2, None, None, None),
    )
    silver = records(
        "line_key line_status quantity updated_at",
        (1, "paid", 3, JUNE),
        (2, None, 0, None),
    )
    spec = spec_row(
        "billing.line",
        target_details={
            "bronze_table": "bronze_invoice_lines",
            "silver_table": "silver_invoice_lines",
        },
        primary_keys=[{"source": "line_id", "target": "line_key"}],
        column_transforms=[
            {
                "name": "status",
                "target": "line_status",
                "compare": {"normalize": "lower(value)"},
            },
            {"name": "qty", "target": "quantity", "compare": {"tolerance": 1}},
        ],
    )
    data_dir = write_tables(
        tmp_path,
        bronze_invoice_lines=bronze,
        silver_invoice_lines=silver,
        dataflow_spec=[spec],
    )
    expected_counts = [("line", "line_status", 3, 1, 2), ("line", "quantity", 3, 1, 3)]
    assert_same_rows(
        reconciliation.column_mismatch_counts(spark, data_dir), expected_counts
    )
    causes = comparisons.mismatches_by_cause(spark, data_dir).filter("mismatches > 0")
    assert_same_rows(causes, [("quantity", 3, 1, 1, 1), ("line_status", 1, 0, 1, 0)])


def test_schema_widening_preserves_values(spark, tmp_path):
    # The malformed line is synthetic test data.
    lines = records(
        "file_path arrived_at line_text",
        (
            "a",
            JANUARY,
            '{"reading_id": 1, "n": 9007199254740993, "v": 1.10, "late": null}',
        ),
        ("a", JUNE, '{"reading_id": 9} x'),
        ("b", APRIL, '{"n": 0.5, "o": {"a": [1, "1"]}, "v": {"b": 1e3}}'),
        ("b", APRIL, " "),
        ("c", JUNE, '{"late": true, "v": "\\u00e9"}'),
    )
    expected = [
        (1, "1", "reading_id", "integer", "integer", "1", None, None),
        (1, "1", "n", "integer", "number", None, 9007199254740992.0, None),
        (1, "1", "v", "number", "string", "1.10", None, None),
        (1, *[None] * 7),
        (2, None, "n", "number", "number", None, 0.5, None),
        (2, None, "o", "object", "object", None, None, '{"a":[1,"1"]}'),
        (2, None, "v", "string", "string", '{"b": 1e3}', None, None),
        (3, None, "late", "boolean", "boolean", "true", None, None),
        (3, None, "v", "string", "string", "é", None, None),
    ]
    assert_same_rows(
        landing.land_feed_schema_widening(
            spark, write_tables(tmp_path, device_feed_lines=lines)
        ),
        expected,
    )
    assert landing.land_feed_schema_widening(
        spark, write_tables(tmp_path, device_feed_lines=[])
    ).isEmpty()
