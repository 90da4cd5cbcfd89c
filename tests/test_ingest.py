"""Tests for spec-driven ingestion: column mappings, expectations, dependency order, clustering and provenance."""

import logging
from dataclasses import replace
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from assayline import (
    ColumnRule,
    EntitySpec,
    Expectation,
    KeyPair,
    dry_run,
    ingest_entity,
    ingest_source,
)
from assayline.errors import (
    BlockedSourceError,
    ExpectationError,
    MissingTableError,
    SpecError,
)
from assayline.operators.layout import resolve_cluster_columns
from assayline.plans.ingest import refresh_silver
from assayline.plans.replay import changed_since_watermark, replay_changes
from assayline.queries.ingestion import write_clustered
from assayline.spec import DROP, FAIL, SNAPSHOT, WARN
from assayline.streaming.landing import BronzeTable, land_stream
from tests.support import (
    assert_same_rows,
    data_folder,
    frame,
    override_spark_conf,
    make_spec_df,
    spec_row,
    create_duckdb_connection,
)

IDENTITY_TRANSFORMS = [{"name": "id", "target": "id"}]
COLUMNS = [ColumnRule("id", "id"), ColumnRule("unit price", "price")]
SPEC = EntitySpec("shop.item", "item", "raw", "silver", columns=COLUMNS)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def shop(spark, warehouse):
    warehouse.replace(
        "raw",
        frame(
            spark,
            "id int, `unit price` int",
            [(1, 5), (1, 5), (2, -1), (3, None), (None, 9)],
        ),
    )
    return warehouse


def external_spec_row(name, bronze, silver, **fields):
    target_details = {"bronze_table": bronze, "silver_table": silver}
    return spec_row(
        f"shop.{name}",
        **{
            "target_details": target_details,
            "column_transforms": IDENTITY_TRANSFORMS,
            **fields,
        },
    )


def ingest(warehouse, *spec_rows, **options):
    warehouse.replace("dataflow_spec", make_spec_df(warehouse.spark, *spec_rows))
    return ingest_source(warehouse, "shop", **options)


def assert_clustered(df, column, hot_value):
    """Assert that files are sorted, their ranges overlap only at boundaries, and the hot value spans several files."""
    values_by_file = [
        pq.read_table(urlparse(path).path)[column].to_pylist()
        for path in df.inputFiles()
    ]
    sort_keys_by_file = sorted(
        [(value is not None, value or 0) for value in values]
        for values in values_by_file
        if values
    )
    assert all(values == sorted(values) for values in sort_keys_by_file)
    assert all(lower[-1] <= upper[0] for lower, upper in pairwise(sort_keys_by_file))
    assert sum(hot_value in values for values in values_by_file) > 1


def test_applies_transforms_and_ignores_declared_types(shop):
    transforms = [
        {"name": "id", "target": "item id", "type": "string", "transform": ""},
        {
            "name": "unit price",
            "target": "double",
            "transform": "src.`unit price` * 2 -- gross",
        },
    ]
    ingest(
        shop, external_spec_row("item", "raw", "silver", column_transforms=transforms)
    )
    assert shop.read("silver").dtypes == [("item id", "int"), ("double", "int")]
    assert_same_rows(
        shop.read("silver"), [(1, 10), (1, 10), (2, -2), (3, None), (None, 18)]
    )


def test_expectations_evaluate_all_rows_and_treat_null_as_failure(shop):
    expectations = Expectation.grouped(
        {
            WARN: {"cheap": "price < 6"},
            DROP: {"priced": "price >= 0", "keyed": "id > 0"},
        }
    )
    report = refresh_silver(
        shop, replace(SPEC, expectations=expectations), rejected_table="rejected"
    )
    assert (report.rows_in, report.rows_kept, list(report.failures.values())) == (
        5,
        2,
        [2, 2, 1],
    )
    assert_same_rows(shop.read("silver"), [(1, 5), (1, 5)])
    assert_same_rows(
        shop.read("rejected"),
        [(2, -1, ["priced"]), (3, None, ["priced"]), (None, 9, ["keyed"])],
    )


def test_fail_expectation_aborts_even_on_rows_that_would_be_dropped(shop):
    ingest_entity(shop, SPEC)
    expectations = Expectation.grouped(
        {DROP: {"priced": "price >= 0"}, FAIL: {"never_negative": "price >= 0"}}
    )
    with pytest.raises(ExpectationError, match="never_negative") as exc_info:
        ingest_entity(shop, replace(SPEC, expectations=expectations, spec_version=2))
    assert exc_info.value.violations == {"never_negative": 2}
    assert shop.read("silver").count() == 5
    assert shop.properties("silver")["ingest.spec_version"] == "1"


def test_provenance_overrides_conflicting_table_properties(shop):
    properties = {"team": "sales", "ingest.env": "mine", "unset": None}
    spec_fields = {
        "source_format": "delta",
        "source_details": {"raw_table": "raw"},
        "table_properties": properties,
    }
    ingest(
        shop,
        external_spec_row("item", "bronze", "silver", spec_version=4, **spec_fields),
        env="prod",
    )
    for table in ("bronze", "silver"):
        assert shop.properties(table) == {
            "team": "sales",
            "generated_by": "ingest_engine",
            "ingest.dataflow_id": "shop.item",
            "ingest.spec_version": "4",
            "ingest.framework_version": "1.3.0",
            "ingest.env": "prod",
        }


def test_external_bronze_is_never_written(shop):
    original_definition = shop.definition("raw")
    ingest(
        shop,
        external_spec_row(
            "item",
            "raw",
            "silver",
            source_format="Delta",
            source_details={"raw_table": "elsewhere"},
        ),
    )
    assert shop.definition("raw") == original_definition


def test_single_run_refreshes_tables_in_dependency_order(spark, shop):
    chained_specs = [
        external_spec_row("a", "second", "third"),
        external_spec_row("b", "FIRST", "second"),
        external_spec_row("c", "raw", "first"),
    ]
    ingest(shop, *chained_specs)
    shop.replace("raw", frame(spark, "id int", [(7,)]))
    ingest(shop, *chained_specs)
    assert_same_rows(shop.read("third"), [(7,)])


def test_tombstoned_specs_are_reported_and_their_tables_retained(shop, caplog):
    ingest(shop, external_spec_row("old", "raw", "old"))
    inactive_specs = [
        external_spec_row(
            "old", "gone", "old", is_active=False, framework_min_version="9.0.0"
        ),
        external_spec_row("older", "gone", "older", is_active=None),
    ]
    with caplog.at_level(logging.WARNING):
        report = ingest(shop, *inactive_specs)
    assert report.specs.tombstoned == ["shop.old", "shop.older"]
    assert "shop.old, shop.older" in caplog.text
    assert shop.read("old").count() == 5


@pytest.mark.parametrize(
    ("faulty", "error", "message"),
    [
        (
            [external_spec_row("b", "raw", "b", framework_min_version="1.10")],
            BlockedSourceError,
            "shop.b",
        ),
        (
            [external_spec_row("b", "raw", "b", column_transforms="[]")],
            SpecError,
            "no_transforms",
        ),
        (
            [
                external_spec_row(
                    "b", "raw", "b", data_quality_expectations='{"expect": 1}'
                )
            ],
            SpecError,
            "bad_expectations",
        ),
        (
            [external_spec_row("b", "c", "b"), external_spec_row("c", "b", "c")],
            SpecError,
            "loop",
        ),
        ([external_spec_row("b", "b", "b")], SpecError, "loop"),
        ([external_spec_row("b", "raw", "sound")], SpecError, "written by both"),
        ([external_spec_row("b", "gone", "b")], MissingTableError, "gone"),
    ],
)
def test_invalid_source_is_rejected_before_any_write(shop, faulty, error, message):
    with pytest.raises(error, match=message):
        ingest(shop, external_spec_row("a", "raw", "sound"), *faulty)
    assert not shop.has("sound")


def test_sql_errors_identify_spec_and_column(shop):
    with pytest.raises(SpecError, match="shop.item.*net"):
        ingest_entity(
            shop,
            replace(
                SPEC, columns=[*SPEC.columns, ColumnRule("id", "net", "src.gross - 1")]
            ),
        )
    with pytest.raises(SpecError, match="shop.item"):
        ingest_entity(shop, replace(SPEC, expectations=[Expectation("odd", "price >")]))


def test_dry_run_propagates_schemas_downstream_without_writing(spark, shop):
    def build_feed_spec_row(name, **details):
        details = {
            "source_format": "cloudfiles",
            "source_details": {"path": "/nowhere", **details},
        }
        return external_spec_row(name, f"{name}_bronze", name, **details)

    transforms = [{"name": "id", "target": "id", "transform": "src.id / 2"}]
    spec_rows = [
        external_spec_row("first", "raw", "first", column_transforms=transforms),
        external_spec_row("second", "first", "second"),
        build_feed_spec_row("declared", schema="id date"),
        build_feed_spec_row("undeclared"),
        external_spec_row("behind", "undeclared", "behind"),
    ]
    shop.replace("dataflow_spec", make_spec_df(spark, *spec_rows))
    id_types = {
        name: schema and schema["id"].dataType.simpleString()
        for name, schema in dry_run(shop, "shop").items()
    }
    assert [id_types[row["dataflow_id"]] for row in spec_rows] == [
        "double",
        "double",
        "date",
        None,
        None,
    ]
    assert not shop.has("first")

    invalid_spec = external_spec_row(
        "third",
        "second",
        "third",
        data_quality_expectations={"expect": {"priced": "price > 0"}},
    )
    shop.replace("dataflow_spec", make_spec_df(spark, *spec_rows, invalid_spec))
    with pytest.raises(SpecError, match="shop.third.*price"):
        dry_run(shop, "shop")


def test_cluster_columns_resolve_through_column_mappings():
    assert resolve_cluster_columns(
        ["ID", "day", "gone"], ["key", "day"], [("id", "key")]
    ) == ["key", "day"]


def test_clustering_spreads_hot_value_across_files(spark, warehouse, tmp_path):
    skewed_id_expr = (
        "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN nullif(id % 997, 0) ELSE id END AS id"
    )
    skewed_df = spark.range(0, 9000, 1, 8).selectExpr(skewed_id_expr)
    warehouse.replace("raw", skewed_df)
    spec = replace(
        SPEC,
        bronze_table="bronze",
        landing=SNAPSHOT,
        source_details={"raw_table": "raw"},
    )
    skewed_df.write.parquet(str(tmp_path / "feed"))
    stream_df = spark.readStream.schema(skewed_df.schema).parquet(
        str(tmp_path / "feed")
    )
    with override_spark_conf(spark, NO_COALESCE_CONF):
        ingest_entity(
            warehouse,
            replace(spec, columns=[ColumnRule("id", "key")], cluster_by=["id"]),
        )
        land_stream(warehouse, stream_df, BronzeTable("streamed", cluster_by=["id"]))
    for table, column in (("bronze", "id"), ("silver", "key"), ("streamed", "id")):
        assert_clustered(warehouse.read(table), column, hot_value=500)
        assert_same_rows(warehouse.read(table), skewed_df.collect())


def test_clustered_write_preserves_all_invoice_lines(spark):
    folder = data_folder("sf0.01")
    with override_spark_conf(spark, NO_COALESCE_CONF):
        clustered_df = write_clustered(spark, folder)
    expected_lines = create_duckdb_connection(folder).sql(
        "SELECT line_id, account_id, amount, modified_at FROM bronze_invoice_lines"
    )
    assert_same_rows(clustered_df.drop("file_name"), expected_lines.fetchall())
    keys_by_file = (
        clustered_df.fillna({"customer_key": -1})
        .toPandas()
        .groupby("file_name")
        .customer_key
    )
    key_ranges = sorted(zip(keys_by_file.min(), keys_by_file.max()))
    assert len(key_ranges) > 1
    assert all(lower[1] <= upper[0] for lower, upper in pairwise(key_ranges))


@pytest.mark.parametrize(
    ("mark", "expected"),
    [
        ("2025-01-02 00:00:00", [(1, 0), (2, 20), (2, 21), (None, 0)]),
        ("2025", [(1, 10), (2, 20), (2, 21), (None, 0)]),
    ],
)
def test_replay_replaces_all_rows_for_changed_keys_and_is_idempotent(
    spark, warehouse, mark, expected
):
    changes = [
        (1, 10, "2025-01-02"),
        (2, 20, "2025-01-01"),
        (2, 21, "2025-01-03"),
        (3, -1, "2025-01-03"),
        (None, 5, "2025-01-03"),
    ]
    bronze_df = frame(spark, "id int, `unit price` int, day string", changes)
    warehouse.replace(
        "raw", bronze_df.selectExpr("*", "CAST(day AS timestamp_ntz) AS at")
    )
    warehouse.replace(
        "silver",
        frame(spark, "id int, price int", [(1, 0), (2, 0), (2, 0), (3, 0), (None, 0)]),
    )
    spec = replace(
        SPEC,
        source_details={"cursor_column": "at"},
        keys=[KeyPair("id", "id")],
        expectations=[Expectation("priced", "price > 0", DROP)],
    )
    watermarks_df = frame(
        spark,
        "source string, entity string, last_value string",
        [("shop", "item", mark)],
    )
    for _ in range(2):
        replay_changes(
            warehouse, spec, changed_since_watermark(watermarks_df, "shop", spec)
        )
        assert_same_rows(warehouse.read("silver"), expected)
