"""Tests for replacing, appending to and resolving warehouse tables."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from assayline import TableFolder, Warehouse
from assayline.errors import ForeignTableError, MissingTableError, SpecError
from assayline.runtime import parallel_map
from assayline.sources.files import HadoopFileSystem
from tests.support import assert_same_rows, frame, fail_once_after

ID_SCHEMA = StructType().add("id", "long")


def catalog_properties(warehouse, table_name):
    rows = warehouse.spark.sql(
        f"SHOW TBLPROPERTIES {warehouse.identifier(table_name)}"
    ).collect()
    return {key: value for key, value in rows if not key.startswith("option.")}


def test_replace_overwrites_rows_and_preserves_properties(spark, warehouse):
    properties = {"note": "don't \\ ${expand}", "odd `key`": ""}
    warehouse.replace("numbers", spark.range(3), properties)
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 0"))
    assert_same_rows(spark.table(warehouse.identifier("numbers")), [(1,), (2,)])
    assert (
        warehouse.properties("numbers")
        == catalog_properties(warehouse, "numbers")
        == properties
    )


def test_replace_can_change_schema_and_remove_properties(spark, warehouse):
    warehouse.replace("numbers", spark.range(1), {"old": "1", "kept": "1"})
    warehouse.replace("numbers", spark.range(1), {"kept": "2"})
    assert (
        warehouse.properties("numbers")
        == catalog_properties(warehouse, "numbers")
        == {"kept": "2"}
    )
    warehouse.replace(
        "numbers", frame(spark, "word string, id int", [("one", 1)]), {"new": "3"}
    )
    assert_same_rows(warehouse.read("numbers"), [("one", 1)])
    assert (
        warehouse.properties("numbers")
        == catalog_properties(warehouse, "numbers")
        == {"new": "3"}
    )


def test_preserves_properties_reserved_or_redacted_by_spark(spark, warehouse):
    properties = {
        "owner": "sales",
        "location": "Oslo",
        "path": "north",
        "docs_url": "wiki/numbers",
    }
    for _ in range(2):
        warehouse.replace("numbers", spark.range(1), properties)
        assert warehouse.properties("numbers") == properties
        assert catalog_properties(warehouse, "numbers")["user.owner"] == "sales"
        assert warehouse.read("numbers").count() == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="lost"):
            write("numbers", failing_df)
        assert_same_rows(warehouse.read("numbers"), [(0,), (1,)])


def test_existing_reader_keeps_snapshot_after_replace(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", spark.range(5))
    assert (snapshot_df.count(), warehouse.read("numbers").count()) == (2, 5)


def test_append_rejects_incompatible_schema(spark, warehouse):
    warehouse.declare("numbers", ID_SCHEMA)
    for column_expr in ("string(id) AS id", "id AS number"):
        with pytest.raises(SpecError, match="declare"):
            warehouse.append("numbers", spark.range(1).selectExpr(column_expr))


def test_named_append_is_idempotent(spark, warehouse):
    warehouse.declare("numbers", ID_SCHEMA)
    for idempotency_key in ("first", "first", "second", None, None):
        warehouse.append("numbers", spark.range(1), once_as=idempotency_key)
    assert warehouse.read("numbers").count() == 4


def test_named_append_recovers_from_partial_rename(spark, warehouse, monkeypatch):
    def copy_one_file_and_fail(_, src_uri, dst_uri):
        src_path, dst_path = [Path(urlparse(uri).path) for uri in (src_uri, dst_uri)]
        if src_path.is_file():
            src_path.rename(dst_path)
            return
        dst_path.mkdir()
        shutil.copy(min(src_path.glob("*.parquet")), dst_path)
        raise RuntimeError("stopped by the test")

    warehouse.declare("numbers", ID_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(HadoopFileSystem, "rename", copy_one_file_and_fail)
        warehouse.append("numbers", spark.range(0, 3, 1, 3), once_as="batch")
    assert warehouse.unused_folders("numbers") == []
    warehouse.append("numbers", spark.range(3), once_as="batch")
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,), (2,)])


def test_compaction_preserves_rows_and_idempotency_keys(spark, warehouse):
    warehouse.declare("numbers", ID_SCHEMA, {"team": "a"})
    for batch_id in range(3):
        warehouse.append(
            "numbers", spark.range(batch_id, batch_id + 1), once_as=f"batch{batch_id}"
        )
    assert warehouse.unused_folders("numbers") == []
    warehouse.compact("numbers")
    warehouse.append("numbers", spark.range(2, 3), once_as="batch2")
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,), (2,)])
    assert (
        len(warehouse.read("numbers").inputFiles()),
        warehouse.properties("numbers"),
    ) == (1, {"team": "a"})
    assert [
        path.rpartition("/")[2] for path in warehouse.unused_folders("numbers")
    ] == ["data"]


def test_rewrite_recovers_from_failure_before_catalog_update(spark, warehouse):
    string_schema = StructType.fromDDL("id string")
    warehouse.replace("numbers", spark.range(1))
    with fail_once_after(HadoopFileSystem, "write_text", calls=1), pytest.raises(
        RuntimeError
    ):
        warehouse.declare("numbers", string_schema)
    warehouse.declare("numbers", string_schema)
    warehouse.append("numbers", frame(spark, "id string", [("n/a",)]))
    assert_same_rows(warehouse.read("numbers"), [("0",), ("n/a",)])


def test_root_path_can_contain_spaces(spark, warehouse, tmp_path):
    warehouse_with_spaces = Warehouse(
        spark, str(tmp_path / "data lake"), warehouse.database
    )
    for row_count in (1, 2):
        warehouse_with_spaces.replace("numbers", spark.range(row_count))
        assert warehouse_with_spaces.read("numbers").count() == row_count


def test_jobs_can_create_and_append_to_table_concurrently(spark, warehouse):
    def run_job(job_id):
        job_warehouse = Warehouse(spark, warehouse.root, warehouse.database)
        job_warehouse.declare("numbers", ID_SCHEMA)
        job_warehouse.append("numbers", spark.range(job_id, job_id + 1))

    parallel_map(spark, run_job, range(8))
    assert_same_rows(warehouse.read("numbers"), [(job_id,) for job_id in range(8)])


def test_declare_adds_and_widens_columns(spark, warehouse):
    warehouse.replace(
        "things", frame(spark, "id int, parts array<string>", [(1, ["a"])])
    )
    warehouse.declare("things", StructType.fromDDL("id int, extra string"))
    assert_same_rows(warehouse.read("things"), [(1, ["a"], None)])
    warehouse.declare("things", StructType.fromDDL("id string, parts string"))
    assert_same_rows(warehouse.read("things"), [("1", '["a"]', None)])


def test_reregisters_tables_missing_from_catalog(spark, warehouse):
    warehouse.replace("numbers", spark.range(9), {"team": "a"})
    warehouse.replace("numbers", spark.range(2))
    spark.sql(f"DROP TABLE {warehouse.identifier('numbers')}")
    new_warehouse = Warehouse(spark, warehouse.root, warehouse.database)
    assert new_warehouse.read("numbers").count() == 2
    assert catalog_properties(new_warehouse, "numbers") == {"team": "a"}


def test_qualified_names_resolve_to_other_databases(spark, warehouse):
    table_name = f"{warehouse.database}_silver.numbers"
    warehouse.replace(table_name, spark.range(2))
    warehouse.replace(f"spark_catalog.{table_name}", spark.range(3))
    assert spark.table(table_name).count() == 3


def test_other_catalog_is_writable_only_as_session_catalog_alias(spark, warehouse):
    table_name = f"Lake.{warehouse.database}.Numbers"
    with pytest.raises(ForeignTableError):
        warehouse.replace(table_name, spark.range(1))
    Warehouse(spark, warehouse.root, "other", catalog_alias="lake").replace(
        table_name, spark.range(2)
    )
    assert warehouse.read("numbers").count() == 2


def test_input_tables_are_copy_on_write(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    warehouse.inputs = TableFolder(spark, str(tmp_path))
    warehouse.replace("numbers", warehouse.read("numbers").filter("id = 0"))
    assert (
        warehouse.read("numbers").count(),
        warehouse.inputs.read("numbers").count(),
    ) == (1, 3)


def test_foreign_tables_are_read_only(spark, warehouse):
    table_name = f"default.{warehouse.database}"
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ForeignTableError):
        warehouse.replace(table_name, spark.range(1))
    assert warehouse.read(table_name).count() == 3


def test_rejects_unknown_and_unsafe_table_names(spark, warehouse):
    with pytest.raises(MissingTableError, match="nowhere"):
        warehouse.read("nowhere")
    with pytest.raises(SpecError):
        warehouse.replace("up/down", spark.range(1))
