"""Tests for file feed ingestion: formats, malformed records, schema inference and restarts."""

import json
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayline import EntitySpec, Feed, LandingZone
from assayline.errors import FeedError, SpecError
from assayline.sources.feed_archive import archived_path, restore_files, restore_records
from assayline.sources.feed_schema import to_json_kind, infer_field_kinds
from assayline.sources.feeds import LINE_COLUMN, RECORD_COLUMN
from assayline.streaming.landing import BronzeTable, land_feed, get_inferred_kinds
from tests.support import assert_same_rows, frame, fail_once_after

BRONZE = BronzeTable("bronze")
ARCHIVE_SCHEMA = "file_path string, line_no int, line_text string"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def write_lines(path: Path, *lines: str):
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def landed(warehouse, feed, table=BRONZE):
    land_feed(warehouse, feed, table)
    return warehouse.read(table.name).drop(RECORD_COLUMN)


def test_malformed_json_and_type_mismatches_are_ingested_permissively(
    warehouse, folder
):
    null_row = (None, None)
    # The malformed lines are synthetic test data.
    cases = {
        '{"n": 1, "s": "caf\\u00e9", "other": 0}': (1, "café"),
        '{"n": 2, "s": ""}\r': (2, ""),
        '{"n": "3", "s": "text is no number"}': (None, "text is no number"),
        '{"n": 4.0, "s": true}': (None, "true"),
        '{"n": 99999999999999999999, "s": [1,2]}': (None, "[1,2]"),
        '{"N": 5, "s": "case matters"}': (None, "case matters"),
        '{"n": 6, "s": "cut': null_row,
        '{"n": 7} and more': null_row,
        '{"n": 8, "s": [1 2]}': null_row,
        '[{"n": 9}, {"n": 10}]': null_row,
        "{'n': 11}": null_row,
        "null": null_row,
        '{"n": 12, "s": "a"},"x":2': null_row,
        '5,"$value":{"n": 13}': null_row,
        '{"n": 14}],[1': null_row,
    }
    write_lines(folder / "a.json", *cases, "", " \t")
    assert_same_rows(
        landed(warehouse, Feed(str(folder), schema="n bigint, s string")),
        cases.values(),
    )


def test_string_column_preserves_raw_json_of_non_string_values(warehouse, folder):
    raw_values = [
        "1.10",
        "1e3",
        "-0",
        "1E999",
        "12345678901234567890.123",
        '[1.0, {"s": "]\\u00e9\\""}]',
        "[" * 90 + "]" * 90,
    ]
    lines = [
        f'{{"o": {{"s": 2.50}}, "s": 0.0, "\\u0073" : {value} }}'
        for value in raw_values
    ]
    write_lines(
        folder / "a.json",
        *lines,
        '{"s": "1.\\u0031"}',
        f'{{"s": [{"1.50," * 50_000}1]}}',
    )
    expected = [*raw_values, "1.1", f"[{'1.50,' * 50_000}1]"]
    assert_same_rows(
        landed(warehouse, Feed(str(folder), schema="s string")), zip(expected)
    )


def test_csv_fields_map_to_columns_by_position(warehouse, folder):
    # The malformed lines are synthetic test data.
    cases = {
        '1,1.005,2025-01-02,"a, ""b"""': (
            1,
            Decimal("1.01"),
            date(2025, 1, 2),
            'a, "b"',
        ),
        "2,-1.005,2025-02-30, c:\\new ,surplus": (
            2,
            Decimal("-1.01"),
            None,
            " c:\\new ",
        ),
        'x,"1,200.50",2025,""': (None, None, None, None),
        '4,,,"ends in \\"': (4, None, None, "ends in \\"),
        "#5": (None, None, None, None),
        "6": (6, None, None, None),
        "id,amount,day,note": (None, None, None, "note"),
    }
    write_lines(folder / "a.csv", "id,amount,day,note", "", *cases, " \t")
    feed = Feed(
        str(folder), "csv", "id bigint, amount decimal(6,2), day date, note string"
    )
    assert_same_rows(landed(warehouse, feed), cases.values())


@pytest.mark.parametrize("file_format", ["parquet", "orc", "xml"])
@pytest.mark.parametrize("schema", ["id bigint, name string", None])
def test_ingests_self_describing_formats(spark, warehouse, folder, file_format, schema):
    rows = [
        (1, "Fish & 'Chips' <ü>"),
        (1, "Fish & 'Chips' <ü>"),
        (2, None),
        (None, None),
    ]
    writer = (
        frame(spark, "id bigint, name string", rows).coalesce(1).write.mode("append")
    )
    writer.format(file_format).option("rowTag", "row").save(str(folder))
    assert_same_rows(landed(warehouse, Feed(str(folder), file_format, schema)), rows)


def test_parquet_schemas_are_merged_across_files(spark, warehouse, folder):
    for schema, row in (
        ("id int", (1,)),
        ("id int, note string", (2, "new")),
        ("id int", (3,)),
    ):
        frame(spark, schema, [row]).write.mode("append").parquet(str(folder))
    assert_same_rows(
        landed(warehouse, Feed(str(folder), "parquet")),
        [(1, None), (2, "new"), (3, None)],
    )


def test_unreadable_feed_error_includes_path(warehouse, folder):
    for feed in (
        Feed(str(folder / "typo"), schema="n int"),
        Feed(str(folder), "parquet"),
    ):
        with pytest.raises(FeedError, match=folder.name):
            land_feed(warehouse, feed, BRONZE)


def test_column_selection_sets_order_and_rejects_unknown_columns(warehouse, folder):
    write_lines(folder / "a.csv", "a,b,c", "1,2,3")
    feed = Feed(str(folder), "csv")
    assert_same_rows(
        landed(warehouse, feed, BronzeTable("bronze", ["c", "a"])), [("3", "1")]
    )
    with pytest.raises(SpecError):
        land_feed(warehouse, feed, BronzeTable("other", ["d"]))


def test_files_are_ingested_exactly_once_regardless_of_age(warehouse, folder):
    feed = Feed(str(folder), schema="n bigint")
    assert landed(warehouse, feed).count() == 0
    write_lines(folder / "a.json", '{"n": 1}')
    assert [landed(warehouse, feed).count() for _ in range(2)] == [1, 1]
    write_lines(folder / "sent-again.json", '{"n": 1}')
    os.utime(folder / "sent-again.json", (1e9, 1e9))
    assert [landed(warehouse, feed).count() for _ in range(2)] == [2, 2]


def test_missing_checkpoint_for_existing_table_raises(
    warehouse, folder, tmp_path, monkeypatch
):
    feed = Feed(str(folder), schema="n bigint")
    write_lines(folder / "a.json", '{"n": 1}')
    land_feed(warehouse, feed, BRONZE)
    monkeypatch.setattr(
        warehouse, "checkpoint_folder", lambda _: str(tmp_path / "lost")
    )
    with pytest.raises(FeedError, match="checkpoint is gone"):
        land_feed(warehouse, feed, BRONZE)


@pytest.mark.parametrize("schema", ["n bigint", None])
def test_failure_between_write_and_commit_creates_no_duplicates(
    warehouse, folder, schema
):
    for file_index in range(3):
        write_lines(folder / f"{file_index}.json", f'{{"n": {file_index}}}')
    feed = Feed(str(folder), schema=schema, options={"maxFilesPerTrigger": "1"})
    table = BronzeTable("bronze", cluster_by=["n"])
    with fail_once_after(warehouse, "append", calls=2), pytest.raises(
        StreamingQueryException
    ):
        land_feed(warehouse, feed, table)
    assert_same_rows(landed(warehouse, feed, table), [(0,), (1,), (2,)])


def test_inferred_schema_is_compatible_with_all_values(warehouse, folder):
    # The malformed lines are synthetic test data.
    write_lines(
        folder / "a.json",
        '{"count": 1, "ratio": 1, "code": 1, "flag": true, "nothing": null, "nested": {}, "list": [], "big": 1}',
        '{"ratio": 1.0, "code": "", "nested": {"a": 1}, "list": [1, "x"], "big": 99999999999999999999, "q\\"": "7"}',
        '{"cut": 1',
        '[{"inside": 1}]',
    )
    bronze_df = landed(warehouse, Feed(str(folder)))
    assert dict(bronze_df.dtypes) == {
        "big": "decimal(38,0)",
        "code": "string",
        "count": "bigint",
        "flag": "boolean",
        "list": "array<variant>",
        "nested": "map<string,variant>",
        "nothing": "string",
        'q"': "string",
        "ratio": "double",
    }
    expected = [("1", "[]"), ("", '[1,"x"]'), (None, None), (None, None)]
    assert_same_rows(bronze_df.select("code", F.to_json("list")), expected)


def test_inferred_schema_evolves_across_restarts(warehouse, folder):
    feed = Feed(str(folder))
    write_lines(folder / "a.json", '{"n": 1, "later": null}')
    land_feed(warehouse, feed, BRONZE)
    write_lines(folder / "b.json", '{"n": 2, "N": true}')
    assert landed(warehouse, feed).dtypes == [
        ("later", "string"),
        ("n", "bigint"),
        ("N_", "boolean"),
    ]
    write_lines(folder / "c.json", '{"n": "n/a", "later": 5}')
    expected = [(None, "1", None), (None, "2", True), (5, "n/a", None)]
    assert_same_rows(landed(warehouse, feed), expected)
    assert_same_rows(landed(warehouse, feed), expected)


def write_file(spark, file_format, folder, file_index):
    """Write one of three sample files; the first has a minimal schema for its format."""
    # The malformed lines are synthetic test data.
    lines_by_format = {
        "json": [
            ["{}", "junk", '{"a":'],
            ['{"a": 9007199254740993, "b": {"c": [1]}}', '{"a": 0.50}'],
            ['{"a": "x", "b": ""}'],
        ],
        "csv": [["a,b", "1,2"], ["", "b,a,c", "3,4,5"], ["c", "6"]],
    }
    schema_row_pairs = [
        ("a int", (1,)),
        ("a int, b struct<c: int>", (2, (3,))),
        ("b struct<c: int, d: string>", ((4, "x"),)),
    ]
    if file_format in lines_by_format:
        write_lines(
            folder / f"{file_index} [%].{file_format}",
            *lines_by_format[file_format][file_index],
        )
    else:
        writer = (
            frame(
                spark, schema_row_pairs[file_index][0], schema_row_pairs[file_index][1:]
            )
            .coalesce(1)
            .write.mode("append")
        )
        writer.format(file_format).option("rowTag", "row").save(str(folder))


@pytest.mark.parametrize(
    ("file_format", "columns", "expected"),
    [
        (
            "json",
            ["a", "b"],
            [
                *[(None, None)] * 3,
                ("9007199254740993", '{"c": [1]}'),
                ("0.50", None),
                ("x", ""),
            ],
        ),
        (
            "csv",
            ["a", "b", "c"],
            [("1", "2", None), ("4", "3", "5"), (None, None, "6")],
        ),
        *[
            (name, ["a", "b.c", "b.d"], [(1, None, None), (2, 3, None), (None, 4, "x")])
            for name in ("parquet", "orc", "xml")
        ],
    ],
)
def test_incremental_loads_match_full_load(
    spark, warehouse, folder, file_format, columns, expected
):
    feed = Feed(str(folder), file_format)
    for file_index in range(3):
        write_file(spark, file_format, folder, file_index)
        land_feed(warehouse, feed, BRONZE)
    for table in (BRONZE, BronzeTable("at_once")):
        assert_same_rows(landed(warehouse, feed, table).select(columns), expected)


def test_failure_during_type_widening_loses_no_data(warehouse, folder):
    feed = Feed(str(folder))
    write_lines(folder / "a.json", '{"n": 1.10, "_record": 1}')
    land_feed(warehouse, feed, BRONZE)
    write_lines(folder / "a.json", "the landed file is no longer needed")
    write_lines(folder / "b.json", '{"n": "x"}')
    with fail_once_after(warehouse, "replace", calls=1), pytest.raises(
        StreamingQueryException
    ):
        land_feed(warehouse, feed, BRONZE)
    assert_same_rows(
        landed(warehouse, feed).select("n", "_record_"), [("1.10", 1), ("x", None)]
    )


def test_inference_keeps_oversized_integers_and_uses_last_duplicate_field(
    warehouse, folder
):
    write_lines(
        folder / "a.json",
        f'{{"huge": {10**50}, "twice": "x", "twice": 1}}',
        '{"huge": 1}',
    )
    assert_same_rows(
        landed(warehouse, Feed(str(folder))), [(str(10**50), 1), ("1", None)]
    )
    assert list(
        map(to_json_kind, get_inferred_kinds(warehouse, BRONZE.name).values())
    ) == ["integer", "integer"]


def test_schema_inference_has_no_field_limit(spark):
    lines = [(json.dumps({f"field{i}": i}),) for i in range(12_000)]
    assert (
        len(infer_field_kinds({}, frame(spark, f"{LINE_COLUMN} string", lines)))
        == 12_000
    )


def test_unselected_fields_are_not_stored(warehouse, folder):
    feed = Feed(str(folder))
    table = BronzeTable("bronze", ["n", "place.city"])
    write_lines(folder / "a.json", '{"n": 1.50, "private": "x"}')
    land_feed(warehouse, feed, table)
    write_lines(folder / "b.json", '{"n": "x", "place": {"city": "Ulm"}}')
    assert_same_rows(
        landed(warehouse, feed, table).selectExpr("n", "string(city)"),
        [("1.50", None), ("x", "Ulm")],
    )
    assert (
        warehouse.read("bronze")
        .filter(F.col(RECORD_COLUMN).contains("private"))
        .isEmpty()
    )


def test_selected_field_can_first_appear_in_later_batch(warehouse, folder):
    feed = Feed(str(folder))
    table = BronzeTable("bronze", ["b", "a"])
    write_lines(folder / "a.json", '{"a": 1, "c": 0}')
    assert_same_rows(landed(warehouse, feed, table), [(None, 1)])
    write_lines(folder / "b.json", '{"b": 2}')
    assert_same_rows(landed(warehouse, feed, table), [(None, 1), (2, None)])


def test_spec_can_define_feed_schema_and_options():
    zone = LandingZone("/zone", {"known": "a int"})

    def build_feed(**source_details):
        return zone.feed(EntitySpec("s.e", "e", source_details=source_details))

    assert build_feed(path="known") == Feed("/zone/known", "json", "a int")
    custom_feed = build_feed(
        path="hdfs://feeds/x", file_format="CSV", schema="b int", **{"option.sep": ";"}
    )
    assert custom_feed == Feed("hdfs://feeds/x", "csv", "b int", {"sep": ";"})


def test_restore_files_writes_part_files_and_preserves_paths(spark, warehouse, folder):
    paths = ["in/plain.csv", "in/50% + ü*[x]=.csv"]
    lines = [
        (path, line_no, str(line_no) if line_no > 1 else "")
        for path in paths
        for line_no in range(7, 0, -1)
    ]
    restore_files(frame(spark, ARCHIVE_SCHEMA, lines), str(folder), lines_per_part=3)
    assert sorted(
        part_file.read_text() for part_file in folder.rglob("*.txt")
    ) == sorted(["\n2\n3\n", "4\n5\n6\n", "7\n"] * 2)

    metadata_columns = {"file": archived_path(F.col("_metadata.file_path"))}
    land_feed(
        warehouse, Feed(str(folder), "text", "value string"), BRONZE, metadata_columns
    )
    assert_same_rows(
        warehouse.read("bronze"), [(text, path) for path, _, text in lines]
    )


def test_restore_records_writes_one_header_per_output_file(spark, warehouse, folder):
    file_lines = ["n", "", "3", "n", "5"]
    lines = [
        (path, line_no, text)
        for path in "abcd"
        for line_no, text in enumerate(file_lines, start=1)
    ]
    restore_records(
        frame(spark, ARCHIVE_SCHEMA, lines).repartition(3), str(folder), header="n"
    )
    assert [part_file.read_text()[:2] for part_file in folder.glob("*.txt")] == [
        "n\n"
    ] * 3
    assert_same_rows(
        landed(warehouse, Feed(str(folder), "csv", "n int")), [(3,), (None,), (5,)] * 4
    )
