"""Check built-in queries that have no SQL equivalent against a Python reference on the same tables."""

import json
from datetime import datetime
from functools import cache

import pyarrow.parquet as pq
import pytest
from assayline.queries.landing import land_feed_schema_widening
from tests.support import assert_same_rows, data_folder

PYTHON_TYPES_BY_KIND = {
    "integer": {int},
    "number": {int, float},
    "boolean": {bool},
    "object": {dict},
    "array": {list},
}


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="lossy"
    )


def try_parse_json(text, expected_type):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def parse_json_fields(line):
    """Map each non-null field of a JSON object to a (parsed value, text) tuple."""
    decoder = json.JSONDecoder()
    fields = {}
    rest = line.strip()
    while try_parse_json(line, dict) and rest != "}":
        key, end = decoder.raw_decode(rest := rest[1:].lstrip())
        value, end = decoder.raw_decode(rest := rest[end:].lstrip()[1:].lstrip())
        fields[key], rest = (
            value,
            value if isinstance(value, str) else rest[:end],
        ), rest[end:].lstrip()
    return {key: field for key, field in fields.items() if field[0] is not None}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_schema_widening_matches_python_reference(spark, tables):
    lines = read_table_rows(data_folder(tables), "device_feed_lines")
    run_by_file = {}
    for line in sorted(lines, key=lambda line: line["arrived_at"]):
        run_by_file.setdefault(
            line["file_path"],
            1 + sum(line["arrived_at"] >= datetime(2025, month, 1) for month in (3, 5)),
        )
    records = [
        (run_by_file[line["file_path"]], parse_json_fields(line["line_text"]))
        for line in lines
        if line["line_text"].strip()
    ]

    @cache
    def infer_type(key, last_run):
        types = {
            type(fields[key][0])
            for run, fields in records
            if key in fields and run <= last_run
        }
        return next(
            (
                name
                for name, allowed in PYTHON_TYPES_BY_KIND.items()
                if types <= allowed
            ),
            "string",
        )

    def build_expected_cell(run, key, value, text):
        final_type = infer_type(key, 3)
        nested = value if final_type in ("object", "array") else None
        number = float(text) if final_type == "number" else None
        return (
            key,
            infer_type(key, run),
            final_type,
            text if nested is number is None else None,
            number,
            nested,
        )

    expected = [
        (run, fields.get("reading_id", [None])[-1], *cell)
        for run, fields in records
        for cell in [
            build_expected_cell(run, key, *field) for key, field in fields.items()
        ]
        or [[None] * 6]
    ]
    actual_rows = land_feed_schema_widening(spark, data_folder(tables)).collect()
    assert_same_rows(
        [
            (*row[:-1], try_parse_json(row.nested_json, (dict, list)))
            for row in actual_rows
        ],
        expected,
    )
