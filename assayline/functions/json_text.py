"""Column expressions for strict JSON parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.expressions import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANK_LINE = r"^[ \t]*\r?\z"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
# A regex cannot match arbitrarily nested brackets, so this pattern is unrolled to 100 levels.
_NESTED = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING}|{inner})*+[\]}}]',
    range(100),
    "(?!)",
)
_NEXT_MEMBER = rf"\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+({_STRING}|[\w.+-]++|{_NESTED})"
# Matches Spark's output for a number, array or object that was parsed as a string.
_REFORMATTED_VALUE = r'^([\[{]|-?[0-9.]++(E-?[0-9]++)?\z|"?-?Infinity"?\z)'


def is_blank(line: Column) -> Column:
    """Check whether a line of a JSON file is blank."""
    return line.rlike(_BLANK_LINE)


def read_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one well-formed value of that type.

    A field with a type mismatch becomes null without affecting the other fields. ``from_json`` alone
    ignores trailing content and cannot distinguish malformed JSON from an object of nulls, so the
    text is wrapped in an envelope whose last field is only reached if everything before it is valid.
    The few values flagged as corrupt records are parsed again to check only their syntax.
    """
    parsed = F.from_json(
        _wrap_in_envelope(text),
        f"`$value` {data_type}, `$complete` boolean, `$complaint` string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "$complaint"},
    )
    value = let(
        parsed,
        lambda envelope: F.when(
            envelope["$complete"]
            & (envelope["$complaint"].isNull() | _fits_envelope(text)),
            envelope["$value"],
        ),
    )
    return F.when(_is_single_element(text), value)


def is_well_formed(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON value, and null otherwise."""
    return F.when(_is_single_element(text), _fits_envelope(text))


def extract_raw_fields(text: Column) -> Column:
    """Extract the ``key`` and raw ``value`` text of each top-level field of a well-formed JSON object.

    If a value is nested more than 100 levels deep, it and all subsequent values are null.
    """
    values = F.regexp_extract_all(text, F.lit(_NEXT_MEMBER))
    return F.arrays_zip(F.json_object_keys(text).alias("key"), values.alias("value"))


def extract_raw_value(parsed: Column, text: Column, key: str) -> Column:
    """Return the raw text of field ``key`` if it is a number, array or object, otherwise its ``parsed`` string.

    Spark's parser would rewrite ``1.10`` as ``1.1`` and drop digits beyond double precision.
    """
    raw_value = F.try_element_at(
        F.filter(extract_raw_fields(text), lambda field: field["key"] == key), F.lit(-1)
    )["value"]
    unquoted = let(raw_value, lambda value: F.when(~value.startswith('"'), value))
    return F.coalesce(F.when(parsed.rlike(_REFORMATTED_VALUE), unquoted), parsed)


def read_object_list(text: Column, element_type: str) -> Column:
    """Parse a JSON array of objects. Null or empty input yields an empty array; other invalid input yields null."""
    objects = let(
        read_json(text, f"array<{element_type}>"),
        lambda elements: F.when(
            F.forall(elements, lambda element: element.isNotNull()), elements
        ),
    )
    return F.when(text != "", objects).otherwise(F.array())


def object_keys(text: Column) -> Column:
    """Return the top-level keys of a JSON object, including duplicates, or null for any other input."""
    return F.when(is_well_formed(text), F.json_object_keys(text))


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate the entries of a JSON object by key, keeping the last occurrence."""

    def deduplicate(items: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(items["key"], index + 2, F.size(items)), entry["key"]
            )

        has_duplicates = F.size(F.array_distinct(items["key"])) < F.size(items)
        return F.when(has_duplicates, F.filter(items, is_last)).otherwise(items)

    return let(entries, deduplicate)


def variant_to_boolean(value: Column, absent: bool) -> Column:
    """Cast a ``variant`` field to boolean, returning ``absent`` for a missing key and null for a JSON null."""
    return F.when(value.isNull(), absent).otherwise(
        F.try_variant_get(value, "$", "boolean")
    )


def parse_tagged_fields(text: Column) -> Column:
    """Parse the top-level fields of a JSON object into a string map, or return null for any other input.

    The string ``"12"`` and the number ``12`` are identical once parsed as strings, so every JSON string,
    including keys, is prefixed with ``s`` to let :func:`tagged_value_type` distinguish them.
    """
    return read_json(
        F.regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"'), "map<string,string>"
    )


def strip_tag(key: Column) -> Column:
    return F.substr(key, F.lit(2))


def tagged_value_type(value: Column) -> Column:
    """Infer the JSON type of a value returned by :func:`parse_tagged_fields`."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.rlike("^-?[0-9]+$"), "number")
        .when(value.try_cast("bigint").isNotNull(), "integer")
        .when(value.try_cast("decimal(38,0)").isNotNull(), "big_integer")
        .otherwise("huge_integer")
    )


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(F.lit('{"$value":'), text, F.lit(',"$complete":true}'))


def _fits_envelope(text: Column) -> Column:
    return F.from_json(
        _wrap_in_envelope(text), "`$complete` boolean", _STRICT_JSON_OPTIONS
    )["$complete"]


def _is_single_element(text: Column) -> Column:
    """Reject input such as ``1,"k":2``, which is valid inside the envelope object but not inside an array."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
