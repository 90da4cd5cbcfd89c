"""SQL expression builders that normalize values for comparison during reconciliation."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from assayline.functions.expressions import parenthesize, quote_identifier
from assayline.spec import PLACEHOLDER

_LITERAL_OR_PLACEHOLDER = re.compile(
    rf"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|(?<![\w.]){PLACEHOLDER}(?!\w)"""
)
_LITERAL_OR_IDENTIFIER = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`((?:[^`]|``)*)`|(\w+)"""
)


def apply_normalizer(expr: str, template: str | None) -> str:
    """Substitute ``expr`` for the placeholder in ``template``. A template without the placeholder is ignored.

    The placeholder is not replaced inside quotes or as part of a longer identifier.
    """
    if not template or PLACEHOLDER not in template:
        return expr
    return parenthesize(
        _LITERAL_OR_PLACEHOLDER.sub(lambda match: match.group(1) or expr, template)
    )


def find_referenced_columns(template: str | None, columns: Iterable[str]) -> list[str]:
    """Return the columns named in a normalizer template, ignoring its placeholder and string literals."""
    matches = _LITERAL_OR_IDENTIFIER.findall(apply_normalizer("0", template))
    identifiers = {
        (unquoted or quoted.replace("``", "`")).lower() for quoted, unquoted in matches
    }
    return [name for name in columns if name.lower() in identifiers - {"", "0"}]


def as_number(expr: str) -> str:
    """Cast ``expr`` to double for a tolerance comparison, treating null as 0."""
    return f"coalesce(CAST({expr} AS DOUBLE), 0D)"


def values_differ(source: str, target: str, tolerance: float | None) -> str:
    """Build a null-safe mismatch predicate for two normalized values. A NaN difference exceeds any tolerance."""
    if tolerance is None:
        return f"(NOT ({source} <=> {target}))"
    return f"(abs({source} - {target}) > double('{float(tolerance)}'))"


def to_orderable(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively convert ``expr`` to a type that Spark can compare for equality.

    Maps become sorted entry arrays, so entry order is ignored, and variants become JSON strings.
    Expressions that contain neither are returned unchanged.
    """
    if isinstance(data_type, VariantType):
        return f"to_json({expr})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({to_orderable(f'map_entries({expr})', ArrayType(entry_type), depth)})"
    if isinstance(data_type, ArrayType):
        element = f"element_{depth}"
        converted = to_orderable(element, data_type.elementType, depth + 1)
        return (
            expr
            if converted == element
            else f"transform({expr}, {element} -> {converted})"
        )
    if isinstance(data_type, StructType):
        fields = {
            f"{expr}.{quote_identifier(field.name)}": field for field in data_type
        }
        converted = {
            path: to_orderable(path, field.dataType, depth)
            for path, field in fields.items()
        }
        if any(sql != path for path, sql in converted.items()):
            members = ", ".join(
                f"{sql} AS {quote_identifier(fields[path].name)}"
                for path, sql in converted.items()
            )
            return f"if({expr} IS NULL, NULL, struct({members}))"
    return expr


def digest(fields: Iterable[StructField]) -> list[str]:
    """Build two 64-bit hash expressions over the given columns, to avoid shuffling the full values.

    Spark's hash skips nulls, so ``(1, null)`` and ``(null, 1)`` would collide. To prevent this, each
    scalar is hashed with a null flag, and nested values are hashed as JSON strings.
    """

    def to_hash_input(field: StructField) -> str:
        column = quote_identifier(field.name)
        is_nested = isinstance(
            field.dataType, (ArrayType, MapType, StructType, VariantType)
        )
        return (
            f"to_json(array({to_orderable(column, field.dataType)}))"
            if is_nested
            else f"{column} IS NULL, {column}"
        )

    hash_inputs = [to_hash_input(field) for field in fields]
    return [f"xxhash64({', '.join([str(seed), *hash_inputs])})" for seed in (0, 1)]
