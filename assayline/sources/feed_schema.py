"""The schema of a JSON feed that declares none, learnt from every line that arrives."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from assayline.functions.json_text import (
    kind_of_tagged,
    last_entries,
    tagged_fields,
    untagged,
)
from assayline.sources.feeds import LINE

# Objects and lists hold variants, so a nested field that comes late or changes kind needs no rewrite.
_TYPE_OF_KIND = {
    "null": StringType(),
    "integer": LongType(),
    "big_integer": DecimalType(38, 0),
    "huge_integer": StringType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
    "object": MapType(StringType(), VariantType()),
    "array": ArrayType(VariantType()),
    "string": StringType(),
}
_NUMBERS_NARROW_TO_WIDE = ["integer", "big_integer", "huge_integer", "number"]


def widened_kinds(
    known: Mapping[str, str], lines: DataFrame, only: Collection[str] = ()
) -> dict[str, str]:
    """The ``known`` kind of each field, with the fields and widenings that it takes to hold all of ``lines``.

    Known fields keep their place. With ``only``, other keys are ignored.
    """
    tagged = lines.select(
        F.inline(last_entries(F.map_entries(tagged_fields(F.col(LINE)))))
    )
    fields = tagged.select(
        untagged(F.col("key")).alias("key"), kind_of_tagged(F.col("value"))
    )
    if only:
        fields = fields.filter(F.col("key").isin(list(only)))
    kinds = dict(known)
    for key, kind in sorted(fields.distinct().collect()):
        kinds[key] = _common_kind(kinds.get(key, "null"), kind)
    return kinds


def schema_of(kinds: Mapping[str, str]) -> StructType:
    return StructType(
        [StructField(key, _TYPE_OF_KIND[kind]) for key, kind in kinds.items()]
    )


def value_kind(kind: str) -> str:
    """A learnt kind as JSON knows it, whatever type its size made it take."""
    return {"big_integer": "integer", "huge_integer": "integer", "null": "string"}.get(
        kind, kind
    )


def _common_kind(*kinds: str) -> str:
    values = set(kinds) - {"null"} or {"null"}
    if values.issubset(_NUMBERS_NARROW_TO_WIDE):
        return max(values, key=_NUMBERS_NARROW_TO_WIDE.index)
    return values.pop() if len(values) == 1 else "string"
