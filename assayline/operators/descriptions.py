"""Parse stored responses from "describe object" API calls into schemas.

The input has one row per call: ``fetch_id``, ``connection_name``, ``object_name``, ``fetched_at``,
``http_status`` and the JSON ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from assayline.functions.expressions import (
    is_true,
    let,
    col_by_name,
    null_to_empty_array,
)
from assayline.functions.json_text import variant_to_boolean, read_json
from assayline.operators.skew import with_previous

OBJECT_KEY = ["connection_name", "object_name"]

# Field types whose values consist of several parts.
COMPOUND_TYPES = ["address", "location", "base64", "complexvalue"]

# DDL fragments for the field attributes to parse in addition to the name.
NAME_ATTRIBUTES = ""
TYPE_ATTRIBUTES = ", type: string"
ALL_ATTRIBUTES = """, type: string, nillable: variant, length: int, calculated: boolean,
    picklistValues: array<struct<value: string, active: boolean>>"""

_CHECKS_TYPE = "array<struct<column_name: string, check_name: string, checked_rows: bigint, violations: bigint>>"


def parse_described_fields(attributes: str) -> Column:
    """Parse a response's fields; null if the call failed, the body is malformed or a field has no name."""
    fields = read_json(
        F.col("body"), f"struct<fields: array<struct<name: string{attributes}>>>"
    )["fields"]
    valid_fields = let(
        fields,
        lambda parsed: F.when(
            F.forall(parsed, lambda field: field["name"].isNotNull()), parsed
        ),
    )
    return F.when(F.col("http_status") == 200, valid_fields)


def get_live_descriptions(
    describes: DataFrame, attributes: str = ALL_ATTRIBUTES
) -> DataFrame:
    """Return the ``fields`` of each object's latest response, or null if it failed or cannot be parsed.

    There is no fallback to an older response, because its schema may be stale.
    """
    response = F.max_by(
        F.struct("http_status", "body"), F.struct("fetched_at", "fetch_id")
    )
    latest = (
        describes.groupBy(OBJECT_KEY)
        .agg(response.alias("answer"))
        .select(*OBJECT_KEY, "answer.*")
    )
    return latest.select(
        *OBJECT_KEY, parse_described_fields(attributes).alias("fields")
    )


def build_object_catalog(describes: DataFrame) -> DataFrame:
    """Return the ordered ``fields``, in schema discovery format, of each object whose latest response is valid."""

    def to_catalog_field(field: Column) -> Column:
        active_choices = F.filter(
            field["picklistValues"], lambda choice: choice["active"]
        )
        return F.struct(
            field["name"].alias("name"),
            field["type"].alias("type"),
            variant_to_boolean(field["nillable"], absent=True).alias("nullable"),
            field["length"].alias("length"),
            null_to_empty_array(active_choices["value"]).alias("picklist_values"),
            is_true(field["calculated"]).alias("calculated"),
            is_true(field["type"].isin(COMPOUND_TYPES)).alias("compound"),
        )

    return get_live_descriptions(describes).select(
        *OBJECT_KEY,
        _explode_non_null(F.transform("fields", to_catalog_field)).alias("fields"),
    )


def build_field_catalog(object_catalog: DataFrame) -> DataFrame:
    """Explode an object catalog into one row per field."""
    return object_catalog.select(
        *OBJECT_KEY, F.posexplode("fields").alias("index", "field")
    ).select(
        *OBJECT_KEY,
        (F.col("index") + 1).alias("position"),
        F.col("field.name").alias("field_name"),
        F.col("field.type").alias("field_type"),
        F.col("field.nullable").alias("is_nullable"),
        F.col("field.length").alias("max_length"),
        "field.picklist_values",
        "field.calculated",
        "field.compound",
    )


def detect_field_changes(describes: DataFrame) -> DataFrame:
    """Detect schema drift: fields ``added``, ``removed`` or ``retyped`` between consecutive valid responses."""

    def deduplicate_by_name(fields: Column) -> Column:
        return let(
            fields["name"],
            lambda names: F.filter(
                fields,
                lambda field, index: F.array_position(names, field["name"])
                == index + 1,
            ),
        )

    def classify_change(name: Column) -> Column:
        old_types = F.col("gone")
        new_types = F.col("come")
        kind = (
            F.when(~F.map_contains_key(old_types, name), "added")
            .when(~F.map_contains_key(new_types, name), "removed")
            .otherwise("retyped")
        )
        return F.struct(
            name.alias("field_name"),
            kind.alias("kind"),
            old_types[name].alias("old_type"),
            new_types[name].alias("new_type"),
        )

    fetch_cols = [*OBJECT_KEY, "fetch_id", "fetched_at"]
    fields = _explode_non_null(
        let(parse_described_fields(TYPE_ATTRIBUTES), deduplicate_by_name)
    )
    schemas = (
        describes.filter("http_status = 200")
        .select(*fetch_cols, fields.alias("fields"))
        .distinct()
    )
    schema_history = with_previous(
        schemas, OBJECT_KEY, "fetched_at", F.col("fields"), tie_breakers=["fetch_id"]
    )
    schema_diffs = schema_history.filter("previous != fields").select(
        *fetch_cols,
        F.map_from_entries(F.array_except("previous", "fields")).alias("gone"),
        F.map_from_entries(F.array_except("fields", "previous")).alias("come"),
    )
    return schema_diffs.select(
        *fetch_cols,
        F.inline(
            F.transform(
                F.array_union(F.map_keys("gone"), F.map_keys("come")), classify_change
            )
        ),
    )


def count_description_violations(
    df: DataFrame, describes: DataFrame, connection_name: str, object_name: str
) -> DataFrame:
    """Count the rows that violate the constraints in the object's latest description, per column and check.

    The checks are ``required``, plus ``length`` and ``picklist`` for string columns. They all run in one pass.
    """
    responses = describes.filter(
        (F.col("connection_name") == connection_name)
        & (F.col("object_name") == object_name)
    )
    catalog = build_object_catalog(responses).collect()
    fields_by_name = {
        field["name"]: field for field in reversed(catalog[0].fields if catalog else [])
    }

    checks = {}
    for column in df.schema:
        field, value = fields_by_name.get(column.name), col_by_name(column.name)
        if field is None:
            continue
        if field.nullable is False:
            checks[column.name, "required"] = value.isNull()
        if isinstance(column.dataType, StringType) and (field.length or 0) > 0:
            checks[column.name, "length"] = F.length(value) > field.length
        if isinstance(column.dataType, StringType) and field.picklist_values:
            checks[column.name, "picklist"] = value.isNotNull() & ~is_true(
                value.isin(field.picklist_values)
            )

    results = [
        F.struct(
            F.lit(column_name),
            F.lit(check_name),
            F.count("*"),
            F.count_if(is_violation),
        )
        for (column_name, check_name), is_violation in checks.items()
    ]
    return df.agg(F.array(*results).cast(_CHECKS_TYPE).alias("checks")).select(
        F.inline("checks")
    )


def _explode_non_null(value: Column) -> Column:
    """Return a generator column that drops rows where ``value`` is null. A filter would evaluate it twice."""
    return F.explode(F.array_compact(F.array(value)))
