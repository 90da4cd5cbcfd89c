"""Column expressions that parse and validate rows of the spec table.

Both cross-spec reports and single-source jobs parse specs through this module, so they apply the
same defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline import spec
from assayline.functions.expressions import is_true, let, names_where, empty_to_null
from assayline.functions.json_text import (
    variant_to_boolean,
    deduplicate_entries,
    read_json,
    read_object_list,
)
from assayline.functions.versions import is_newer

_COLUMN_RULE_JSON = """struct<name: string, target: string, type: string, transform: string,
    compare: struct<enabled: variant, normalize: string, tolerance: string>>"""
_KEY_PAIR_JSON = "struct<source: string, target: string>"
_ACTIONS = (spec.WARN, spec.WARN_ALIAS, spec.DROP, spec.FAIL)
_EXPECTATIONS = "array<struct<action: string, name: string, predicate: string>>"


def is_active() -> Column:
    """Check whether the spec is active. False and null both mark a tombstone."""
    return is_true(F.col("is_active"))


def needs_newer_engine() -> Column:
    return is_newer(F.col("framework_min_version"), spec.ENGINE_VERSION)


def source_detail(key: str) -> Column:
    """Look up ``key`` in ``source_details``, returning null if it is missing or empty."""
    return empty_to_null(F.col("source_details")[key])


def target_detail(key: str) -> Column:
    """Look up ``key`` in ``target_details``, returning null if it is missing or empty."""
    return empty_to_null(F.col("target_details")[key])


def landing() -> Column:
    source_format = F.col("source_format")
    return (
        F.when(
            (source_format == spec.FILES_FORMAT) & source_detail("path").isNotNull(),
            spec.STREAM,
        )
        .when(
            (source_format == spec.TABLE_FORMAT)
            & source_detail("raw_table").isNotNull(),
            spec.SNAPSHOT,
        )
        .otherwise(spec.EXTERNAL)
    )


def input_table() -> Column:
    """Return the spec's input table, or null for a file feed."""
    landing_mode = landing()
    return F.when(landing_mode == spec.SNAPSHOT, source_detail("raw_table")).when(
        landing_mode == spec.EXTERNAL, target_detail("bronze_table")
    )


def input_name() -> Column:
    """Return the spec's input table name or feed path."""
    return F.when(landing() == spec.STREAM, source_detail("path")).otherwise(
        input_table()
    )


def written_tables() -> Column:
    """Return the spec's distinct output tables: silver, plus bronze unless it is external."""
    bronze_table = F.when(landing() != spec.EXTERNAL, target_detail("bronze_table"))
    return F.array_distinct(
        F.array_compact(F.array(bronze_table, target_detail("silver_table")))
    )


def described_object() -> Column:
    """Return the source object to describe for the spec's live schema, or null if it cannot be described."""
    is_describable = F.col("source_format").isin(
        spec.TABLE_FORMAT, spec.CONNECTOR_FORMAT
    )
    return F.when(is_describable, source_detail("source_object"))


def connection() -> Column:
    """Return the spec's connection name, defaulting to the source's sample connection."""
    return F.coalesce(
        source_detail("connection"), F.concat("dataflow_group", F.lit("_sample"))
    )


def column_names() -> Column:
    """Parse only the ``name`` and ``target`` fields of ``column_transforms``; null if it is malformed."""
    return read_object_list(
        F.col("column_transforms"), "struct<name: string, target: string>"
    )


def column_rules() -> Column:
    """Parse ``column_transforms`` and apply defaults; null if it is malformed."""

    def apply_defaults(rule: Column) -> Column:
        compare = rule["compare"]
        return F.struct(
            rule["name"].alias("name"),
            rule["target"].alias("target"),
            rule["type"].alias("type"),
            empty_to_null(rule["transform"]).alias("transform"),
            is_true(variant_to_boolean(compare["enabled"], absent=True)).alias(
                "compared"
            ),
            compare["normalize"].alias("normalize"),
            compare["tolerance"].try_cast("double").alias("tolerance"),
        )

    return F.transform(
        read_object_list(F.col("column_transforms"), _COLUMN_RULE_JSON), apply_defaults
    )


def key_pairs() -> Column:
    """Parse ``primary_keys`` into an array of ``(source, target)`` structs; null if it is malformed."""
    return read_object_list(F.col("primary_keys"), _KEY_PAIR_JSON)


def quality_actions(data_type: str = "string") -> Column:
    """Parse ``data_quality_expectations`` into one ``data_type`` field per action; null unless it is a JSON object."""
    fields = ", ".join(f"{action}: {data_type}" for action in _ACTIONS)
    return read_json(F.col("data_quality_expectations"), f"struct<{fields}>")


def expectations() -> Column:
    """Return the effective rules as ``(action, name, predicate)`` structs, or null if they are malformed.

    Rules under the warn alias apply only when the warn action itself has none.
    """

    def collect_rules(parsed: Column) -> Column:
        def has_rules(key: str) -> Column:
            return ~parsed["texts"][key].isin("", "{}", "[]")

        def extract_rules(key: str, action: str) -> Column:
            entries = deduplicate_entries(F.map_entries(parsed["objects"][key]))
            rules = F.transform(
                entries,
                lambda rule: F.struct(F.lit(action), rule["key"], rule["value"]),
            )
            return F.when(has_rules(key), rules.cast(_EXPECTATIONS)).otherwise(
                F.array()
            )

        primary_rules, alias_rules = (
            extract_rules(key, spec.WARN) for key in (spec.WARN, spec.WARN_ALIAS)
        )
        warn_rules = F.when(has_rules(spec.WARN), primary_rules).otherwise(alias_rules)
        enforced_rules = [
            extract_rules(action, action) for action in (spec.DROP, spec.FAIL)
        ]
        return F.when(
            parsed["texts"].isNotNull(), F.concat(warn_rules, *enforced_rules)
        )

    # Parse as maps too: as strings, an object and a string containing that object are indistinguishable.
    actions = F.struct(
        quality_actions().alias("texts"),
        quality_actions("map<string,string>").alias("objects"),
    )
    return F.when(
        F.col("data_quality_expectations") != "", let(actions, collect_rules)
    ).otherwise(F.array())


def validate_spec_row(rules: Column, keys: Column, quality_rules: Column) -> Column:
    """Return the names of the checks a spec row fails, given its three parsed JSON columns (null if malformed)."""
    selected = F.col("select_columns")
    targets = F.array_compact(rules["target"])
    unselected = F.array_except(F.array_compact(rules["name"]), selected)
    checks = {
        "no_bronze_table": target_detail("bronze_table").isNull(),
        "no_silver_table": target_detail("silver_table").isNull(),
        "bad_transforms": rules.isNull(),
        "bad_keys": keys.isNull(),
        "bad_expectations": (F.col("data_quality_expectations") != "")
        & quality_rules.isNull(),
        "no_transforms": F.size(rules) == 0,
        "no_key": F.size(keys) == 0,
        "incomplete_transform": F.exists(
            rules, lambda rule: rule["name"].isNull() | rule["target"].isNull()
        ),
        "repeated_target": F.size(F.array_distinct(targets)) < F.size(targets),
        "unselected_column": (landing() != spec.EXTERNAL)
        & (F.size(selected) > 0)
        & (F.size(unselected) > 0),
    }
    return names_where(checks.items())
