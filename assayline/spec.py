"""Entity specs: source, column mappings, data quality expectations and comparison rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from assayline.functions.expressions import quote_identifier

# Latest supported spec format. Specs declare the version they require in framework_min_version.
ENGINE_VERSION = "1.3.0"

SPEC_TABLE = "dataflow_spec"
SPEC_SCHEMA = """
    dataflow_id string, dataflow_group string, entity string, source_format string,
    source_details map<string,string>, target_details map<string,string>,
    select_columns array<string>, primary_keys string, column_transforms string,
    data_quality_expectations string, table_properties map<string,string>,
    cluster_by array<string>, is_active boolean, framework_min_version string, spec_version int
"""

# Values of source_format.
TABLE_FORMAT = "delta"
FILES_FORMAT = "cloudfiles"
CONNECTOR_FORMAT = "lakeflow_connect"

# Bronze ingestion modes: streamed from files, snapshotted from a raw table, or loaded externally.
STREAM = "stream"
SNAPSHOT = "snapshot"
EXTERNAL = "external"

# Keys of data_quality_expectations: the action to take when a row fails a rule.
WARN = "expect"
WARN_ALIAS = "expect_or_warn"
DROP = "expect_or_drop"
FAIL = "expect_or_fail"

# Identifiers available to spec SQL: the bronze table in a transform, the input value in a normalizer.
BRONZE_ALIAS = "src"
PLACEHOLDER = "value"


@dataclass(frozen=True)
class ColumnRule:
    """Defines how the silver column ``target`` is derived from bronze and how the two are compared."""

    name: str
    target: str
    transform: str | None = None
    compared: bool = True
    normalize: str | None = None
    tolerance: float | None = None

    @property
    def sql(self) -> str:
        """The SQL expression that computes the silver column from bronze."""
        return self.transform or f"{BRONZE_ALIAS}.{quote_identifier(self.name)}"


@dataclass(frozen=True)
class KeyPair:
    """Maps an untransformed business key column in bronze to its name in silver."""

    source: str
    target: str


@dataclass(frozen=True)
class Expectation:
    """A named SQL predicate that rows should satisfy. False and null both fail."""

    name: str
    predicate: str
    action: str = WARN

    @classmethod
    def grouped(cls, predicates: Mapping[str, Mapping[str, str]]) -> list[Expectation]:
        """Build expectations from an ``{action: {name: predicate}}`` mapping."""
        return [
            cls(name, sql, action)
            for action, by_name in predicates.items()
            for name, sql in by_name.items()
        ]


@dataclass(frozen=True)
class EntitySpec:
    """Configuration for one source entity, constructed directly or loaded from a row of the spec table.

    ``problems`` holds the validation errors of a loaded row. Each job fails only on the errors
    relevant to it, so an entity without a key can still be ingested and logged.
    """

    dataflow_id: str
    entity: str
    bronze_table: str | None = None
    silver_table: str | None = None
    landing: str = EXTERNAL
    source_details: Mapping[str, str] = field(default_factory=dict)
    select_columns: Sequence[str] = ()
    keys: Sequence[KeyPair] = ()
    columns: Sequence[ColumnRule] = ()
    expectations: Sequence[Expectation] = ()
    table_properties: Mapping[str, str] = field(default_factory=dict)
    cluster_by: Sequence[str] = ()
    spec_version: int = 1
    problems: Sequence[str] = ()

    @property
    def owns_bronze(self) -> bool:
        return self.landing != EXTERNAL

    @property
    def cursor_column(self) -> str | None:
        return self.source_details.get("cursor_column") or None

    @property
    def input_table(self) -> str | None:
        """The upstream table that must be up to date before this entity is refreshed."""
        if self.landing == STREAM:
            return None
        return (
            self.source_details["raw_table"]
            if self.landing == SNAPSHOT
            else self.bronze_table
        )

    @property
    def written_tables(self) -> list[str]:
        tables = (
            [self.bronze_table, self.silver_table]
            if self.owns_bronze
            else [self.silver_table]
        )
        return [table for table in tables if table]
