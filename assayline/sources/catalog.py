"""Manage external Parquet tables in the Spark catalog. Table names are passed as SQL identifiers."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from assayline.errors import ForeignTableError
from assayline.functions.expressions import quote_identifier

# Spark rejects these reserved table property keys, so they are stored with a prefix.
_RESERVED_PROPERTIES = {
    "collation",
    "comment",
    "external",
    "is_managed_location",
    "location",
    "owner",
    "path",
    "provider",
    "table_type",
}
_RESERVED_PREFIX = "user."


def create_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    properties: Mapping[str, str],
) -> None:
    """Create an external table that reads ``path`` recursively, unless the table already exists."""
    clause, params = _properties_clause(properties)
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet
            OPTIONS (recursiveFileLookup 'true') LOCATION :path {clause}""",
        {"path": path, **params},
    )


def create_view(
    spark: SparkSession, view: str, query: str, properties: Mapping[str, str]
) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    if properties:
        clause, params = _properties_clause(properties)
        spark.sql(f"ALTER VIEW {view} SET {clause}", params)


def unregister_table(spark: SparkSession, table: str) -> None:
    """Drop a view or external table from the catalog if it exists, leaving its data files in place."""
    if spark.catalog.tableExists(table):
        object_type = {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
            spark.catalog.getTable(table).tableType
        )
        if object_type is None:
            raise ForeignTableError(
                f"table {table} owns its files, so it is left alone"
            )
        spark.sql(f"DROP {object_type} IF EXISTS {table}")


def invalidate_table_cache(spark: SparkSession, table: str) -> None:
    """Invalidate the session's cached file listing. Unlike a refresh, this defers listing to the next read by name."""
    session_state = spark._jsparkSession.sessionState()
    session_state.catalog().invalidateCachedTable(
        session_state.sqlParser().parseTableIdentifier(table)
    )


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """The properties of a catalog entry under the names they were given. ``SHOW TBLPROPERTIES`` would mask some."""
    session_state = spark._jsparkSession.sessionState()
    metadata = session_state.catalog().getTableMetadata(
        session_state.sqlParser().parseTableIdentifier(table)
    )
    properties = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        metadata.properties()
    )
    user_keys = [
        key
        for key in properties
        if not (metadata.viewText().isDefined() and key.startswith("view."))
    ]
    return {
        key.removeprefix(_RESERVED_PREFIX) if _is_reserved(key) else key: properties[
            key
        ]
        for key in user_keys
    }


def repoint_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType,
    properties: Mapping[str, str],
    unset_keys: Collection[str] = (),
) -> None:
    """Point a table at a new location, set ``properties`` and remove the properties in ``unset_keys``.

    If the schema is unchanged, the location switches in a single catalog update. A Parquet table cannot
    replace its columns in place, so a schema change recreates the catalog entry without touching data files.
    """
    is_view = spark.catalog.getTable(table).tableType == "VIEW"
    if is_view or spark.table(table).schema.simpleString() != schema.simpleString():
        unregister_table(spark, table)
        create_table(spark, table, path, schema, properties)
        return
    spark.sql(f"ALTER TABLE {table} SET LOCATION :path", {"path": path})
    if properties:
        clause, params = _properties_clause(properties)
        spark.sql(f"ALTER TABLE {table} SET {clause}", params)
    if unset_keys:
        spark.sql(
            f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({', '.join(map(_property_key, unset_keys))})"
        )
    spark.catalog.refreshTable(table)


def _properties_clause(properties: Mapping[str, str]) -> tuple[str, dict[str, str]]:
    """Return a parameterized TBLPROPERTIES clause and its parameters, so values need no escaping."""
    params = {f"value{index}": value for index, value in enumerate(properties.values())}
    assignments = ", ".join(
        f"{_property_key(key)} = :{param_name}"
        for key, param_name in zip(properties, params)
    )
    return (f"TBLPROPERTIES ({assignments})" if assignments else ""), params


def _property_key(key: str) -> str:
    return quote_identifier(_RESERVED_PREFIX + key if _is_reserved(key) else key)


def _is_reserved(key: str) -> bool:
    """Return whether ``key`` is reserved. Already prefixed forms also count, which keeps prefixing reversible."""
    while key.startswith(_RESERVED_PREFIX):
        key = key.removeprefix(_RESERVED_PREFIX)
    return key in _RESERVED_PROPERTIES
