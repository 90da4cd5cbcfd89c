"""Parquet tables in the Spark catalog, written so that readers never see a partial write."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from assayline.errors import ForeignTableError, MissingTableError, SpecError
from assayline.functions.expressions import col_by_name, quote_identifier
from assayline.runtime import new_scratch_path
from assayline.sources import catalog, changes
from assayline.sources.files import HadoopFileSystem
from assayline.sources.table_folder import TableFolder

SESSION_CATALOG = "spark_catalog"

_REBUILD = "__rebuild_"


@dataclass(frozen=True)
class TableDefinition:
    """A table's catalog metadata. A copy is stored with the data for sessions without a metastore.

    Paths are relative to the table folder. ``progress_folder`` holds the streaming checkpoint and the commit
    markers of idempotent appends. ``changes_folder`` holds a changeset that overrides rows by ``change_keys``.
    """

    revision: int = 0
    data_folder: str = "data"
    schema: StructType = field(default_factory=StructType)
    properties: Mapping[str, str] = field(default_factory=dict)
    progress_folder: str = "."
    changes_folder: str | None = None
    change_keys: Sequence[str] = ()

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        payload = json.loads(text)
        return cls(**{**payload, "schema": StructType.fromJson(payload["schema"])})


class Warehouse:
    """Reads and writes tables by name.

    Unqualified names resolve to ``database``; qualified names can refer to any table in the session.
    Names not found in the catalog fall back to the read-only ``inputs``, so writing to such a table
    modifies a copy. Tables are written as external tables under ``root`` in the session catalog.
    Specs with three-part names may refer to that catalog as ``catalog_alias``.

    Control tables live in ``control_schema``, which may be any ``catalog.schema`` and defaults to ``database``.

    A refresh writes a new folder and then updates the table location. An append writes to a staging
    folder and renames it into place. A table supports concurrent appends, but only one refresh at a time.
    Data is never deleted: :meth:`unused_folders` lists what a retention job can remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str,
        inputs: TableFolder | None = None,
        catalog_alias: str = SESSION_CATALOG,
        control_schema: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.inputs = inputs
        self.catalog_alias = catalog_alias
        self.control_schema = control_schema or database
        self._views: set[str] = set()
        self._definitions: dict[str, TableDefinition] = {}

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        inputs: str | None = None,
        control_schema: str | None = None,
    ) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, with read-only tables from ``inputs``."""
        input_folder = TableFolder(spark, inputs) if inputs else None
        root = new_scratch_path(spark, "warehouse")
        database = f"scratch_{uuid.uuid4().hex}"
        return cls(spark, root, database, input_folder, control_schema=control_schema)

    def identifier(self, name: str) -> str:
        """Return the table's canonical, quoted SQL identifier."""
        return ".".join(quote_identifier(part) for part in self._name_parts(name))

    def in_session_catalog(self, name: str) -> bool:
        return len(self._name_parts(name)) == 2

    def has(self, name: str) -> bool:
        return self._in_catalog(name) or (
            self.inputs is not None and self.inputs.has(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. Tables this warehouse owns are read as snapshots, unaffected by later writes."""
        if self._in_catalog(name):
            # Read by path: Spark caches the file listing of a table read by name and would miss later appends.
            if definition := self.definition(name):
                df = self._stored(name, definition.data_folder, definition.schema)
                if definition.changes_folder:
                    return changes.apply_changeset(
                        df,
                        self._stored_changes(name, definition),
                        definition.change_keys,
                    )
                return df
            table = self.identifier(name)
            if table in self._views:
                self.spark.catalog.refreshTable(table)
            return self.spark.table(table)
        if self.inputs is not None and self.inputs.has(name):
            return self.inputs.read(name)
        raise MissingTableError(f"table {name} does not exist")

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties from the catalog."""
        if not self._in_catalog(name):
            raise MissingTableError(f"table {name} is not in the catalog")
        return catalog.table_properties(self.spark, self.identifier(name))

    def definition(self, name: str) -> TableDefinition | None:
        """Return the table's latest definition, or None if this warehouse does not own it."""
        if not self._can_be_own(name):
            return None
        definition = self._definitions.get(self.identifier(name))
        cached_revision = definition.revision if definition else 0
        latest_revision = _find_last_sequence_number(
            lambda revision: self.files.exists(self._definition_path(name, revision)),
            cached_revision,
        )
        if latest_revision > cached_revision:
            definition = TableDefinition.from_json(
                self.files.read_text(self._definition_path(name, latest_revision))
            )
            self._definitions[self.identifier(name)] = definition
        return definition

    def checkpoint_folder(self, name: str) -> str:
        """Return the table's streaming checkpoint location, which is kept with the data so they stay in sync."""
        return f"{self._progress_folder(name)}/checkpoint"

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data folder of the table."""
        return f"{self._folder(name)}/data-{uuid.uuid4().hex}"

    def unused_folders(self, name: str) -> list[str]:
        """List superseded and uncommitted folders. Only delete them while no job or reader is active."""
        current = self._own(name)
        folder = self._folder(name)
        active_folders = (
            current.data_folder,
            current.progress_folder,
            current.changes_folder,
        )
        active_paths = [
            f"{self._path(name, relative_path)}/"
            for relative_path in active_folders
            if relative_path
        ]
        candidates = self.files.matches(f"{folder}/data*") + self.files.matches(
            f"{folder}{_REBUILD}*"
        )
        superseded = [
            path
            for path in candidates
            if not any(active.startswith(f"{path}/") for active in active_paths)
        ]

        def is_committed(part_name: str) -> bool:
            rename_started = self.files.exists(
                f"{self._path(name, current.data_folder)}/{part_name}"
            )
            return (
                rename_started
                or self._committed_part(name, part_name.rpartition(".")[0]) == part_name
            )

        staged = self.files.matches(f"{folder}/staging/*")
        return superseded + [
            path for path in staged if not is_committed(basename(path))
        ]

    def replace(
        self, name: str, rows: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the table with ``rows``. Existing properties are preserved if ``properties`` is None.

        ``rows`` may read from the table itself. A failed write leaves the table unchanged.
        """
        current = self._writable(name)
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        self._publish(
            name,
            current,
            properties,
            data_folder=basename(folder),
            schema=rows.schema,
            changes_folder=None,
        )

    def replace_keys(
        self,
        name: str,
        keys_df: DataFrame,
        rows: DataFrame,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Replace all rows matching ``keys_df`` with ``rows``, without reading or rewriting the rest.

        Uses merge-on-read: changes since the last :meth:`replace` or :meth:`compact` are stored next to
        the base files, and the table becomes a view over both. ``rows`` must be compatible with its schema.
        """
        current = self._writable(name)
        base = current or TableDefinition(
            schema=self.read(name).schema, data_folder=self.inputs.absolute(name)
        )
        changeset_df = changes.build_changeset(keys_df, rows.to(base.schema))
        if base.changes_folder:
            if list(base.change_keys) != keys_df.columns:
                raise SpecError(
                    f"table {name} has changes by another key; compact it first"
                )
            changeset_df = changes.merge_changesets(
                self._stored_changes(name, base), changeset_df, keys_df.columns
            )
        folder = self.new_folder(name)
        changeset_df.write.parquet(folder)
        layout = {
            "data_folder": base.data_folder,
            "changes_folder": basename(folder),
            "change_keys": keys_df.columns,
        }
        self._publish(name, current, properties, schema=base.schema, **layout)

    @contextmanager
    def rebuilding(self, name: str) -> Iterator[str]:
        """Yield a staging table name, then atomically swap in that table's data and stream progress on exit.

        The original table and its progress are unchanged until the block completes successfully.
        """
        current = self._writable(name)
        suffix = f"{_REBUILD}{uuid.uuid4().hex}"
        staging_table = ".".join(self._name_parts(name)) + suffix
        yield staging_table
        staged = self._own(staging_table)
        staging_dir = f"../{basename(self._folder(staging_table))}"
        folders = {
            "data_folder": f"{staging_dir}/{staged.data_folder}",
            "progress_folder": staging_dir,
            "changes_folder": None,
        }
        self._publish(name, current, staged.properties, schema=staged.schema, **folders)
        catalog.unregister_table(self.spark, self.identifier(staging_table))

    def compact(self, name: str) -> None:
        """Compact a table's small files into fewer large ones. Must not run concurrently with appends."""
        self.replace(
            name, self.read(name).hint("rebalance"), self._own(name).properties
        )

    def declare(
        self,
        name: str,
        schema: StructType,
        properties: Mapping[str, str] | None = None,
        recompute: Callable[[str], Column | None] = lambda _: None,
    ) -> None:
        """Create an empty table, or evolve the existing one, so that it accepts appends with ``schema``.

        New columns are null in existing rows. A type change or pending changeset triggers a rewrite.
        Retyped columns are cast, unless ``recompute`` returns an expression to derive them from the stored row.
        """
        current = self._writable(name)
        if current is None:
            self.files.make_folder(f"{self._folder(name)}/data")
            try:
                self._publish(name, None, properties, schema=schema)
            except FileExistsError:
                self.declare(name, schema, properties, recompute)
            return
        fields = {
            column.name: column for column in [*current.schema, *schema.toNullable()]
        }
        merged_schema = StructType(list(fields.values()))
        retyped_fields = [
            column
            for column in current.schema
            if fields[column.name].dataType != column.dataType
        ]
        if retyped_fields or current.changes_folder:
            conversions = {
                old.name: _convert_column(old, fields[old.name], recompute(old.name))
                for old in retyped_fields
            }
            self.replace(
                name,
                self.read(name).withColumns(conversions).to(merged_schema),
                properties,
            )
        elif len(merged_schema) > len(current.schema) or properties not in (
            None,
            current.properties,
        ):
            self._publish(name, current, properties, schema=merged_schema)
        elif current.revision > 1:
            # The job that saved this definition may have stopped before updating the catalog.
            self._repoint(name, current)

    def append(self, name: str, rows: DataFrame, once_as: str | None = None) -> None:
        """Atomically append ``rows`` to a declared table.

        ``once_as`` is an idempotency key: appends with the same key are applied only once, even if the
        table was rewritten between retries. The commit marker is written once the data files are complete.
        """
        current = self._own(name)
        staging_dir = f"{self._folder(name)}/staging"
        if current.changes_folder:
            raise SpecError(
                f"table {name} has replayed changes; declare it before appending"
            )
        declared = {
            (column.name, column.dataType.simpleString()) for column in current.schema
        }
        if undeclared := [column for column in rows.dtypes if column not in declared]:
            raise SpecError(
                f"table {name} has no columns {undeclared}; declare them before appending"
            )
        if not (part_name := once_as and self._committed_part(name, once_as)):
            part_name = f"{once_as or 'append'}.{uuid.uuid4().hex}"
            rows.write.parquet(f"{staging_dir}/{part_name}")
            if once_as:
                self.files.write_text(self._receipt(name, once_as), part_name)
        target_path = f"{self._path(name, current.data_folder)}/{part_name}"
        if self.files.exists(target_path):
            self.files.finish_rename(f"{staging_dir}/{part_name}", target_path)
        elif self.files.exists(f"{staging_dir}/{part_name}"):
            self.files.rename(f"{staging_dir}/{part_name}", target_path)
        catalog.invalidate_table_cache(self.spark, self.identifier(name))

    def has_append(self, name: str, once_as: str) -> bool:
        return self.files.exists(self._receipt(name, once_as))

    def define_view(self, name: str, query: str, redefine: bool = False) -> None:
        """Create a view. An existing view is replaced only if ``redefine`` is set."""
        create_clause = (
            "CREATE OR REPLACE VIEW" if redefine else "CREATE VIEW IF NOT EXISTS"
        )
        self.spark.sql(f"{create_clause} {self.identifier(name)} AS {query}")
        self._views.add(self.identifier(name))

    @cached_property
    def files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark)

    @cached_property
    def _absolute_root(self) -> str:
        """The absolute root path. The catalog and writers would resolve a relative path differently."""
        return self.files.absolute(self.root)

    def _name_parts(self, name: str) -> list[str]:
        qualified_name = name if "." in name else f"{self.database}.{name}"
        parts = [part.strip("`") for part in qualified_name.split(".")]
        if len(parts) > 2 and parts[0].lower() in (
            SESSION_CATALOG,
            self.catalog_alias.lower(),
        ):
            parts = parts[1:]
        # The session catalog is case-insensitive, but other catalogs may not be.
        return [part.lower() for part in parts] if len(parts) == 2 else parts

    def _can_be_own(self, name: str) -> bool:
        return all(part.replace("_", "a").isalnum() for part in self._name_parts(name))

    def _folder(self, name: str) -> str:
        if not self._can_be_own(name):
            raise SpecError(f"{name!r} is not a valid table name")
        return "/".join([self._absolute_root, *self._name_parts(name)])

    def _path(self, name: str, relative_path: str) -> str:
        return self.files.resolved(self._folder(name), relative_path)

    def _definition_path(self, name: str, revision: int) -> str:
        return f"{self._folder(name)}/definitions/{revision:010d}.json"

    def _progress_folder(self, name: str) -> str:
        return self._path(
            name, (self.definition(name) or TableDefinition()).progress_folder
        )

    def _receipt(self, name: str, once_as: str) -> str:
        return f"{self._progress_folder(name)}/appends/{once_as}"

    def _committed_part(self, name: str, once_as: str) -> str | None:
        marker_path = self._receipt(name, once_as)
        return (
            self.files.read_text(marker_path)
            if self.files.exists(marker_path)
            else None
        )

    def _stored(self, name: str, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            self._path(name, folder), recursiveFileLookup=True
        )

    def _stored_changes(self, name: str, definition: TableDefinition) -> DataFrame:
        return self._stored(
            name,
            definition.changes_folder,
            changes.build_changeset_schema(definition.schema),
        )

    def _in_catalog(self, name: str) -> bool:
        """Return whether the table is in the catalog, re-registering it from its saved definition if needed."""
        if self.spark.catalog.tableExists(self.identifier(name)):
            return True
        definition = self.definition(name)
        if definition:
            self._create(name, definition)
        return definition is not None

    def _own(self, name: str) -> TableDefinition:
        current = self.definition(name)
        if current is None:
            raise MissingTableError(
                f"no table {name} has been created under {self.root}"
            )
        return current

    def _writable(self, name: str) -> TableDefinition | None:
        if not self.in_session_catalog(name):
            raise ForeignTableError(
                f"table {name} belongs to another catalog, so it can only be read"
            )
        is_registered = self._in_catalog(name)
        current = self.definition(name) if is_registered else None
        if is_registered and current is None:
            raise ForeignTableError(
                f"table {name} was not created under {self.root}, so it is left alone"
            )
        return current

    def _publish(
        self,
        name: str,
        current: TableDefinition | None,
        properties: Mapping[str, str] | None,
        **updates,
    ) -> None:
        base = current or TableDefinition()
        updates |= {
            "schema": updates["schema"].toNullable(),
            "revision": base.revision + 1,
        }
        updated = replace(
            base,
            properties=dict(base.properties if properties is None else properties),
            **updates,
        )
        self.files.write_text(
            self._definition_path(name, updated.revision), updated.to_json()
        )
        if updated.changes_folder or base.changes_folder:
            catalog.unregister_table(self.spark, self.identifier(name))
        if current is None or updated.changes_folder or base.changes_folder:
            self._create(name, updated)
        else:
            self._repoint(
                name,
                updated,
                retired=current.properties.keys() - updated.properties.keys(),
            )

    def _create(self, name: str, definition: TableDefinition) -> None:
        table = self.identifier(name)
        folder = self._folder(name)
        path = self._path(name, definition.data_folder)
        database = table.rpartition(".")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
            {"path": folder.rpartition("/")[0]},
        )
        if definition.changes_folder:
            paths = path, self._path(name, definition.changes_folder)
            changes.create_view(
                self.spark,
                table,
                paths,
                definition.schema,
                definition.change_keys,
                definition.properties,
            )
        else:
            catalog.create_table(
                self.spark, table, path, definition.schema, definition.properties
            )

    def _repoint(
        self, name: str, definition: TableDefinition, retired: Collection[str] = ()
    ) -> None:
        path = self._path(name, definition.data_folder)
        catalog.repoint_table(
            self.spark,
            self.identifier(name),
            path,
            definition.schema,
            definition.properties,
            retired,
        )


def _find_last_sequence_number(exists: Callable[[int], bool], last_known: int) -> int:
    """Find the end of a contiguous sequence by exponential search from ``last_known``, in O(log n) probes."""
    step = 1
    while step:
        last_known, step = (
            (last_known + step, 2 * step)
            if exists(last_known + step)
            else (last_known, step // 2)
        )
    return last_known


def _convert_column(
    source_field: StructField, target_field: StructField, recomputed: Column | None
) -> Column:
    if recomputed is not None:
        return recomputed
    column = col_by_name(source_field.name)
    if not isinstance(source_field.dataType, (ArrayType, MapType, StructType)):
        return column.cast(target_field.dataType)
    return (
        F.to_json(column) if isinstance(target_field.dataType, StringType) else column
    )
