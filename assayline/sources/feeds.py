"""Read directories of incoming files as streams of typed records."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from assayline.errors import FeedError
from assayline.functions.expressions import (
    make_unique_names,
    let,
    col_by_name,
    empty_to_null,
)
from assayline.functions.json_text import extract_raw_value, is_blank, read_json
from assayline.sources.table_folder import LATE_FILE_OPTIONS
from assayline.spec import EntitySpec

JSON = "json"
CSV = "csv"
XML = "xml"
LINE_COLUMN = "__line"
# Column that stores the raw record for JSON feeds with no declared schema.
RECORD_COLUMN = "_record"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_OPTION_PREFIX = "option."

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch of work.
_BATCH_LIMIT = {"maxBytesPerTrigger": str(2**40)}

_FORMAT_OPTIONS = {
    JSON: {"lineSep": "\n"},
    CSV: {"header": "true", "escape": '"', "mode": "PERMISSIVE"},
    XML: {"rowTag": "row"},
}


@dataclass(frozen=True)
class Feed:
    """A directory of incoming files in a single format: JSON Lines, CSV, Parquet, ORC, XML or text.

    ``schema`` is a DDL string; if omitted, it is inferred from the files. ``options`` are passed to
    the Spark reader, for example ``sep`` for CSV, ``rowTag`` for XML, or ``maxFilesPerTrigger``.
    """

    path: str
    file_format: str = JSON
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_parsed(self) -> bool:
        return self.file_format in (JSON, CSV, XML)

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each incoming file without opening it."""
        return self._load(
            spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        ).select("path")

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
        """Read ``paths`` with the files' own schema. Return one DataFrame, or one per distinct CSV header."""
        has_headers = (
            self.file_format == CSV
            and self._reader_options()["header"].lower() == "true"
        )
        reader = spark.read.format(self.file_format).options(
            mergeSchema="true", enforceSchema="false"
        )
        return [
            self._load(reader, group)
            for group in (self._by_header(spark, paths) if has_headers else [paths])
        ]

    def lines(
        self, spark: SparkSession, metadata_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Stream non-blank lines as ``LINE_COLUMN``, with ``metadata_columns`` appended."""
        raw_df = self._load(spark.readStream.format("text"))
        lines_df = raw_df.select(
            F.col("value").alias(LINE_COLUMN),
            *[column.alias(name) for name, column in metadata_columns.items()],
        )
        return lines_df.filter(~is_blank(F.col(LINE_COLUMN)))

    def records(
        self,
        spark: SparkSession,
        schema: StructType,
        metadata_columns: Mapping[str, Column],
    ) -> DataFrame:
        """Stream typed records and append ``metadata_columns``, which may reference Spark's ``_metadata``.

        For JSON and CSV, a value that does not match its type becomes null and the rest of the record is kept.
        """
        if self.file_format == JSON:
            return parse_json_lines(self.lines(spark, metadata_columns), schema)
        reader = spark.readStream.format(self.file_format)
        if self.file_format != CSV:
            return self._load(reader.schema(schema)).withColumns(dict(metadata_columns))
        raw_df = self._load(
            reader.schema(
                StructType([StructField(name, StringType()) for name in schema.names])
            )
        )
        typed_columns = {
            column.name: _try_cast_text(
                empty_to_null(col_by_name(column.name)), column.dataType
            )
            for column in schema
        }
        return raw_df.withColumns({**typed_columns, **metadata_columns})

    def _by_header(self, spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
        lines_df = self._load(spark.read.format("text"), paths).filter(
            "_metadata.file_block_start = 0"
        )
        lines_df = lines_df.filter(
            ~is_blank(F.col("value"))
            & ~F.col("value").startswith(self.options.get("comment", "\n"))
        )
        numbered_df = lines_df.select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("number"),
        )
        paths_by_header = defaultdict(list)
        for uri, header_hash in sorted(
            numbered_df.groupBy("file_path")
            .agg(F.md5(F.min_by("value", "number")))
            .collect()
        ):
            paths_by_header[header_hash].append(unquote(uri))
        return list(paths_by_header.values())

    def _load(
        self, reader: DataFrameReader | DataStreamReader, paths: Sequence[str] = ()
    ) -> DataFrame:
        escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        try:
            return reader.options(**self._reader_options()).load(
                escaped_paths or self.path
            )
        except AnalysisException as error:
            raise FeedError(
                f"cannot read the {self.file_format} feed {self.path}: {error.getMessage()}"
            ) from error

    def _reader_options(self) -> dict[str, str]:
        defaults = {
            "recursiveFileLookup": "true",
            **LATE_FILE_OPTIONS,
            **_FORMAT_OPTIONS.get(self.file_format, {}),
        }
        has_trigger_limit = any(
            name.lower().endswith("pertrigger") for name in self.options
        )
        return {
            **defaults,
            **({} if has_trigger_limit else _BATCH_LIMIT),
            **self.options,
        }


@dataclass(frozen=True)
class LandingZone:
    """The root directory for relative feed paths in specs, with optional DDL schemas keyed by path.

    A spec can also set its own ``schema`` and ``option.<name>`` entries in ``source_details``.
    """

    root: str | None = None
    schemas: Mapping[str, str] = field(default_factory=dict)

    def feed(self, spec: EntitySpec) -> Feed:
        details = spec.source_details
        path = details["path"]
        is_relative = self.root and not path.startswith("/") and ":/" not in path
        return Feed(
            path=f"{self.root}/{path}" if is_relative else path,
            file_format=(details.get("file_format") or JSON).lower(),
            schema=details.get("schema") or self.schemas.get(path),
            options={
                key.removeprefix(_OPTION_PREFIX): value
                for key, value in details.items()
                if key.startswith(_OPTION_PREFIX)
            },
        )


def parse_json_record(text: Column, schema: StructType) -> Column:
    """Parse a line into a struct with fields named by :func:`column_names`, or null if it is not a JSON object."""
    names = column_names(schema.names)

    def restore_raw_strings(parsed: Column) -> Column:
        values = [
            (
                extract_raw_value(parsed[name], text, field.name)
                if field.dataType == StringType()
                else parsed[name]
            )
            for name, field in zip(names, schema)
        ]
        return F.struct(*(value.alias(name) for name, value in zip(names, values)))

    renamed_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, schema)]
    )
    return let(
        read_json(text, f"struct<{schema.toNullable().toDDL()}>").cast(renamed_schema),
        restore_raw_strings,
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``LINE_COLUMN`` with its parsed fields, which are all null if the line is not a JSON object."""
    if not schema:
        return lines_df.drop(LINE_COLUMN)
    passthrough_columns = [
        col_by_name(name) for name in lines_df.columns if name != LINE_COLUMN
    ]
    return lines_df.withColumn(
        LINE_COLUMN, parse_json_record(F.col(LINE_COLUMN), schema)
    ).select(f"{LINE_COLUMN}.*", *passthrough_columns)


def column_names(keys: Sequence[str]) -> list[str]:
    """Return a unique column name for each JSON key, avoiding collisions with ``RECORD_COLUMN``."""
    return make_unique_names(keys, taken=[RECORD_COLUMN])


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values, including partial dates."""
    value = text.try_cast(data_type)
    return (
        F.when(text.rlike(_ISO_DATE), value)
        if isinstance(data_type, DateType)
        else value
    )
