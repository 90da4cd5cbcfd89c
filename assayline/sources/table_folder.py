"""Read-only access to a directory of input Parquet tables."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayline.sources.files import HadoopFileSystem

# By default, Spark's file stream source skips files more than a week older than the newest one it has seen.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


class TableFolder:
    """Tables stored as ``<path>/<name>.parquet``, each a single file or a directory of files.

    Files are listed on every read, but each table's schema is cached because inferring it triggers a Spark job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def has(self, name: str) -> bool:
        return re.fullmatch(r"[\w.-]+", name) is not None and self._files.exists(
            self._location(name)
        )

    def read(self, name: str) -> DataFrame:
        if name in self._schemas:
            return self.spark.read.schema(self._schemas[name]).parquet(
                self._location(name)
            )
        df = self.spark.read.parquet(self._location(name))
        self._schemas[name] = df.schema
        return df

    def absolute(self, name: str) -> str:
        return self._files.absolute(self._location(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.read(name).schema).options(
            **LATE_FILE_OPTIONS
        )
        return reader.parquet(self.stream_path(name))

    def stream_path(self, name: str) -> str:
        """Return a glob pattern matching the table, because the file stream source rejects single-file paths."""
        return f"{self.path}/{{{name}.parquet}}"

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark)

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
