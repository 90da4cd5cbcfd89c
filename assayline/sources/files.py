"""File operations for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from posixpath import basename

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration. It never deletes anything."""

    def __init__(self, spark: SparkSession):
        self._fs = spark._jvm.org.apache.hadoop.fs
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def resolved(self, base_dir: str, path: str) -> str:
        """Resolve ``path`` against ``base_dir``. Absolute paths are unchanged."""
        return self._fs.Path(base_dir, path).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in sorted order."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        fs, hadoop_path = self._resolve(path)
        new_hadoop_path = self._fs.Path(new_path)
        if fs.exists(new_hadoop_path) or not fs.rename(hadoop_path, new_hadoop_path):
            error_type = FileExistsError if fs.exists(new_hadoop_path) else OSError
            raise error_type(f"could not rename {path} to {new_path}")

    def finish_rename(self, source_dir: str, target_dir: str) -> None:
        """Move any files left by an interrupted rename. Object stores rename directories one file at a time."""
        for path in self.matches(f"{source_dir}/*"):
            new_path = f"{target_dir}/{basename(path)}"
            if not self.exists(new_path):
                self.rename(path, new_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _resolve(self, path: str):
        hadoop_path = self._fs.Path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
