"""File utilities built on the Hadoop FileSystem API."""

import json
import os
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or local disk, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        status = self._fs.getFileStatus(self._path)
        return None if status.isDirectory() else status.getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, value: Any) -> None:
        """Atomically write ``value`` as JSON, failing if the file already exists.

        Only one concurrent writer succeeds on HDFS, where a rename never overwrites, and on
        local disks, where a hard link is used instead. Object stores give no such guarantee.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        try:
            if self._fs.getUri().getScheme() == "file":
                os.link(
                    *(
                        self._fs.pathToFile(path).getPath()
                        for path in (temp_path, self._path)
                    )
                )
            elif self.exists() or not self._fs.rename(temp_path, self._path):
                raise (FileExistsError if self.exists() else OSError)(
                    f"could not publish {self}"
                )
        finally:
            self._fs.delete(temp_path, False)


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory, deleted on application exit if not removed earlier.

    Apart from its own ``.draft`` files, the library only deletes these directories and their
    contents.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/termloom-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        self._entries: set[str] = set()

    def new_entry(self) -> str:
        """Return a unique path in this directory that can be deleted with ``remove_entry``."""
        path = f"{self}/{uuid.uuid4().hex}"
        self._entries.add(path)
        return path

    def remove_entry(self, path: str) -> None:
        self._entries.remove(path)
        self._fs.delete(SharedPath(self._spark, path)._path, True)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def glob_to_regex(spark: SparkSession, glob: str) -> str:
    """Convert one path segment of a glob to the regex that Hadoop uses to match it."""
    return spark._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
