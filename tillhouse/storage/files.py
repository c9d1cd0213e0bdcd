"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import json
import re
from datetime import datetime, timezone
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores, where an upload is atomic but a rename is a copy.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "oss")
# By default, a streaming file source skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "100000d"


def literally(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path as a literal."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


@lru_cache(maxsize=1)
def _cached_path_factory(jvm):
    """Return a cached Hadoop Path constructor. Paths are immutable, often reused, and each costs a JVM call."""
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    return lru_cache(maxsize=1024)(lambda path: hadoop_path(path))


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = _cached_path_factory(spark._jvm)
        fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._scheme = fs.getScheme()
        # Use the raw file system locally, since a file and its checksum file cannot be renamed together atomically.
        self._system = fs.getRawFileSystem() if self._scheme == "file" else fs

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
        return self.matching(folder, "*")

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob pattern, relative to the folder."""
        statuses = (
            self._system.globStatus(self._path(f"{literally(folder)}/{pattern}")) or ()
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)

    def set_modified(self, path: str, modified_at: datetime) -> None:
        """Set a file's modification time. ``modified_at`` is interpreted as UTC and truncated to seconds."""
        seconds = int(
            modified_at.replace(microsecond=0, tzinfo=timezone.utc).timestamp()
        )
        self._system.setTimes(self._path(path), seconds * 1000, -1)

    def read_json(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, path: str, document: dict) -> None:
        """Write a small JSON document atomically, so readers see either the old or the new version in full."""
        if self._scheme in OBJECT_STORE_SCHEMES:
            self.write_bytes(path, json.dumps(document).encode())
            return
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        self.write_bytes(temp_path, json.dumps(document).encode())
        if not self._system.rename(self._path(temp_path), self._path(path)):
            self._rename_over(temp_path, path)

    def _rename_over(self, source: str, target: str) -> None:
        """Rename a file, overwriting the target. On HDFS this requires the FileContext API's OVERWRITE option."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path(source), self._path(target), options)
