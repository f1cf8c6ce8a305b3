"""Helpers for Hadoop file system paths and the shared folder used for scratch data."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on any file system that Spark can access. Intended for marker files and listings, not table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._file_system.isFile(self._hadoop_path)

    def glob(self, pattern: str) -> list[Location]:
        """List the paths under this folder that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [Location(self.spark, match.getPath().toString()) for match in matches]

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, such as a marker or a job summary."""
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ScratchFolder(Location):
    """A randomly named temporary folder. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / f"scratch-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._file_system.deleteOnExit(self._hadoop_path)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder configured in ``spark.checkpoint.dir``, which every executor can access.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        path = tempfile.mkdtemp(prefix="meterloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Location(spark, path)
