"""Read and write small marker and commit files on any file system that Spark can write to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def stamp(self, name: str) -> tuple[int, int, int]:
        """Return the modification time, file count and size in bytes of a file or folder."""
        path = self._path_class(self._path, name)
        summary = self._files.getContentSummary(path)
        status = self._files.getFileStatus(path)
        return status.getModificationTime(), summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        stream = self._files.create(self._path_class(self._path, name), True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so that readers never see partial content."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder without overwriting; both names are relative to this folder."""
        source, target = (
            self._path_class(self._path, child) for child in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"could not publish {target.toString()}")
