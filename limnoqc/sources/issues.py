"""Publish a set of datasets atomically: readers see one complete version, never a mix of two.

Each run writes to its own numbered folder and commits by writing a status file last. Readers use
the highest committed version. Nothing is overwritten or deleted, so an interrupted run is harmless
and readers can keep using their version while a newer one is published.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from limnoqc.sources.datasets import read_dataset
from limnoqc.sources.files import HadoopFolder

STATUS_FILE = "STATUS.json"

# The random suffix prevents collisions between runs that start at the same time.
_VERSION_DIR_PATTERN = re.compile(r"issue-(\d{6})-[0-9a-f]{8}")


class NoPublishedVersionError(ValueError):
    """A folder contains no published version."""


class VersionedFolder:
    """A folder that holds numbered versions of a set of datasets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._folder = HadoopFolder(spark, path)

    def begin(self) -> HadoopFolder:
        """Create and return the folder for the next version."""
        max_version = max(
            (int(_VERSION_DIR_PATTERN.fullmatch(name)[1]) for name in self._names()),
            default=0,
        )
        version_dir = HadoopFolder(
            self._spark,
            f"{self.path}/issue-{max_version + 1:06d}-{uuid.uuid4().hex[:8]}",
        )
        version_dir.create()
        return version_dir

    def current(self) -> PublishedVersion | None:
        """Return the latest published version, or None if there is none."""
        for name in reversed(self._names()):
            if self._folder.has(f"{name}/{STATUS_FILE}"):
                return PublishedVersion(self._spark, f"{self.path}/{name}")
        return None

    def read(self) -> dict[str, DataFrame]:
        """Return the current version's datasets by name, or raise `NoPublishedVersionError`."""
        version = self.current()
        if version is None:
            raise NoPublishedVersionError(
                f"no run has finished in {self.path}; run it again"
            )
        return {name: version.read(name) for name in version.status["datasets"]}

    def superseded(self) -> list[str]:
        """List version folders older than the current one, published or not, for retention jobs."""
        current = self.current()
        paths = (f"{self.path}/{name}" for name in self._names())
        return [path for path in paths if current and path < current.path]

    def _names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _VERSION_DIR_PATTERN.fullmatch(name)
        ]


class PublishedVersion:
    """A published version, with its `path`, `name` and `status` metadata."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.name = path.rpartition("/")[2]
        self.status = json.loads(HadoopFolder(spark, path).read_text(STATUS_FILE))
        self._spark = spark

    def read(self, name: str) -> DataFrame:
        """Read a dataset with its published schema, even if it is empty."""
        schema = StructType.fromJson(self.status["datasets"][name])
        return read_dataset(
            self._spark, f"{self.path}/{name}", schema, self.status["file_format"]
        )


def publish(
    version_dir: HadoopFolder,
    datasets: Mapping[str, DataFrame],
    file_format: str = "parquet",
    **metadata: object,
) -> None:
    """Commit a version by writing its status file, including any extra `metadata`.

    Each dataset must already be written to a subfolder named after it.
    """
    schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
    status = {"file_format": file_format, "datasets": schemas, **metadata}
    version_dir.publish_text(STATUS_FILE, json.dumps(status))
