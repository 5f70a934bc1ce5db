"""Distribute the package to executors for jobs whose tasks run its Python code."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from limnoqc.sources.files import HadoopFolder
from limnoqc.workspace import new_scratch_path

_ARCHIVE_NAME = "limnoqc-tasks.zip"
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for file in package_dir.rglob("*.py"):
                archive.write(file, file.relative_to(package_dir.parent))
        folder = HadoopFolder(spark, new_scratch_path(spark, "code"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)
