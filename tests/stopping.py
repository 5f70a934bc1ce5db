"""Inject a job failure after a table's rows are written but before they are committed."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

from limnoqc.sources.files import HadoopFolder


class InjectedFailure(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def power_cut_before_commit_of(table_name: str):
    original_publish = HadoopFolder.publish_text

    def publish_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}/commits"):
            raise InjectedFailure("power cut")
        original_publish(folder, name, text)

    with mock.patch.object(HadoopFolder, "publish_text", publish_or_fail):
        yield
