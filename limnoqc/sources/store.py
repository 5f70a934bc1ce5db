"""A validated copy of the six sample and result tables, optimized for repeated screening.

Each table is bucketed by station and sample, and its keys are profiled. A job given the store
folder instead of a data folder skips file validation and key sampling for screening, and joins
QC rows to their original rows without shuffling the originals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from limnoqc.operators.buckets import SLOT_COLUMN, read_bucketed
from limnoqc.sources.files import HadoopFolder, escape_glob
from limnoqc.sources.issues import PublishedVersion, VersionedFolder
from limnoqc.sources.keys import MATCH_KEYS
from limnoqc.sources.origins import TableOrigin, register_origin
from limnoqc.sources.schemas import SCHEMAS

STORED_TABLES = tuple(MATCH_KEYS)


class BucketLayout(NamedTuple):
    """A table's number of `buckets` and the `loads` whose folders contain its rows."""

    buckets: int
    loads: Sequence[str]


def get_store_loads(spark: SparkSession, folder: str) -> VersionedFolder:
    """Return the versioned folder of a store's loads. Later loads build on earlier ones."""
    return VersionedFolder(spark, f"{folder}/loads")


class SourceStore:
    """A snapshot of a store as of its latest completed load, unaffected by later loads.

    Attributes:
        data_dir: The source folder the store was loaded from.
        layouts: The bucket layout of each table.
    """

    def __init__(
        self, spark: SparkSession, loads: VersionedFolder, load: PublishedVersion
    ) -> None:
        self._spark = spark
        self._loads = loads
        self._load = load
        self.data_dir = load.status["data_dir"]
        self.layouts = {
            name: BucketLayout(*spec) for name, spec in load.status["layouts"].items()
        }

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> SourceStore | None:
        """Return the store in `folder`, or None if no load has completed there."""
        loads = get_store_loads(spark, folder)
        load = loads.current()
        return cls(spark, loads, load) if load else None

    def table(self, name: str) -> DataFrame:
        """Read one of the `STORED_TABLES` in full, with its declared schema."""
        num_buckets, loads = self.layouts[name]
        root = escape_glob(HadoopFolder(self._spark, self._loads.path).absolute_path())
        pattern = f"{root}/{{{','.join(loads)}}}/{name}"
        bucketed_df = read_bucketed(self._spark, pattern, SCHEMAS[name], num_buckets)
        return register_origin(
            bucketed_df.drop(SLOT_COLUMN),
            TableOrigin(self._load.path, bucketed_df, self.large_keys),
        )

    @property
    def statistics(self) -> DataFrame:
        """The output of `summarize_key_profiles` for the stored rows."""
        return self._load.read("statistics")

    @property
    def profiles(self) -> DataFrame:
        """The output of `profile_keys` for every table."""
        return self._load.read("profiles")

    @cached_property
    def large_keys(self) -> DataFrame:
        """The heavy and large key values, including those of QC rows keyed by their originals."""
        return self._load.read("large_keys")

    @property
    def checked_files(self) -> DataFrame:
        """The `table_name`, `file`, `size` and `modified` time of every loaded file."""
        return self._load.read("checked_files")

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from superseded or aborted loads, for a retention job."""
        old_loads = (
            path for path in self._loads.superseded() if path < self._load.path
        )
        candidates = (
            f"{root}/{name}"
            for root in old_loads
            for name in HadoopFolder(self._spark, root).names()
        )
        referenced_paths = {
            f"{self._loads.path}/{load}/{name}"
            for name, layout in self.layouts.items()
            for load in layout.loads
        }
        return [path for path in candidates if path not in referenced_paths]
