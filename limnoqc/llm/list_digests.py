"""Compute a SHA-256 digest of each group's id list, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from limnoqc.llm.tasks import ship_package

_GROUPS_PER_BATCH = 10_000


def compute_group_digests(
    members: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return each group's `keys` and the hex `sha256` of its ascending, comma-joined decimal ids.

    Keys and ids must be non-null bigints. Range partitioning spreads the sorting and serialization
    of a large group across tasks. Only hashing is sequential; it streams the serialized runs.
    """

    def serialize_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = np.flatnonzero(
                np.r_[True, (key_values[1:] != key_values[:-1]).any(axis=1)]
            )
            offsets = np.r_[starts, len(batch)].astype(np.int32)
            runs = pa.ListArray.from_arrays(offsets, batch[id_col].cast(pa.string()))
            yield batch.take(starts).append_column("run", pc.binary_join(runs, ","))

    def hash_group(runs: Iterable[dict]) -> dict:
        digest = hashlib.sha256()
        for index, run in enumerate(runs):
            digest.update(b"," * bool(index) + run["run"].encode())
        return {key: run[key] for key in keys} | {"sha256": digest.hexdigest()}

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in batch.to_pylist())
        digests = (hash_group(group) for _, group in groupby(runs, itemgetter(*keys)))
        while rows := list(islice(digests, _GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    ship_package(members.sparkSession)
    key_schema = ", ".join(f"{key} bigint" for key in keys)
    return (
        members.select(*keys, id_col)
        .repartitionByRange(*keys, id_col)
        .sortWithinPartitions(*keys, id_col)
        .mapInArrow(serialize_runs, f"{key_schema}, {id_col} bigint, run string")
        .repartition(*keys)
        .sortWithinPartitions(*keys, id_col)
        .mapInArrow(hash_runs, f"{key_schema}, sha256 string")
    )
