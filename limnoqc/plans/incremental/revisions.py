"""Detect changes to the QC sample and analyte lookups since a stored screening was computed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoqc.operators.joins import null_safe_join
from limnoqc.plans.chemistry.pairing import PAIR_KEY
from limnoqc.sources.datasets import write_datasets
from limnoqc.sources.issues import PublishedVersion, VersionedFolder, publish
from limnoqc.sources.keys import QC_SAMPLE_KEY
from limnoqc.sources.tables import Tables
from limnoqc.sources.versioned import VersionedTable
from limnoqc.workspace import materialize

# The join key between each lookup table and the QC results.
_LOOKUP_KEYS = {"qc_samples": QC_SAMPLE_KEY, "analytes": ("storet_num",)}


class Revision(NamedTuple):
    """The reprocessing required by a change to the lookup tables.

    Attributes:
        name: A unique name that is never reused.
        samples: The QC samples to relink.
        pair_keys: The keys of the stale pairs.
    """

    name: str
    samples: DataFrame
    pair_keys: DataFrame


def _find_changed_keys(
    old: DataFrame, new: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    signed = old.withColumn("sign", F.lit(-1)).union(new.withColumn("sign", F.lit(1)))
    count_diffs = signed.groupBy(*new.columns).agg(F.sum("sign").alias("balance"))
    return materialize(
        count_diffs.filter(F.col("balance") != 0).select(*key_cols).distinct()
    )


def _get_pending_revision(
    snapshot: PublishedVersion, screened: VersionedTable
) -> Revision | None:
    if "samples" not in snapshot.status["datasets"] or screened.has_applied(
        snapshot.name
    ):
        return None
    return Revision(snapshot.name, snapshot.read("samples"), snapshot.read("pair_keys"))


def snapshot_lookups(
    path: str, tables: Tables, linked: VersionedTable, screened: VersionedTable
) -> Revision | None:
    """Snapshot the lookups if they are new or changed, and return the pending revision, if any.

    The revision is stored with the snapshot, and includes any earlier revision left unapplied by
    an interrupted run.
    """
    lookups = {name: tables[name] for name in _LOOKUP_KEYS}
    snapshots = VersionedFolder(lookups["analytes"].sparkSession, path)
    if latest := snapshots.current():
        pending = _get_pending_revision(latest, screened)
        samples, codes = (
            _find_changed_keys(latest.read(n), lookups[n], k)
            for n, k in _LOOKUP_KEYS.items()
        )
        if samples.isEmpty() and codes.isEmpty():
            return pending
        sample_pair_keys, analyte_pair_keys = (
            null_safe_join(linked.read(), changed, changed.columns, "left_semi").select(
                *PAIR_KEY
            )
            for changed in (samples, codes)
        )
        pair_keys = sample_pair_keys.union(analyte_pair_keys)
        if pending:
            samples, pair_keys = samples.union(pending.samples), pair_keys.union(
                pending.pair_keys
            )
        lookups |= {"samples": samples.distinct(), "pair_keys": pair_keys.distinct()}
    new_snapshot = snapshots.begin()
    publish(new_snapshot, write_datasets(lookups, new_snapshot.path))
    return _get_pending_revision(snapshots.current(), screened)
