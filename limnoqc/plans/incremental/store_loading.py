"""Incrementally load the sample and result tables into a `SourceStore`, reading only new files."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from limnoqc.operators.buckets import write_bucketed
from limnoqc.operators.joins import union_all
from limnoqc.operators.skew import HotGroups
from limnoqc.session import run_concurrently
from limnoqc.sources import keys
from limnoqc.sources.columns import MissingTableError, check_files
from limnoqc.sources.datasets import write_datasets
from limnoqc.sources.files import HadoopFolder, escape_glob
from limnoqc.sources.issues import publish
from limnoqc.sources.schemas import SCHEMAS
from limnoqc.sources.store import (
    STORED_TABLES,
    BucketLayout,
    SourceStore,
    get_store_loads,
)
from limnoqc.workspace import materialize, new_scratch_path

# A task sorts a whole bucket in memory, where rows take about 20 times their size on disk.
BUCKET_ROWS = 1_500_000
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"

# A table is fully rewritten once it outgrows its bucket count by this factor, or spans this many loads.
_MAX_GROWTH_FACTOR = 2
_MAX_LOADS = 32


class _TableChange(NamedTuple):
    """A planned table update: the rows to write, and the existing rows and loads to retain."""

    added: DataFrame
    kept: DataFrame
    layout: BucketLayout

    @property
    def rows(self) -> DataFrame:
        return self.kept.union(self.added)


def load_store(spark: SparkSession, data_dir: str, folder: str) -> SourceStore:
    """Sync the store in `folder` with the Parquet tables in `data_dir`.

    Rows are stored as is, including duplicates. A file whose path, size and modification time are
    already recorded is not validated or read again, unless its table is fully rewritten: because
    one of its files was modified or deleted, or because it has outgrown its buckets. If no files
    have changed, nothing is written. A failed or interrupted load leaves the store unchanged.
    """
    data_dir = HadoopFolder(spark, data_dir).absolute_path()
    store = SourceStore.find(spark, folder)
    files = materialize(
        union_all(_list_table_files(spark, data_dir, name) for name in STORED_TABLES)
    )
    changes = _plan_table_changes(data_dir, files, store)
    if not changes:
        return store

    load = get_store_loads(spark, HadoopFolder(spark, folder).absolute_path()).begin()
    tables = {
        n: changes[n].rows if n in changes else store.table(n) for n in STORED_TABLES
    }
    changed_groups = [
        group for group in (keys.CHEMISTRY, keys.BIOLOGY) if set(group) & set(changes)
    ]
    large_keys = [
        keys.find_large_linked_keys(tables, group) for group in changed_groups
    ]
    profiles = run_concurrently(
        spark, [partial(_write, load, *item) for item in changes.items()]
    )
    large_keys.append(keys.large_keys(union_all(profiles)))
    layouts = {}
    if store:
        is_unchanged = ~F.col("table_name").isin(
            *changes, *(group.linked for group in changed_groups)
        )
        profiles.append(store.profiles.filter(is_unchanged))
        large_keys.append(store.large_keys.filter(is_unchanged))
        layouts.update(store.layouts)
    for name, (*_, layout) in changes.items():
        layouts[name] = BucketLayout(
            layout.buckets, [*layout.loads, load.path.rpartition("/")[2]]
        )

    metadata = {
        "checked_files": files,
        "profiles": union_all(profiles),
        "statistics": keys.summarize_key_profiles(union_all(profiles)),
        "large_keys": union_all(large_keys),
    }
    publish(
        load, write_datasets(metadata, load.path), data_dir=data_dir, layouts=layouts
    )
    return SourceStore.find(spark, folder)


def _list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a table's files with their size and modification time, without opening them."""
    path = f"{data_dir}/{name}.parquet"
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        raise MissingTableError(name, path) from error
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    listing = files.select(F.lit(name), *metadata_cols).toDF(
        "table_name", "file", "size", "modified"
    )
    return listing.coalesce(spark.sparkContext.defaultParallelism)


def _plan_table_changes(
    data_dir: str, files: DataFrame, store: SourceStore | None
) -> dict[str, _TableChange]:
    """Validate new or modified files, and plan an append or full rewrite for each changed table."""
    spark = files.sparkSession
    recorded = store.checked_files if store else files.limit(0)
    signed = files.withColumn("side", F.lit(1)).union(
        recorded.withColumn("side", F.lit(-1))
    )
    file_diff = signed.groupBy(*files.columns).agg(F.sum("side").alias("side"))
    side = F.col("side")
    # Collecting the paths is fine: Spark keeps the paths of the files it reads on the driver anyway.
    summaries = file_diff.groupBy("table_name").agg(
        F.collect_list(F.when(side > 0, F.col("file"))).alias("new"),
        F.bool_or(side < 0).alias("has_lost"),
        F.sum(F.when(side >= 0, F.col("size"))).alias("bytes"),
    )
    summaries = {row.table_name: row for row in summaries.collect() if row.bytes}
    for name in STORED_TABLES:
        if name not in summaries:
            raise MissingTableError(name, f"{data_dir}/{name}.parquet")

    def plan_change(name: str, summary: Row) -> _TableChange:
        reader = spark.read.schema(SCHEMAS[name])
        layout = store.layouts[name] if store and not summary.has_lost else None
        if layout and len(layout.loads) < _MAX_LOADS:
            new_rows = reader.parquet(
                *(escape_glob(unquote(file)) for file in summary.new)
            )
            append_plan = _TableChange(new_rows, store.table(name), layout)
            if (
                _bucket_count(spark, append_plan.rows.count())
                <= _MAX_GROWTH_FACTOR * layout.buckets
            ):
                return append_plan
        all_rows = reader.parquet(f"{data_dir}/{name}.parquet")
        layout = BucketLayout(_bucket_count(spark, all_rows.count()), [])
        return _TableChange(all_rows, all_rows.limit(0), layout)

    changed = {name: row for name, row in summaries.items() if row.new or row.has_lost}
    if changed:
        check_files(spark, {name: row.new for name, row in changed.items()})
    jobs = [partial(plan_change, *item) for item in changed.items()]
    return dict(zip(changed, run_concurrently(spark, jobs)))


def _bucket_count(spark: SparkSession, table_rows: int) -> int:
    target_buckets = max(
        spark.sparkContext.defaultParallelism, -(-table_rows // BUCKET_ROWS)
    )
    return min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_CONF)))


def _write(load: HadoopFolder, name: str, change: _TableChange) -> DataFrame:
    """Profile a table's keys, write its new rows with skew-aware bucketing, and return the profile."""
    profile = materialize(keys.profile_keys(change.rows, name))
    is_hot_sample = (F.col("key_level") == keys.SAMPLE) & (
        F.col("size") > keys.LARGE_KEY_ROWS
    )
    hot_samples = (
        keys.large_keys(profile).filter(is_hot_sample).select("key", "size").dropna()
    )
    bucket_cols = keys.MATCH_KEYS[name][:2]
    hot_groups = HotGroups.of(hot_samples)
    write_bucketed(
        change.added,
        f"{load.path}/{name}",
        bucket_cols,
        change.layout.buckets,
        hot_groups,
    )
    return profile


def source_store_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sample and result tables into a bucketed store, and return its key statistics."""
    return load_store(
        spark, data_dir, output_dir or new_scratch_path(spark, "source_store")
    ).statistics
