"""Track which files a source table was read from, so that its statistics can be cached.

Only the DataFrame returned by the read has an origin; DataFrames derived from it do not.
"""

from __future__ import annotations

import threading
from collections import OrderedDict
from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

Answer = TypeVar("Answer")

_MAX_CACHE_ENTRIES = 64


class TableOrigin(NamedTuple):
    """Provenance metadata for a source table.

    Attributes:
        version: A fingerprint that changes when the table's files change.
        arranged: For a table in a store, its rows including the slot column used for bucketing.
        large_keys: For a table in a store, the store's `large_keys`.
    """

    version: Hashable
    arranged: DataFrame | None = None
    large_keys: DataFrame | None = None


_origins: WeakKeyDictionary[DataFrame, TableOrigin] = WeakKeyDictionary()
_statistics_cache: OrderedDict[Hashable, object] = OrderedDict()
_lock = threading.Lock()


def register_origin(table: DataFrame, origin: TableOrigin) -> DataFrame:
    """Register a table's origin, and return the table."""
    _origins[table] = origin
    return table


def origin_of(table: DataFrame) -> TableOrigin | None:
    """Return a DataFrame's origin, or None if it is not an untransformed source table."""
    return _origins.get(table)


def get_or_compute_statistic(
    tables: Sequence[DataFrame], statistic_key: Hashable, compute: Callable[[], Answer]
) -> Answer:
    """Compute a statistic for the tables, cached per application and file version.

    Use this only for statistics that guide how work is distributed. Output must not depend on them.
    """
    origins = [origin_of(table) for table in tables]
    if None in origins:
        return compute()
    app_id = tables[0].sparkSession.sparkContext.applicationId
    cache_key = app_id, statistic_key, *(origin.version for origin in origins)
    statistic = _statistics_cache.get(cache_key)
    if statistic is None:
        statistic = compute()
        with _lock:
            _statistics_cache[cache_key] = statistic
            if len(_statistics_cache) > _MAX_CACHE_ENTRIES:
                _statistics_cache.popitem(last=False)
    return statistic


def clear_statistics_cache() -> None:
    """Invalidate all cached statistics, for example after files were rewritten in place."""
    with _lock:
        _statistics_cache.clear()
