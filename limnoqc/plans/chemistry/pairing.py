"""Join each QC result to its associated field result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoqc.functions.measures import align_units, impute_non_detect, needs_conversion
from limnoqc.operators.buckets import (
    SLOT_COLUMN,
    join_on_slots,
    bucketed_left_join,
    split_join_inputs,
)
from limnoqc.operators.dedup import (
    deduplicate_consistent_groups,
    deduplicate_hot_groups,
    deduplicate_regular_groups,
)
from limnoqc.operators.joins import (
    null_safe_join,
    left_join_by_sample,
    salted_left_join,
    union_all,
)
from limnoqc.operators.skew import (
    NO_HOT_GROUPS,
    HotGroups,
    Transform,
    find_hot_groups,
    find_hot_join_keys,
)
from limnoqc.operators.stations import SHARD_COL, keys_with_shard
from limnoqc.plans.chemistry.field_results import ENTRY_ORDER
from limnoqc.sources.schemas import TEXT, make_schema
from limnoqc.workspace import materialize

# Join keys from a QC result to its QC sample, and from there to the associated field result.
LINK_KEY = ("loc_id", "qc_sample", "qc_type")
PAIR_KEY = ("loc_id", "assoc_samp", "storet_num")

# Column renames applied to each side of a pair.
QC_RENAMES = {
    "lab_id": "qc_lab_id",
    "value": "qc_value",
    "text_value": "text_qc_value",
    "units": "units_qc",
    "pquant": "qc_loq",
    "lab_snum": "qc_lab_sample_num",
    "loaded_at": "qc_loaded_at",
}
FIELD_RENAMES = {
    "sample_num": "assoc_samp",
    "lab_id": "field_lab_id",
    "value": "field_value",
    "text_value": "text_field_value",
    "units": "units_field",
    "pquant": "field_loq",
    "lab_snum": "field_lab_sample_num",
    "loaded_at": "field_loaded_at",
}

# Output columns of a pair, in report order.
PAIR_COLUMNS = (
    "loc_id",
    "qc_sample",
    "qc_lab_id",
    "storet_num",
    "parameter",
    "sample_type",
    "qc_value",
    "text_qc_value",
    "units_qc",
    "qc_loq",
    "qc_type",
    "qc_lab_sample_num",
    "field_lab_id",
    "assoc_samp",
    "field_value",
    "text_field_value",
    "units_field",
    "field_loq",
    "field_lab_sample_num",
)

_FIELD_TEXT_COLUMNS = ("text_field_value",)
_FIELD_ORDER = tuple(FIELD_RENAMES[name] for name in ENTRY_ORDER)
_PAIR_TEXT_COLUMNS = ("text_qc_value", "text_field_value")
_PAIR_ORDER = ("qc_loaded_at", *(name for name in PAIR_COLUMNS if name not in PAIR_KEY))
_PAIRING_DETAIL_COLUMNS = ("has_field_result", "source_units_qc", "source_units_field")
_PACKED_KEY = ("_key_hash", "_key")


def link_samples(
    qc_results: DataFrame,
    qc_samples: DataFrame,
    is_skew_free: bool = False,
    crowded: HotGroups = NO_HOT_GROUPS,
    by_sample: bool = False,
) -> DataFrame:
    """Apply `QC_RENAMES` and join to the QC samples to add the associated sample and medium.

    Args:
        is_skew_free: Whether the join is already known to have no hot keys.
        crowded: For bucketed tables, the samples stored outside their buckets.
        by_sample: Use `left_join_by_sample` instead of a salted join. Ignored if `is_skew_free`.
    """
    renamed = qc_results.withColumnsRenamed(QC_RENAMES)
    if is_skew_free:
        return bucketed_left_join(
            renamed, qc_samples, keys_with_shard(renamed, LINK_KEY), crowded
        )
    join_fn = left_join_by_sample if by_sample else salted_left_join
    return join_fn(renamed.drop(SLOT_COLUMN), qc_samples.drop(SLOT_COLUMN), LINK_KEY)


def normalize_pair_values(pairs: DataFrame) -> DataFrame:
    """Impute non-detects on both sides of a pair, then convert the values to a common unit."""
    imputed = {
        "qc_value": impute_non_detect("qc_value", "qc_loq"),
        "field_value": impute_non_detect("field_value", "field_loq"),
    }
    return (
        pairs.withColumns(imputed)
        .withColumns(align_units("qc_value", "units_qc", "units_field"))
        .withColumns(align_units("field_value", "units_field", "units_qc"))
    )


class Pairing:
    """Joins linked QC results to deduplicated field results and analyte names.

    Field result deduplication, the join and pair deduplication are all keyed by station, field
    sample and analyte. For non-skewed keys the three steps share one shuffle per input, or a single
    shuffle of the QC results if the field results are bucketed. Keys that are hot on either side or
    fan out in the join are split off first and go through skew-aware versions of the same steps.
    Inputs sharded by `StationSharding` have no hot keys and are not shuffled again.

    Args:
        linked: QC results returned by `link_samples`.
        field: Field results with `FIELD_RENAMES` applied, including duplicates.
        hot: Precomputed keys that are hot in either input or in the join output, if available.
        crowded: If `field` is bucketed, the samples that can't be joined within their buckets.
        observer: Pass-through hook called on each subset of pairs before `merged` deduplicates it.
    """

    def __init__(
        self,
        linked: DataFrame,
        field: DataFrame,
        analytes: DataFrame,
        hot: HotGroups | None = None,
        crowded: HotGroups = NO_HOT_GROUPS,
        observer: Transform = lambda pairs: pairs,
    ) -> None:
        hot = or_(*find_hot_join_keys(linked, field, PAIR_KEY)) if hot is None else hot
        self._parameters = analytes.withColumnRenamed("anl_short", "parameter")
        self._watch = observer
        self._hot_pairs = None
        field = field.withColumn("has_field_result", F.lit(True))
        if hot and SHARD_COL not in linked.columns:
            linked, hot_linked = hot.split(linked, PAIR_KEY)
            field, hot_field = hot.split(field, PAIR_KEY)
            self._hot_pairs = self._pair_hot(
                hot_linked, hot_field.drop(SLOT_COLUMN), hot
            )
        join_inputs = split_join_inputs(self._named(linked), field, PAIR_KEY, crowded)
        self._packed_pairs = [_pair_non_skewed(*sides) for sides in join_inputs]

    @cached_property
    def pairs(self) -> DataFrame:
        """All pairs, with `PAIR_COLUMNS`, the `has_field_result` flag and the source units."""
        pairs = union_all(map(_unpack_key, self._packed_pairs))
        return pairs if self._hot_pairs is None else pairs.unionByName(self._hot_pairs)

    @cached_property
    def merged(self) -> DataFrame:
        """The deduplicated pairs, with `PAIR_COLUMNS` and the `qc_converted` flag.

        Pairs with the same field result and QC type are duplicates if both text values match.
        Blanks with no associated sample therefore form one group per station, analyte and type.
        """
        parts = []
        for packed in self._packed_pairs:
            pairs = self._watch(packed.drop(*_PAIRING_DETAIL_COLUMNS))
            keys = _get_packed_key_columns(packed)
            deduped = deduplicate_regular_groups(
                pairs, [*keys, "qc_type"], _PAIR_TEXT_COLUMNS, _PAIR_ORDER
            )
            parts.append(_unpack_key(deduped))
        if self._hot_pairs is not None:
            pairs = self._watch(self._hot_pairs.drop(*_PAIRING_DETAIL_COLUMNS))
            parts.append(
                deduplicate_consistent_groups(
                    pairs, [*PAIR_KEY, "qc_type"], _PAIR_TEXT_COLUMNS, _PAIR_ORDER
                )
            )
        return union_all(parts).select(
            *keys_with_shard(parts[0], PAIR_COLUMNS), "qc_converted"
        )

    def crowds(self, keys: Sequence[str]) -> bool:
        """Return whether the hot-key pairs are also skewed when grouped by `keys`."""
        return self._hot_pairs is not None and bool(
            find_hot_groups(self._hot_pairs, keys)
        )

    def _pair_hot(
        self, linked: DataFrame, field: DataFrame, hot: HotGroups
    ) -> DataFrame:
        field = materialize(
            deduplicate_hot_groups(
                field, PAIR_KEY, _FIELD_TEXT_COLUMNS, _FIELD_ORDER, hot
            )
        )
        qc = materialize(self._named(linked))
        return materialize(_finalize_pairs(salted_left_join(qc, field, PAIR_KEY)))

    def _named(self, linked: DataFrame) -> DataFrame:
        return null_safe_join(linked, self._parameters, ["storet_num"], "left")


def _pair_non_skewed(qc: DataFrame, field: DataFrame) -> DataFrame:
    qc, field = _pack_key(qc), _pack_key(field)
    field = deduplicate_regular_groups(
        field, _get_packed_key_columns(field), _FIELD_TEXT_COLUMNS, _FIELD_ORDER
    )
    if SLOT_COLUMN in field.columns:
        return _finalize_pairs(
            join_on_slots(qc, field.hint("merge"), _PACKED_KEY[::-1])
        )
    return _finalize_pairs(
        qc.join(field.hint("merge"), keys_with_shard(qc, _PACKED_KEY), "left")
    )


def _get_packed_key_columns(rows: DataFrame) -> list[str]:
    return [
        name for name in (SLOT_COLUMN, *_PACKED_KEY, SHARD_COL) if name in rows.columns
    ]


def _pack_key(rows: DataFrame) -> DataFrame:
    """Replace the key columns with a single struct, preceded by its hash to make sorting cheap.

    Struct equality treats null fields as equal, so a plain equi-join on the struct is null-safe.
    Unlike a join with `<=>`, it uses the same partitioning as a window over the key, provided that
    the struct fields have the same nullability on both sides.
    """
    key = F.struct(*PAIR_KEY).cast(make_schema(**dict.fromkeys(PAIR_KEY, TEXT)))
    return rows.withColumns({"_key_hash": F.xxhash64(*PAIR_KEY), "_key": key}).drop(
        *PAIR_KEY
    )


def _unpack_key(rows: DataFrame) -> DataFrame:
    return rows.select("_key.*", "*").drop(SLOT_COLUMN, *_PACKED_KEY)


def _finalize_pairs(joined: DataFrame) -> DataFrame:
    unit_audit_cols = {
        "source_units_qc": F.col("units_qc"),
        "source_units_field": F.col("units_field"),
        "qc_converted": needs_conversion("units_qc", "units_field").eqNullSafe(True),
    }
    return normalize_pair_values(
        joined.drop("field_loaded_at").withColumns(unit_audit_cols)
    )
