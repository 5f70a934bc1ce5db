"""Carry reviewer annotations (notes and don't-use flags) over from one report to the next.

A review item is one analyte of one QC sample on one sheet, and may span multiple rows. Its evidence
is the distinct set of QC and field text value pairs with their verdicts. An annotation remains
valid as long as the evidence is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.functions.criteria import VERDICT_COLUMN
from limnoqc.functions.text import concat_distinct
from limnoqc.operators.joins import (
    null_safe_join,
    split_by_bloom_filter,
    union_all,
    prefilter_unmatched,
)
from limnoqc.sources.datasets import write_dataset
from limnoqc.sources.issues import VersionedFolder, publish
from limnoqc.sources.tables import Tables
from limnoqc.workspace import materialize

REVIEW_ITEM_KEY = ("sheet", "loc_id", "qc_sample", "qc_type", "storet_num")
EVIDENCE_COLUMNS = ("text_qc_value", "text_field_value", VERDICT_COLUMN)
ANNOTATION_COLUMNS = ("notes", "dont_use")

NEW = "new"
ORPHANED = "orphaned"
KEPT = "kept"
REOPENED = "reopened"

SHEETS = "chem_qc_sheets"
ORPHANED_MARKS = "orphaned_marks"


def _null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def aggregate_annotations(reviewed: Tables) -> DataFrame:
    """Return one row per annotated item, from the sheets and previously orphaned annotations.

    An item's distinct annotations are concatenated with '; '. `is_open` is true if any of its
    annotated rows is still in the reopened state.
    """
    annotation_dfs = []
    for df in (reviewed[name] for name in (SHEETS, ORPHANED_MARKS) if name in reviewed):
        state = F.col("review_state") if "review_state" in df.columns else F.lit(NEW)
        annotations = (_null_if_empty(name).alias(name) for name in ANNOTATION_COLUMNS)
        annotation_dfs.append(
            df.select(
                *REVIEW_ITEM_KEY,
                *annotations,
                state.eqNullSafe(REOPENED).alias("is_open"),
            )
        )
    concat_aggs = (
        _null_if_empty(concat_distinct(name, "; ")).alias(name)
        for name in ANNOTATION_COLUMNS
    )
    items = (
        union_all(annotation_dfs)
        .dropna("all", subset=list(ANNOTATION_COLUMNS))
        .groupBy(*REVIEW_ITEM_KEY)
    )
    return items.agg(*concat_aggs, F.bool_or("is_open").alias("is_open"))


def assign_review_states(reviewed: Tables, new_sheets: DataFrame) -> DataFrame:
    """Assign each item from `aggregate_annotations` a `review_state`: orphaned, kept or reopened.

    Evidence is compared row by row rather than collected per item, so item size is not limited.
    """
    items = materialize(aggregate_annotations(reviewed))
    evidence_dfs = (
        sheets.select(
            *REVIEW_ITEM_KEY, *EVIDENCE_COLUMNS, F.lit(is_new).alias("is_new")
        )
        for is_new, sheets in ((False, reviewed[SHEETS]), (True, new_sheets))
    )
    in_new = F.bool_or("is_new")
    in_old = F.bool_or(~F.col("is_new"))
    comparison = (
        prefilter_unmatched(union_all(evidence_dfs), items, REVIEW_ITEM_KEY)
        .groupBy(*REVIEW_ITEM_KEY, *EVIDENCE_COLUMNS)
        .agg(in_new.alias("in_new"), (in_new & in_old).alias("in_both"))
        .groupBy(*REVIEW_ITEM_KEY)
        .agg(
            F.bool_or("in_new").alias("is_present"),
            F.bool_and("in_both").alias("is_unchanged"),
        )
    )
    state = (
        F.when(~F.col("is_present").eqNullSafe(True), ORPHANED)
        .when(F.col("is_unchanged") & ~F.col("is_open"), KEPT)
        .otherwise(REOPENED)
    )
    return null_safe_join(items, comparison, REVIEW_ITEM_KEY, "left").select(
        *REVIEW_ITEM_KEY, state.alias("review_state"), *ANNOTATION_COLUMNS
    )


def carry_over(
    reviewed: Tables,
    new_sheets: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Publish the new sheets with previous annotations applied, along with `orphaned_marks`.

    Every row of the new sheets is written once, with its item's annotations and `review_state`:

    - new: the item has no annotations;
    - kept: the evidence is unchanged since the review;
    - reopened: the evidence has changed. This state persists until a reviewer clears it.

    Annotations of items missing from the new sheets are orphaned, and reopened if the item
    reappears. Previous sheets are never modified, even in the same folder, and a rerun publishes
    the same rows.

    Args:
        reviewed: The reviewer-annotated datasets of a report or of a previous carry-over.
        new_sheets: The stored `chem_qc_sheets` of the next report.
    """
    annotations = materialize(assign_review_states(reviewed, new_sheets))
    is_orphaned = F.col("review_state") == ORPHANED
    candidates, unmatched = split_by_bloom_filter(
        new_sheets.drop(*ANNOTATION_COLUMNS), annotations, REVIEW_ITEM_KEY
    )
    sheets = null_safe_join(
        candidates, annotations.filter(~is_orphaned), REVIEW_ITEM_KEY, "left"
    )
    sheets = sheets.unionByName(unmatched, allowMissingColumns=True)
    sheets = sheets.select(*new_sheets.columns, "review_state").fillna(
        NEW, "review_state"
    )
    version = VersionedFolder(new_sheets.sparkSession, output_dir).begin()

    def write(name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        path = f"{version.path}/{name}"
        return write_dataset(df, path, split_by=partition_cols, file_format=file_format)

    datasets = {
        SHEETS: write(SHEETS, sheets, "sheet"),
        ORPHANED_MARKS: write(ORPHANED_MARKS, annotations.filter(is_orphaned)),
    }
    publish(version, datasets, file_format)
    return datasets


def build_review_worklist(datasets: Tables) -> DataFrame:
    """Return the annotated or failing items in `carry_over` output, with row and failure counts."""
    flagged = datasets[SHEETS].filter((F.col("review_state") != NEW) | F.col("is_fail"))
    candidates, _ = split_by_bloom_filter(datasets[SHEETS], flagged, REVIEW_ITEM_KEY)
    items = candidates.groupBy(*REVIEW_ITEM_KEY, "review_state", *ANNOTATION_COLUMNS)
    items = items.agg(
        F.count("*").alias("row_count"), F.count_if("is_fail").alias("fail_count")
    )
    worklist = items.filter((F.col("review_state") != NEW) | (F.col("fail_count") > 0))
    return worklist.unionByName(
        datasets[ORPHANED_MARKS], allowMissingColumns=True
    ).fillna(0)
