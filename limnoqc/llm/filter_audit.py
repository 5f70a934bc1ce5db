"""Count the rows that each filter removes under every possible filter ordering.

Rows are pre-aggregated map-side to one count per group and set of failed filters. Those counts
give the removals on every edge of the `OrderLattice`. Summing a filter's removals over its edges,
weighted by the orderings that use each edge, gives its Shapley value. All orderings share the same
edges, so the input is scanned once regardless of the number of orderings.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoqc.llm.filter_orders import OrderLattice
from limnoqc.llm.tables import read_corpus_table
from limnoqc.llm.tasks import map_text_batches, to_struct_array
from limnoqc.llm.words import (
    TokenizedTexts,
    byte_histograms,
    distinct,
    iter_text_chunks,
    run_indices,
)
from limnoqc.operators.joins import null_safe_join
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import materialize

# The steps of all orderings are broadcast, so cap their number. Eight unconstrained filters fit.
MAX_LISTED_STEPS = 400_000

_UPPERCASE_BYTES = list(string.ascii_uppercase.encode())
_SYMBOL_BYTES = list(b"#$%&*|")
_METRIC_COLUMNS = ("words", "distinct_words", "capitals", "symbols", "code_points")


class FilterAudit:
    """Measure how a set of filters overlap on the rows of a DataFrame.

    Duplicate rows are counted, and a null condition is treated as false. Null group keys form
    their own group. Empty input produces empty output.

    Args:
        failures: Maps each filter name to the condition under which it removes a row.
        group_key: The expression to group the counts by, returned as the `part` column.
        tallies: Named row conditions whose removals are counted separately, as `<name>_lost`.
        precedence: Pairs of filters where the first must be applied before the second.
    """

    def __init__(
        self,
        rows: DataFrame,
        failures: Mapping[str, Column],
        group_key: Column,
        tallies: Mapping[str, Column] | None = None,
        precedence: Iterable[tuple[str, str]] = (),
    ) -> None:
        self.lattice = OrderLattice(list(failures), precedence)
        self._spark = rows.sparkSession
        loss_conditions = {
            f"{name}_lost": cond for name, cond in (tallies or {}).items()
        }
        self._losses = list(loss_conditions)
        bits = self.lattice.bits
        failed_mask = sum(
            F.when(cond, bits[name]).otherwise(0) for name, cond in failures.items()
        )
        self._patterns = rows.groupBy(
            group_key.alias("part"), failed_mask.alias("failed")
        ).agg(
            F.count("*").alias("rows"),
            *(F.count_if(cond).alias(name) for name, cond in loss_conditions.items()),
        )

    def edges(self) -> DataFrame:
        """Return row counts for each `part`, `state` and `filter`.

        `orders` is the number of orderings that include this step. `kept` counts the rows remaining
        after the step, and `removed` the rows it drops. `redundant` counts rows that fail the filter
        but were already removed, and `unique_fails` rows that fail only this filter. `shapley` is
        the filter's removals in the group, summed over all orderings.
        """
        edges = pa.Table.from_pylist([edge._asdict() for edge in self.lattice.edges])
        edges = self._spark.createDataFrame(edges).withColumnRenamed("name", "filter")
        failed_mask, bit = F.col("failed"), F.col("bit")
        is_remaining = failed_mask.bitwiseAND(F.col("state")) == 0
        fails_filter = failed_mask.bitwiseAND(bit) != 0

        def sum_if(condition: Column, column: str = "rows") -> Column:
            return F.sum(F.when(condition, F.col(column)).otherwise(0))

        counts_df = (
            self._patterns.repartition("part")
            .withColumn("filter", F.explode(F.lit(list(self.lattice.bits))))
            .join(F.broadcast(edges), "filter")
            .groupBy("part", "state", "filter", "orders")
            .agg(
                sum_if(is_remaining & ~fails_filter).alias("kept"),
                sum_if(is_remaining & fails_filter).alias("removed"),
                sum_if(~is_remaining & fails_filter).alias("redundant"),
                sum_if(failed_mask == bit).alias("unique_fails"),
                *(
                    sum_if(is_remaining & fails_filter, column=name).alias(name)
                    for name in self._losses
                ),
            )
        )
        weighted_removals = F.sum(F.col("orders") * F.col("removed"))
        return counts_df.withColumn(
            "shapley", weighted_removals.over(Window.partitionBy("part", "filter"))
        )

    def contributions(self) -> DataFrame:
        """Return `fails`, `unique_fails` and Shapley values for each `part` and `filter`.

        `removed` and the `<name>_lost` columns are averaged over all orderings, so within a group
        they sum to the total removed by all filters. The orderings are not enumerated.
        """
        weight = F.col("orders") / self.lattice.order_count
        means = (
            F.sum(weight * F.col(name)).alias(name)
            for name in ("removed", *self._losses)
        )
        return (
            self.edges()
            .groupBy("part", "filter")
            .agg(
                F.max(F.col("removed") + F.col("redundant")).alias("fails"),
                F.max("unique_fails").alias("unique_fails"),
                *means,
            )
        )

    def steps(self, separator: str = ",") -> DataFrame:
        """Return the `edges` counts per `part`, `filter_order` and 1-based `step`, including zeros.

        Args:
            separator: The delimiter between filter names in `filter_order`.
        """
        if self.lattice.order_count * len(self.lattice.bits) > MAX_LISTED_STEPS:
            raise ValueError(
                "there are too many orders to list; use edges or contributions"
            )
        steps = [
            (
                separator.join(path_edge.name for path_edge in path),
                step,
                edge.state,
                edge.name,
            )
            for path in self.lattice.paths()
            for step, edge in enumerate(path, 1)
        ]
        steps = pa.table(
            list(map(list, zip(*steps))), ["filter_order", "step", "state", "filter"]
        )
        steps = F.broadcast(self._spark.createDataFrame(steps))
        count_columns = (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self._losses,
            "shapley",
        )
        return (
            self.edges()
            .join(steps, ["state", "filter"])
            .select(
                "part",
                "filter_order",
                F.col("step").cast("int"),
                *count_columns,
                "filter",
            )
        )


def _count_distinct_words(tokenized: TokenizedTexts) -> np.ndarray:
    vocab_size = max(len(tokenized.vocabulary), 1)
    text_word_keys = distinct(
        run_indices(tokenized.counts) * vocab_size + tokenized.ids
    )
    return np.bincount(text_word_keys // vocab_size, minlength=len(tokenized.counts))


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    totals = np.zeros((4, len(texts)), np.int64)
    vocabularies = []
    for chunk in iter_text_chunks(texts):
        tokenized = TokenizedTexts.of(chunk)
        byte_counts = byte_histograms(chunk)
        uppercase_counts = byte_counts[:, _UPPERCASE_BYTES].sum(1)
        symbol_counts = byte_counts[:, _SYMBOL_BYTES].sum(1)
        totals += [
            tokenized.counts,
            _count_distinct_words(tokenized),
            uppercase_counts,
            symbol_counts,
        ]
        vocabularies.append(tokenized.vocabulary)
    metrics = dict(
        zip(_METRIC_COLUMNS, [*totals, pc.utf8_length(texts).cast(pa.int64())])
    )
    if len(vocabularies) > 1:
        metrics["distinct_words"] = np.array(
            [len(pa.chunked_array(vocabularies).unique())]
        )
    return to_struct_array(**metrics)


def compute_document_metrics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's `source`, text metrics for the common filters, `is_copy` flag and labels.

    Null text is treated as empty. A row is a duplicate (`is_copy`) if a row with a smaller id has
    the same text, compared by SHA-256. Rows that share the smallest id or have a null id are
    therefore not flagged. `is_good` and `is_toxic` are true if any matching row in `labels` has
    that label. Long texts are processed in 1 MB chunks, keeping only their distinct words across
    chunks. Text is never shuffled, and each duplicate group is reduced to its minimum id map-side.
    """
    text = F.coalesce("text", F.lit(""))
    metrics = map_text_batches(
        _compute_text_metrics,
        ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS),
        "text",
    )
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    metrics_df = documents.select("doc_id", "source", digest, metrics.alias("measures"))
    metrics_df = materialize(
        metrics_df.select("doc_id", "source", "digest", "measures.*")
    )
    min_ids_df = metrics_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    label_flags_df = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    return (
        null_safe_join(
            metrics_df,
            min_ids_df.withColumn("first", F.lit(True)),
            ["doc_id", "digest"],
            "left",
        )
        .withColumn("is_copy", F.isnotnull("doc_id") & F.isnull("first"))
        .drop("digest", "first")
        .join(label_flags_df, "doc_id", "left")
    )


def audit_common_filters(documents: DataFrame, labels: DataFrame) -> FilterAudit:
    """Audit five common filters on the output of `compute_document_metrics`, grouped by source.

    A text fails A if it is short, B if it is repetitive, C if it has too many uppercase letters,
    D if it contains markup symbols, and E if it is a duplicate, even if the original is removed.
    A null source is treated as an empty string.
    """
    failures = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 2 * F.col("code_points"),
        "D": F.col("symbols") > 0,
        "E": F.col("is_copy"),
    }
    tallies = {"good": F.col("is_good"), "toxic": F.col("is_toxic")}
    metrics_df = compute_document_metrics(documents, labels)
    return FilterAudit(metrics_df, failures, F.coalesce("source", F.lit("")), tallies)


def filter_order_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return removal counts per source for each step of every ordering of the common filters."""
    set_default_arrow_batch_size(spark)
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_common_filters(*tables).steps(separator="").drop("filter")
