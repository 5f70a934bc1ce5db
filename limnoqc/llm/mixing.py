"""Mix corpus sources to match target weights, favoring high-quality documents.

Each source first contributes as many full epochs as fit in its target. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document gets an
exponential random key divided by its quality, and documents are selected in key order until the
word budget is met. This yields one cutoff key per source, so texts are sorted only if they tie at
the cutoff.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.sampling import uniform
from limnoqc.llm.tables import read_corpus_table
from limnoqc.llm.tasks import map_text_batches, to_struct_array
from limnoqc.llm.words import WHITE_SPACE_BYTES, byte_histograms, word_counts
from limnoqc.operators.lookups import adaptive_lookup
from limnoqc.operators.running import with_exclusive_running_sum
from limnoqc.session import set_default_arrow_batch_size
from limnoqc.workspace import materialize

MIN_QUALITY = 0.01

_PROSE_BYTES = [*string.ascii_lowercase.encode(), *range(128, 256)]


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    histogram = byte_histograms(texts)
    n_word_bytes = histogram.sum(axis=1) - histogram[:, WHITE_SPACE_BYTES].sum(axis=1)
    prose_share = histogram[:, _PROSE_BYTES].sum(axis=1) / np.maximum(n_word_bytes, 1)
    return to_struct_array(size=word_counts(texts), prose_share=prose_share)


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern`, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    sources = sources.withColumn("order", F.struct(F.isnull("source"), "source"))
    pattern_index = (F.col("before") % len(pattern)).cast("int")
    weight = F.get(F.lit([float(value) for value in pattern]), pattern_index).alias(
        "weight"
    )
    return with_exclusive_running_sum(sources, [], "order", F.lit(1)).select(
        "source", weight
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by `weight`, redistributing any excess over a source's `max_epochs`."""
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("full_sources"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)).alias(
                "full_words"
            ),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.full_sources == prev_n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        remaining_budget = budget_share * totals.words - max_epochs * totals.full_words
        words_per_weight = max(words_per_weight, remaining_budget / totals.open_weight)
        prev_n_capped = totals.full_sources


def _break_cutoff_ties(candidates: DataFrame) -> DataFrame:
    """Select rows tied at a source's cutoff key one at a time until its budget is used up."""
    is_tied = F.col("key").eqNullSafe(F.col("tie.key"))
    tiebreaker = F.struct(
        F.xxhash64(F.to_json("document")), F.monotonically_increasing_id()
    )
    tied = materialize(candidates.filter(is_tied).withColumn("turn", tiebreaker))
    cumulative = with_exclusive_running_sum(tied, ["source"], "turn", F.col("size"))
    resolved = cumulative.withColumn(
        "is_drawn", F.col("before") + F.col("size") / 2 < F.col("tie.room")
    )
    return candidates.filter(~is_tied).unionByName(resolved.drop("turn", "before"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    Returns one row per input row: `doc_id`, `source`, `size` in words, `source_size`, the source's
    `target`, `copies`, the number of words `taken`, and the input row as `document`. Documents are
    never split, so a source misses its target by at most half a document. A null source is treated
    as its own source, and texts with no words are never selected. Rows with equal sampling keys,
    such as duplicates, are considered consecutively and selected only while the target allows.
    Long texts are measured in chunks.

    Args:
        weights: `source` and `weight` columns. Weights for the same source are summed, and unlisted
            sources are excluded from the mix.
        quality: Sampling weight per document, floored at `MIN_QUALITY`, which also replaces null
            and NaN. Defaults to the squared fraction of non-whitespace bytes that are a-z or
            non-ASCII.
        budget_share: Size of the mix as a multiple of the corpus size.
    """
    metrics = map_text_batches(
        _compute_text_metrics, "size bigint, prose_share double", "text"
    )
    quality = metrics.prose_share**2 if quality is None else quality.cast("double")
    quality = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
    keyed = documents.select(
        "doc_id",
        "source",
        metrics["size"].alias("size"),
        (-F.log(uniform("doc_id", F.lit(seed))) / quality).alias("key"),
        F.struct("*").alias("document"),
    )
    by_key = keyed.groupBy("source", "key")
    key_totals = materialize(
        by_key.agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    sources = materialize(
        key_totals.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.isnotnull("source_size"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    allocations = _allocate_budget(sources, budget_share, max_epochs).withColumn(
        "epochs", epochs
    )

    cumulative = with_exclusive_running_sum(
        key_totals, ["source"], "key", F.col("size")
    )
    remaining_budget = (
        F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
    )
    ends_in_tie = (
        (F.col("rows") > 1)
        & (remaining_budget > 0)
        & (remaining_budget < F.col("size"))
    )
    cutoffs = materialize(
        adaptive_lookup(cumulative, allocations, ["source"], "key")
        .groupBy("source", "source_size", "target", "epochs")
        .agg(
            F.max(F.when(F.col("size") / 2 < remaining_budget, F.col("key"))).alias(
                "cutoff"
            ),
            F.max(
                F.when(ends_in_tie, F.struct("key", remaining_budget.alias("room")))
            ).alias("tie"),
        )
    )
    candidates = adaptive_lookup(keyed, cutoffs, ["source"], "doc_id")
    candidates = candidates.withColumn("is_drawn", F.col("key") <= F.col("cutoff"))
    if not cutoffs.filter(F.isnotnull("tie")).isEmpty():
        candidates = _break_cutoff_ties(candidates)
    extra_copy = F.when(F.col("is_drawn"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0)
    return candidates.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
        "document",
    )


def materialize_mix(mix: DataFrame) -> DataFrame:
    """Expand a `mix_sources` result into documents, repeating each one `copies` times."""
    copies = F.explode(F.array_repeat("document", F.col("copies")))
    return mix.select(copies.alias("document")).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    set_default_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents, assign_cyclic_weights(documents)).drop("document")
