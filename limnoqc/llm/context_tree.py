"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), as Spark aggregations.

A byte is decomposed into eight binary decisions. Each decision, identified by the preceding bits,
has its own tree of contexts: no preceding byte, the last one, the last two, and so on. A node
predicts the next bit with the Krichevsky-Trofimov (KT) estimator and mixes that with its child's
prediction, weighted by its likelihood on the training data relative to all its children combined.

An n-gram is encoded as an integer, with the predicted byte in the lowest eight bits and the
preceding bytes in the higher bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoqc.workspace import materialize

# Up to this depth the trees have at most 255 * 256 nodes, small enough to broadcast.
_BROADCAST_DEPTH = 1
_STIRLING_SHIFT = 8


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma with Stirling's series.

    The argument is shifted up for accuracy, and the result corrected with the gamma recurrence.
    """
    z = value + _STIRLING_SHIFT
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    rising_factorial = math.prod(value + step for step in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _add_node_weights(nodes: DataFrame, is_leaf: bool) -> DataFrame:
    """Add the log probability of each node's training bits and its KT estimate's mixing weight."""
    zeros = F.col("zeros").cast("double")
    ones = F.col("ones").cast("double")
    log_beta = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    nodes = nodes.withColumn("own", log_beta - math.log(math.pi))
    log_kt = F.col("own")
    if is_leaf:
        log_prob, kt_weight = log_kt, F.lit(1.0)
    else:
        log_odds = log_kt - F.col("children")
        log_prob = (
            F.greatest(log_kt, "children")
            + F.log1p(F.exp(-F.abs(log_odds)))
            - math.log(2)
        )
        kt_weight = 1 / (1 + F.exp(-log_odds))
    return nodes.select(
        "node", "zeros", "ones", log_prob.alias("weighted"), kt_weight.alias("share")
    )


def compute_ngram_log_probs(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute `log10_p` for each n-gram, conditioned on `depth` bytes of context.

    The input has one row per distinct `gram`, with its training `count`. N-grams with count 0 are
    scored but not trained on. Weights are computed over all training data, so corpus order doesn't
    matter and each context's 256 probabilities sum to 1.
    """
    # A node id is its context followed by a byte holding a sentinel 1 bit and the bits seen so far.
    ngram = F.col("gram")
    marked_byte = ngram % 256 + 256
    decisions = [
        F.struct(
            (ngram - ngram % 256 + F.shiftright(marked_byte, remaining + 1)).alias(
                "node"
            ),
            (F.shiftright(marked_byte, remaining) % 2 == 1).alias("is_one"),
        )
        for remaining in range(8)
    ]
    bits = ngrams.select("gram", "count", F.inline(F.array(*decisions)))
    ones = F.when(F.col("is_one"), F.col("count")).otherwise(0)
    node_counts = bits.groupBy("node").agg(
        F.sum(F.col("count") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )

    match_count = F.when(F.col("is_one"), F.col("ones")).otherwise(F.col("zeros"))
    kt_prob = (match_count + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    mixed_prob = (
        F.col("share") * kt_prob + (1 - F.col("share")) * F.col("chance")
    ).alias("chance")
    predictions = bits.select("gram", "node", "is_one", F.lit(0.5).alias("chance"))
    for level in range(depth, -1, -1):
        nodes = materialize(_add_node_weights(node_counts, is_leaf=level == depth))
        tree = F.broadcast(nodes) if level <= _BROADCAST_DEPTH else nodes
        parent = (F.col("node") % 256**level).alias("node")
        predictions = predictions.join(tree, "node").select(
            "gram", parent, "is_one", mixed_prob
        )
        node_counts = nodes.groupBy(parent).agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("children"),
        )
    return predictions.groupBy("gram").agg(F.sum(F.log10("chance")).alias("log10_p"))
