"""Allow or block pages by URL, using a matching rule or falling back to a trained model.

The model is a logistic regression on hashed character n-grams of host and path. Scoring is a single
projection of built-in functions, with the weights as a literal: no shuffle and no Python UDF.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoqc.llm.sampling import balanced_sample
from limnoqc.llm.tables import read_corpus_table
from limnoqc.llm.url_labels import build_seed_labels
from limnoqc.workspace import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MAX_ITERATIONS = 1000
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a lower-case host and its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


# Default URL rules for the corpus.
RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (A-Z lower-cased) and path; both empty if the URL is null or lacks `://`."""
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def hash_ngrams(host: Column, path: Column) -> Column:
    """Return distinct n-gram hashes, with boundary markers and separate tags for host and path."""

    def hash_part(part: Column, tag: str, length: int) -> Column:
        # A lookahead finds all n-grams in one pass; substrings would each scan from the start.
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))."))
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(tag), ngram))

    parts = {"host": host, "path": F.lower(path)}
    hashes = [
        hash_part(part, tag, n) for tag, part in parts.items() for n in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(*hashes))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights per hash bucket and intercept, as log-odds of blocking."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return a URL's block probability. Buckets match `HashingTF`, which also uses `hash`."""
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<double>"
        )
        log_odds = F.aggregate(
            hash_ngrams(host, path),
            F.lit(self.intercept),
            lambda acc, ngram: acc
            + F.get(weights, F.pmod(F.hash(ngram), len(self.weights))),
        )
        return 1 / (1 + F.exp(-log_odds))


def train_url_model(
    labels_df: DataFrame,
    max_examples: int = 5000,
    num_buckets: int = 2**15,
    penalty: float = 1e-3,
) -> UrlModel:
    """Fit the model to a table of `url` and boolean `is_blocked`.

    Duplicates and rows with nulls are dropped, and class weights are balanced. If only one class
    is present the model always predicts it; with no examples it allows everything.

    Args:
        max_examples: The maximum training sample size, split evenly between the two classes.
        penalty: The L2 regularization strength.
    """
    distinct_df = labels_df.select("url", "is_blocked").dropna().distinct()
    sample_df = materialize(
        balanced_sample(distinct_df, "is_blocked", "url", max_examples)
    )
    total, blocked = sample_df.agg(F.count("*"), F.count_if("is_blocked")).first()
    if blocked in (0, total):
        return UrlModel([0.0], float("inf") if blocked else float("-inf"))
    train_df = sample_df.repartition(total // _EXAMPLES_PER_TASK + 1).select(
        hash_ngrams(*parse_host_and_path(F.col("url"))).alias("grams"),
        F.col("is_blocked").cast("double").alias("label"),
        (total / F.when(F.col("is_blocked"), blocked).otherwise(total - blocked)).alias(
            "weight"
        ),
    )
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="grams", outputCol="features"
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(hashing_tf.transform(materialize(train_df)))
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError("the URL model did not converge; raise its penalty")
    return UrlModel(
        lr_model.coefficients.toArray().round(6).tolist(), lr_model.intercept
    )


def filter_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict` and `block_probability` for each `url`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is
    null and a probability above `threshold` blocks. A null or malformed URL has an empty host and
    path, and is scored by the model's intercept. Duplicate rows get the same verdict.
    """
    url_parts = dict(zip(("host", "path"), parse_host_and_path(F.col("url"))))
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    rule_verdicts = [
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    ]
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages_df.withColumns(url_parts)
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_df: DataFrame | None = None
) -> DataFrame:
    """Classify every page using `RULES`, falling back to a model trained on labelled URLs.

    Args:
        labels_df: A small table of `url` and `is_blocked`; defaults to `build_seed_labels(spark)`.
    """
    model = train_url_model(
        build_seed_labels(spark) if labels_df is None else labels_df
    )
    scored_df = filter_urls(read_corpus_table(spark, data_dir, "pages"), model, RULES)
    return scored_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
