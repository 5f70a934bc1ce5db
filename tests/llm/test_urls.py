"""Test URL rule edge cases and model predictions on unseen hosts. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from limnoqc.llm.url_labels import build_seed_labels
from limnoqc.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    filter_urls,
    train_url_model,
    url_verdicts,
)
from tests.building import make_df
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpus import prose, with_conflicting_columns

_LABELLED_URL_SCHEMA = "url string, is_blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(BLOCK, "net", "/"),
        UrlRule(ALLOW, "example.net", "/en/"),
        UrlRule(BLOCK, "a.example.net", "/e"),
    ]
    expected = [
        (
            "http://X.Example.NET/en/1?q=/",
            "x.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://a.example.net/en/", "a.example.net", "/en/", "example.net/en/", ALLOW),
        ("http://example.net/EN/#x", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("x://net/a://b\nc", "net", "/a://b\nc", "net/", BLOCK),
        ("http://a.net?/en/", "a.net", "", None, ALLOW),
        ("http://É😀.magnet/", "É😀.magnet", "/", None, ALLOW),
        (
            "http://a.net:80/" + "é" * 200_000,
            "a.net:80",
            "/" + "é" * 200_000,
            None,
            ALLOW,
        ),
        ("a.net/", "", "", None, ALLOW),
        *[("", "", "", None, ALLOW), (None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = with_conflicting_columns(make_df(spark, "url string", expected))
    verdicts_df = filter_urls(pages_df, UrlModel([0.0], -1.0), rules)
    assert rows_of(verdicts_df, "url", "host", "path", "rule", "verdict") == expected


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffle(spark):
    rng = random.Random(8)

    def make_example(index: int) -> tuple[str, bool]:
        host_prefix, path_prefix = (prose(rng, 1).strip(". \n") for _ in range(2))
        host, path = [
            ("jackpot", "news"),
            ("garden", "freespins"),
            *[("garden", "news")] * 4,
        ][index % 6]
        return (
            f"https://{host_prefix}{host}.example/{path_prefix}{path}/{index}",
            index % 6 < 2,
        )

    examples = list(map(make_example, range(900)))
    invalid_rows = [(None, True), ("https://a.example/", None)]
    model = train_url_model(
        make_df(spark, _LABELLED_URL_SCHEMA, examples[:600] + invalid_rows),
        max_examples=300,
    )
    verdicts_df = filter_urls(
        make_df(spark, _LABELLED_URL_SCHEMA, examples[600:]).coalesce(1), model
    )
    for label, verdict, prob in rows_of(
        verdicts_df, "is_blocked", "verdict", "block_probability"
    ):
        assert (verdict == BLOCK) == label and abs(prob - label) < 0.2
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(verdicts_df))


@pytest.mark.parametrize(
    ("known", "verdict"),
    [([], ALLOW), ([("a://b", False)], ALLOW), ([("a://b", True)], BLOCK)],
)
def test_model_trained_on_fewer_than_two_classes_returns_constant_verdict(
    spark, known, verdict
):
    model = train_url_model(make_df(spark, _LABELLED_URL_SCHEMA, known))
    pages_df = make_df(spark, "url string", [("http://c/d",), (None,)])
    assert rows_of(filter_urls(pages_df, model), "verdict") == [(verdict,)] * 2
    assert rows_of(filter_urls(pages_df.limit(0), model)) == []


def test_probabilities_match_reference_over_distinct_ngrams(spark):
    rng = random.Random(9)
    model = UrlModel([rng.gauss(0, 0.2) for _ in range(101)], -0.3)
    url_parts = [("a.example", "/"), ("é😀.example", "/Aaaaaa/aaaa"), ("x", "")]
    ngrams = {
        (index, tag, f"^{part}$"[start : start + length])
        for index, (host, path) in enumerate(url_parts)
        for tag, part in (("host", host), ("path", path.lower()))
        for length in (3, 4, 5)
        for start in range(len(part) + 3 - length)
    }
    ngrams_df = make_df(spark, "number int, tag string, gram string", ngrams)
    log_odds = [model.intercept] * len(url_parts)
    for index, feature_hash in rows_of(
        ngrams_df.select("number", F.hash(F.xxhash64("tag", "gram")))
    ):
        log_odds[index] += model.weights[feature_hash % 101]
    pages_df = make_df(
        spark, "url string", [(f"http://{host}{path}?q",) for host, path in url_parts]
    )
    actual = [
        prob for (prob,) in rows_of(filter_urls(pages_df, model), "block_probability")
    ]
    assert actual == pytest.approx([1 / (1 + math.exp(-logit)) for logit in log_odds])


def test_rules_take_precedence_and_model_classifies_unseen_hosts(spark, medium_dir):
    rules = {
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
        "net/": BLOCK,
    }
    rows = rows_of(url_verdicts(spark, medium_dir), "host", "path", "rule", "verdict")
    training_hosts = {url.split("/")[2] for url, _ in rows_of(build_seed_labels(spark))}
    assert not training_hosts & {row[0] for row in rows}
    for host, path, rule, verdict in rows:
        assert rule == next((name for name in rules if f".{name}" in host + path), None)
        # In the sample data, the model should block a host if and only if it contains a hyphen.
        assert verdict == rules.get(rule, BLOCK if "-" in host else ALLOW), host
    assert {row[2:] for row in rows} == {*rules.items(), (None, ALLOW), (None, BLOCK)}
