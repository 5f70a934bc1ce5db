"""Test lattice-based audit counts against applying the filters row by row in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations
from math import factorial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from limnoqc.llm.filter_audit import (
    FilterAudit,
    audit_common_filters,
    filter_order_steps,
    compute_document_metrics,
)
from limnoqc.llm.filter_orders import OrderLattice
from limnoqc.llm.words import iter_text_chunks
from limnoqc.statements import build_statement
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, group_rows, rows_of
from tests.llm.corpus import (
    corpus,
    junk,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def apply_filters_sequentially(rows, orders):
    """Yield per-step counts for each order from (group key, failed filters, label flags...) rows."""
    for group_key, group in group_rows(rows, lambda row: row[0]).items():
        steps, shapley = [], Counter()
        for order in orders:
            remaining, already_removed = group, []
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if name in row[1]]
                remaining = [row for row in remaining if name not in row[1]]
                counts = (
                    len(remaining),
                    len(removed),
                    sum(name in row[1] for row in already_removed),
                )
                exclusive_count = sum(row[1] == {name} for row in group)
                removed_by_label = [
                    sum(row[i] for row in removed) for i in range(2, len(group[0]))
                ]
                steps.append(
                    (
                        name,
                        group_key,
                        "".join(order),
                        step,
                        *counts,
                        exclusive_count,
                        *removed_by_label,
                    )
                )
                already_removed = already_removed + removed
                shapley[name] += len(removed)
        yield from ((*step, shapley[name], name) for name, *step in steps)


def get_failed_filters(doc_id, text, rows):
    text, words = text or "", split_words(text)
    earlier_rows = (
        row for row in rows if None not in (doc_id, row[0]) and row[0] < doc_id
    )
    conditions = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        re.search("[#$%&*|]", text),
        any((row[1] or "") == text for row in earlier_rows),
    )
    return {name for name, fails in zip("ABCDE", conditions) if fails}


def test_steps_match_sequential_filtering_for_every_order(uncoalesced_spark):
    rng = random.Random(5)
    texts = [rng.choice([prose, junk])(rng, rng.randrange(150, 260)) for _ in range(40)]
    # Boundary cases on both sides of each threshold.
    texts += [" ".join(map(str, range(n))) for n in (199, 200)] + [
        "a b a b",
        "a b a b a",
        "a A",
    ]
    texts += ["A" + "é" * 49, "A" + "é" * 48, "É" * 9, "<>"]
    sources = ["s0", "s1", "", None]
    rows = [
        (900 - n, text, None, rng.choice(sources))
        for n, text in enumerate(texts + texts[:15])
    ]
    rows += [*edge_case_rows(), (900, "another text of a repeated id", None, "lonely")]
    label_rows = [
        (row[0], rng.choice([0, 1, None]), rng.choice([0, 1, None])) for row in rows * 2
    ]

    audit = audit_common_filters(
        with_conflicting_columns(corpus(uncoalesced_spark, rows)),
        with_conflicting_columns(
            make_df(uncoalesced_spark, LABELS_SCHEMA, label_rows[20:])
        ),
    )

    def has_positive_label(doc_id, index):
        return doc_id is not None and any(
            row[0] == doc_id and row[index] == 1 for row in label_rows[20:]
        )

    filter_results = [
        (
            source or "",
            get_failed_filters(doc_id, text, rows),
            has_positive_label(doc_id, 1),
            has_positive_label(doc_id, 2),
        )
        for doc_id, text, _, source in rows
    ]
    assert_same_rows(
        rows_of(audit.steps("")),
        apply_filters_sequentially(filter_results, list(permutations("ABCDE"))),
    )


def test_precedence_restricts_orders_and_contributions_sum_to_total_removed(spark):
    rng = random.Random(6)
    rows = [
        (rng.choice(["x", None]), *rng.choices([True, False, None], k=4))
        for _ in range(200)
    ]
    df = make_df(
        spark, "failed string, p boolean, q boolean, r boolean, s boolean", rows
    )
    failure_conditions = {name: F.col(name) for name in "pqrs"}
    audit = FilterAudit(
        df, failure_conditions, F.col("failed"), precedence=[("p", "s"), ("q", "s")]
    )
    orders = [
        order
        for order in permutations("pqrs")
        if {"p", "q"} <= set(order[: order.index("s")])
    ]
    filter_results = [
        (row[0], {name for name, fails in zip("pqrs", row[1:]) if fails})
        for row in rows
    ]
    expected = list(apply_filters_sequentially(filter_results, orders))
    assert_same_rows(rows_of(audit.steps("")), expected)

    contributions = {
        (row[0], row[-1], row[4] + row[5], row[6], row[7] / len(orders))
        for row in expected
    }
    assert_same_rows(rows_of(audit.contributions()), contributions)
    assert sum(row[-1] for row in contributions) == pytest.approx(
        sum(bool(row[1]) for row in filter_results)
    )


def test_twelve_filters_split_attribution_evenly_without_enumerating_orders(spark):
    failure_conditions = {str(n): F.col("id") % n == 0 for n in range(2, 14)}
    audit = FilterAudit(spark.range(60), failure_conditions, F.lit("all"))
    contributions = Counter()
    for row_id in range(60):
        failed_filters = [
            name for name in failure_conditions if row_id % int(name) == 0
        ]
        contributions.update({name: 1 / len(failed_filters) for name in failed_filters})
    assert audit.lattice.order_count == factorial(12)
    assert_same_rows(
        rows_of(audit.contributions(), "filter", "removed"), contributions.items()
    )
    with pytest.raises(ValueError, match="too many orders"):
        audit.steps()


def test_rejects_cyclic_precedence():
    with pytest.raises(ValueError, match="circle"):
        OrderLattice("abc", [("a", "b"), ("b", "a")])


def test_metrics_aggregate_across_text_chunks(spark):
    text = junk(random.Random(7), 400_000, "bb") + "A" * 2_200_000 + " * é"
    assert (
        "".join(chunk[0].as_py() for chunk in iter_text_chunks(pa.array([text])))
        == text
    )
    metrics = compute_document_metrics(
        corpus(spark, [(1, text)]), make_df(spark, LABELS_SCHEMA, [])
    )
    words = split_words(text)
    counts = (len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]"))
    assert rows_of(metrics)[0][2:7] == (len(words), len(set(words)), *counts, len(text))


def test_empty_corpus_returns_no_rows(spark):
    assert (
        rows_of(
            audit_common_filters(
                corpus(spark, []), make_df(spark, LABELS_SCHEMA, [])
            ).steps()
        )
        == []
    )


def test_steps_match_reference_sql(spark, medium_dir):
    steps = filter_order_steps(spark, medium_dir)
    assert_matches_sql(steps, build_statement("filter_order_steps"), medium_dir)
