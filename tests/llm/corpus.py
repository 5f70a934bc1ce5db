"""Build small test corpora. All texts, sources and labels are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ta ko mi na su ri ho ne".split(),
    "bb": "schr ung keit ver ß ü pf ach".split(),
    "cc": "ção lh ões que dos ém nh ar".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row range key size count score kept secrets ticket shard repeat document identity stratum"
    " weight before term features sketch pivot host verdict _salt _salts _right_source a.b"
).split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
        for _ in range(words)
    )


def junk(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate low-quality text: symbol-heavy, all caps, or pipe-delimited."""
    tokens = split_words(prose(rng, words, lang))
    return rng.choice(
        ["### ".join(tokens), "!! ".join(tokens).upper(), " | ".join(tokens)]
    )


def edge_case_texts() -> list[str | None]:
    """Return edge-case texts: null, empty, blank, special characters, a tie, and one over 1 MB."""
    rng = random.Random(1)
    return [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two  Words",
        "two words",
        "12 + 34 = 46",
        "nul\0 no\xa0break \x1cunit\x85 e\u0301 \u0301 İÉ 😀<|endoftext|> it's\r\n\r\nit's\r\n",
        prose(rng, 200_000),
        "same " * 300,
        prose(rng, 40, "bb"),
    ]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional language and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
    )


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return documents.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unorderable")
    )


def edge_case_rows() -> list[tuple]:
    """Return one row per edge-case text, followed by a duplicate row and an all-null row."""
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 2}")
        for doc_id, text in enumerate(edge_case_texts())
    ]
    return [*rows, rows[-1], (None, None, None, None)]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build the edge-case corpus with conflicting columns, in one partition to force slicing."""
    return with_conflicting_columns(corpus(spark, edge_case_rows()).coalesce(1))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, quality int", rows)
