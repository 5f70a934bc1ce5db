"""Test column expressions against plain Python on edge-case inputs."""

from __future__ import annotations

import itertools
import math
import re
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limnoqc.functions.dates import (
    parse_date_prefix,
    sample_date,
    sample_quarter,
    utc_date,
)
from limnoqc.functions.measures import relative_percent_difference
from limnoqc.functions.statistics import inverse_mills_ratio
from limnoqc.functions.text import parse_number, trim_white_space
from limnoqc.period import Period
from tests.building import make_df, parse_utc
from tests.comparing import assert_same_rows, rows_of

UNDATED_IDS = [
    None,
    "",
    "2023061",
    "20230229",
    "00000101",
    " 20230615",
    "２０２３0615",
    "+2023061",
]


def evaluate(spark, expression, dtype, values):
    """Evaluate an expression over column `x` and map each input value to its result."""
    return dict(
        rows_of(make_df(spark, f"x {dtype}", zip(values)).select("x", expression))
    )


def parse_sample_date(sample_id):
    if sample_id is None or not re.match("[0-9]{8}", sample_id):
        return None
    try:
        return date(int(sample_id[:4]), int(sample_id[4:6]), int(sample_id[6:8]))
    except ValueError:
        return None


def test_sample_date_requires_valid_eight_digit_date_prefix(spark):
    # Corrupt valid IDs at every pair of positions with characters a date parser recognizes.
    ids = {*UNDATED_IDS, "00010101", "15821010", "99991231"}
    for valid_id, positions in itertools.product(
        ("20240229X", "00011101"), itertools.combinations(range(8), 2)
    ):
        for characters in itertools.product("013 -+T\t", repeat=2):
            replacements = dict(zip(positions, characters))
            ids.add(
                "".join(replacements.get(i, char) for i, char in enumerate(valid_id))
            )
    assert evaluate(spark, sample_date("x"), "string", ids) == {
        x: parse_sample_date(x) for x in ids
    }


def test_period_includes_both_bounds_and_excludes_undated_ids(spark):
    period = Period(date(2023, 2, 1), date(2023, 6, 30))
    included_ids = ["20230201", "20230630~"]
    excluded_ids = ["20230131Z", "20230631", "20230701", *UNDATED_IDS]
    actual = evaluate(spark, period.holds("x"), "string", included_ids + excluded_ids)
    assert actual == dict.fromkeys(included_ids, True) | dict.fromkeys(
        excluded_ids, False
    )


def test_period_defaults_to_the_last_365_days():
    assert Period.of() == Period(date.today() - timedelta(365), date.today())


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_sample_quarter_returns_partition_value_for_every_id(spark):
    expected = {
        "20240331A": "2024Q1",
        "20240401": "2024Q2",
        "20241301": "undated",
        None: "undated",
    }
    assert evaluate(spark, sample_quarter("x"), "string", expected) == expected


def test_log_dates_are_parsed_from_first_ten_characters(spark):
    expected = {
        "2024-06-14": date(2024, 6, 14),
        "2024-06-14 00:00:00": date(2024, 6, 14),
        "2024-06-149": date(2024, 6, 14),
        **dict.fromkeys(
            [" 2024-06-14", "2024-6-14 ", "2023-02-30", "0000-01-01", "6/14", None]
        ),
    }
    assert (
        evaluate(spark, parse_date_prefix(F.col("x")), "string", expected) == expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc("2024-01-01T00:00"),
        parse_utc("2023-12-31T23:59:59.9"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, utc_date("x"), "timestamp", timestamps) == {
        x: x.date() for x in timestamps
    }


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    no_break = chr(0xA0)
    ideographic = chr(0x3000)
    zero_width = chr(0x200B)
    expected = {
        f"\t{no_break} Zinc,{no_break}Tot\r\n{ideographic}": f"Zinc,{no_break}Tot",
        f"{zero_width}ORP": f"{zero_width}ORP",
        " à ": "à",
        "  ": "",
        None: None,
    }
    assert evaluate(spark, trim_white_space("x"), "string", expected) == expected


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_inputs = [
        "7,02",
        "--",
        "1e3",
        ".5",
        "5.",
        " 5",
        "5\n",
        "NaN",
        "5d",
        "",
        None,
    ]
    expected = {"007": 7.0, "-1.50": -1.5, "+2": 2.0, **dict.fromkeys(invalid_inputs)}
    assert evaluate(spark, parse_number(F.col("x")), "string", expected) == expected


measurements = st.none() | st.just(0.0) | st.floats(1e-9, 1e9) | st.floats(-1e9, -1e-9)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(measurements, measurements), min_size=40, max_size=80))
def test_rpd_is_symmetric_bounded_and_sign_invariant(spark, pairs):
    rpd_cols = relative_percent_difference("a", "b"), relative_percent_difference(
        "b", "a"
    )
    result_df = make_df(spark, "a double, b double", pairs).select("*", *rpd_cols)
    for a, b, rpd, swapped_rpd in rows_of(result_df):
        assert rpd == swapped_rpd
        if a is None or b is None:
            assert rpd is None
        else:
            assert 0 <= rpd <= 200
            assert (rpd == 0) == (abs(a) == abs(b))


def test_inverse_mills_ratio_is_accurate_into_the_tails(spark):
    def reference_ratio(z):
        return (
            math.sqrt(2 / math.pi) * math.exp(-z * z / 2) / math.erfc(-z / math.sqrt(2))
        )

    points = [step / 10 for step in range(-300, 301)] + [-2.999, 2.999]
    actual = evaluate(
        spark, inverse_mills_ratio(F.col("x")), "double", [*points, -1e4, 1e4]
    )
    assert actual.pop(-1e4) == pytest.approx(1e4) and actual.pop(1e4) == 0
    assert_same_rows(
        actual.items(), [(z, reference_ratio(z)) for z in points], tolerance=1e-11
    )
