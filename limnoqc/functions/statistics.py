"""Regression and normal-distribution expressions."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The normal tail uses a power series below this many standard deviations, and a continued
# fraction otherwise. With this many terms, both are accurate to about 13 digits.
_SERIES_CUTOFF = 3.0
_NUM_TERMS = 40


class LinearFit(NamedTuple):
    """Aggregate expressions describing a linear regression fit."""

    intercept: Column
    slope: Column
    rmse: Column


def fit_least_squares(y: str, x: str) -> LinearFit:
    """Fit a least-squares line per group in a single pass, using mergeable aggregates."""
    slope = F.regr_slope(y, x)
    residual_variance = F.var_pop(y) - slope * F.covar_pop(y, x)
    return LinearFit(
        F.regr_intercept(y, x), slope, F.sqrt(F.greatest(residual_variance, F.lit(0.0)))
    )


def inverse_mills_ratio(z: Column) -> Column:
    """Compute the standard normal pdf(z) / cdf(z), staying accurate far into the tails."""
    x = F.abs(z)
    density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    terms = F.sequence(F.lit(_NUM_TERMS), F.lit(1))
    series = F.aggregate(
        terms, F.lit(1.0), lambda acc, k: 1 + acc * x * x / (2 * k + 1)
    )
    fraction = F.aggregate(terms, x, lambda acc, k: x + k / acc)
    return (
        F.when(x < _SERIES_CUTOFF, density / (0.5 + density * z * series))
        .when(z < 0, fraction)
        .otherwise(density / (1 - density / fraction))
    )
