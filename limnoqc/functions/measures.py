"""Measurement expressions: non-detect imputation, unit conversion and difference metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnoqc.codes import UG_PER_L, MICROGRAMS_PER_MILLIGRAM, MG_PER_L


def impute_non_detect(value_col: str, loq_col: str) -> Column:
    """Replace non-detects (null values) with half the quantitation limit."""
    return F.coalesce(value_col, F.col(loq_col) * 0.5)


def convert_unit(value: Column, unit: Column, target_unit: Column) -> Column:
    """Convert a value to `target_unit`. Returns null unless units match or are mg/L and ug/L."""
    return (
        F.when(unit == target_unit, value)
        .when(
            (unit == UG_PER_L) & (target_unit == MG_PER_L),
            value / MICROGRAMS_PER_MILLIGRAM,
        )
        .when(
            (unit == MG_PER_L) & (target_unit == UG_PER_L),
            value * MICROGRAMS_PER_MILLIGRAM,
        )
    )


def needs_conversion(unit_col: str, paired_unit_col: str) -> Column:
    """Check whether a result is in ug/L and its paired result is in mg/L.

    Returns null if a missing unit makes this impossible to determine.
    """
    return (F.col(unit_col) == UG_PER_L) & (F.col(paired_unit_col) == MG_PER_L)


def align_units(
    value_col: str, unit_col: str, paired_unit_col: str
) -> dict[str, Column]:
    """Return value and unit columns, converted from ug/L where the paired result is in mg/L.

    If a missing unit makes it unclear whether to convert, the scale of the value is unknown, so
    both value and unit become null.
    """
    should_convert = needs_conversion(unit_col, paired_unit_col)
    divisor = F.when(should_convert, MICROGRAMS_PER_MILLIGRAM).when(~should_convert, 1)
    return {
        value_col: F.col(value_col) / divisor,
        unit_col: F.when(should_convert, MG_PER_L).when(
            ~should_convert, F.col(unit_col)
        ),
    }


def relative_percent_difference(first_col: str, second_col: str) -> Column:
    """Compute the difference between two absolute values as a percentage of their mean.

    The result ranges from 0 to 200, and is 0 if both values are zero.
    """
    a, b = F.abs(first_col), F.abs(second_col)
    return F.when(a == b, 0.0).otherwise(F.try_divide(F.abs(a - b), (a + b) / 2) * 100)


def bray_curtis_index(total_a: Column, total_b: Column, shared: Column) -> Column:
    """Compute community dissimilarity: 0 if identical or both empty, 1 if no taxa are shared."""
    total = total_a + total_b
    return F.when(total == 0, 0.0).otherwise(1 - F.try_divide(2 * shared, total))
