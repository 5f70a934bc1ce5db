"""String parsing and formatting for names, numbers and lists in the source tables and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive code point ranges that Unicode classifies as whitespace.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(c) for first, last in _WHITE_SPACE_RANGES for c in range(first, last + 1)
)

# A plain decimal number: no exponent, no thousands separators, digits on both sides of the point.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null for free text, placeholders and decimal commas."""
    return F.when(text.rlike(rf"^{NUMBER_PATTERN}\z"), text.try_cast("double"))


def concat_distinct(value: Column | str, separator: str = ", ") -> Column:
    """Concatenate a group's distinct non-null strings in ascending code point order."""
    return F.array_join(F.sort_array(F.collect_set(value)), separator)


def map_code(code_col: str, mapping: Mapping[str, object]) -> Column:
    """Look up a column's codes in a static mapping, returning null for unmapped codes."""
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.try_element_at(lookup, F.col(code_col))
