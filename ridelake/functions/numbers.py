"""Whole-number parsing of id text that may carry blanks or a '.0' tail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally written with a point and zeros ('7', '7.0', '7.00').
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str, type_name: str = "bigint") -> Column:
    """Integer of whole-number text (surrounding blanks ignored), else NULL."""
    trimmed = F.trim(_col(text))
    digits = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(trimmed.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast(type_name))


def is_whole_or_blank(text: Column | str) -> Column:
    """True for whole-number text and for blank text (which means NULL).

    False for fractions such as '12.5' and for anything else; NULL for NULL.
    """
    trimmed = F.trim(_col(text))
    return trimmed.rlike(WHOLE_NUMBER_PATTERN) | (trimmed == F.lit(""))
