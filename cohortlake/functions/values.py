"""Numeric parsing and rounding expressions, and marks that stand for whole rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in lab results: optional sign, digits,
# optional point with digits, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def strip_space(col: Column | str) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_decimal_number(col: Column | str) -> Column:
    """True when the trimmed text is a decimal number; never NULL."""
    return F.coalesce(strip_space(col).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def parse_number(col: Column | str) -> Column:
    """Double value of a text holding a decimal number, else NULL.

    The pattern guard matters: a bare cast would accept forms such as
    ``3.2d`` that are not numbers as written.
    """
    trimmed = strip_space(col)
    return F.when(trimmed.rlike(DECIMAL_NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_decimal(col: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Decimal value of a text, NULL when empty, not numeric or out of range."""
    trimmed = strip_space(col)
    return F.when(trimmed.rlike(DECIMAL_NUMBER_PATTERN),
                  trimmed.try_cast(f"decimal({precision},{scale})"))


def share(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """Ratio rounded to ``places`` decimals, exact halves away from zero.

    NULL when the denominator is zero or NULL.
    """
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def row_marks(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, ``_a`` and ``_b``, that together stand for the values of ``columns``.

    Equal values have equal marks (NULL equals NULL). Among a billion different
    rows, the odds that any two share both marks are below 1 in 10**20.
    """
    return [F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]).alias(name)
            for seed, name in ((1, "_a"), (2, "_b"))]
