"""Strict token rules for raw text input.

Spark's casts are lenient (they trim, accept ``inf`` and ``NaN``); these
predicates say exactly which tokens count as ids and numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id: optional sign and decimal digits. ``\z`` is the very end; ``$`` would also accept a final line end.
INT_TOKEN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def is_int32(token: Column) -> Column:
    """Token is a signed decimal integer within the 32-bit signed range."""
    return token.rlike(INT_TOKEN) & token.try_cast("int").isNotNull()


def is_finite_decimal(token: Column) -> Column:
    """Token is a decimal number whose double value is finite (``1e999`` is not)."""
    value = token.try_cast("double")
    return token.rlike(DECIMAL_TOKEN) & value.isNotNull() & (F.abs(value) != F.lit(_INF))


def strip_trailing(line: Column, chars: str) -> Column:
    """Remove any run of the given characters at the end of the line."""
    return F.rtrim(line, F.lit(chars))


def trim_spaces(token: Column) -> Column:
    """Remove leading and trailing spaces (only spaces, not tabs)."""
    return F.trim(token)
