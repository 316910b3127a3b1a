"""Reading published money text as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_text(col: Column) -> Column:
    """True when the text, without surrounding spaces, is a decimal number.

    NULL input gives NULL.  ``$1,234.50``, ``N/A``, empty text, ``NaN`` and
    ``1d`` are not decimal numbers even though a plain cast accepts some of them.
    """
    return F.trim(col).rlike(DECIMAL_PATTERN)


def parse_decimal(col: Column) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
