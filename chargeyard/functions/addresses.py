"""Hospital address lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeyard.functions.text import title_case

STATE_PATTERN = r"\b([A-Z]{2})\b[ \t]*,?[ \t]*[0-9]{5}(-[0-9]{4})?\z"
ZIP_PATTERN = r"(?<![0-9])([0-9]{5}(-[0-9]{4})?)\z"


def normalize_address(col: Column) -> Column:
    """Semicolons become commas, and each comma with the spaces or tabs around it becomes ', '."""
    commas = F.regexp_replace(col, ";", ",")
    return F.regexp_replace(commas, r"[ \t]*,[ \t]*", ", ")


def _blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def address_street(normalized: Column) -> Column:
    """Text before the first comma (all of it without one), title-cased."""
    return _blank_to_null(title_case(F.substring_index(normalized, ",", 1)))


def address_city(normalized: Column) -> Column:
    """Text between the first and second comma, trimmed and title-cased; NULL without a comma."""
    city = F.trim(F.split(normalized, ",").getItem(1))
    return F.when(normalized.contains(","), _blank_to_null(title_case(city)))


def address_state(normalized: Column) -> Column:
    """A whole two-capital-letter word directly before the ZIP, else NULL."""
    return _blank_to_null(F.regexp_extract(normalized, STATE_PATTERN, 1))


def address_zip(normalized: Column) -> Column:
    """Five digits, optionally a dash and four more, ending the line; else NULL."""
    return _blank_to_null(F.regexp_extract(normalized, ZIP_PATTERN, 1))
