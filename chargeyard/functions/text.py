"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(col: Column) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    ``initcap`` splits on spaces only, so underscores and punctuation stay
    inside a word (``ST._XYZ`` becomes ``St._xyz``).
    """
    return F.initcap(col)


def match_form(col: Column) -> Column:
    """A hospital name as compared across files and lists: lower case, words joined by one space."""
    return F.trim(F.regexp_replace(F.lower(col), r"[^a-z0-9]+", " "))


def safe_name(col: Column) -> Column:
    """Turn a published header into a column name made of ``[a-z0-9_]``.

    Pipes become underscores, every run of other characters becomes a single
    underscore, and underscores at either end are dropped.
    """
    lowered = F.lower(F.regexp_replace(col, r"\|", "_"))
    collapsed = F.regexp_replace(lowered, r"[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")
