"""Content-derived keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text standing in for NULL before hashing, so (a, NULL) and (NULL, a) differ.
NULL_MARKER = "\\N"
SEPARATOR = "||"


def hash_key(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the values joined by ``||``, NULLs as ``\\N``."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def hash_key_long(*cols: Column) -> Column:
    """The first 15 hex digits of :func:`hash_key` as a non-negative 60-bit long."""
    return F.conv(F.substring(hash_key(*cols), 1, 15), 16, 10).cast("long")
