"""Publisher update dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats publishers use, tried in this order.
DATE_FORMATS = ("MM/dd/yyyy", "M/d/yyyy", "MM-dd-yyyy", "yyyy-MM-dd")


def parse_update_date(col: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """The first format that reads the trimmed text as a real calendar date.

    Impossible dates such as ``2/30/2024``, other text and NULL give NULL.
    """
    trimmed = F.trim(col)
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])
