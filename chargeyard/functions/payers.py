"""Payer name standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeyard.functions.text import title_case

# Payer spellings, tested in this order as substrings of the lower-cased name;
# the first one found gives the standard payer.
PAYER_ALIASES = (
    ("blue cross blue shield", "blue cross"),
    ("bcbs", "blue cross"),
    ("aetna health", "aetna"),
    ("united healthcare", "unitedhealth"),
    ("uhc", "unitedhealth"),
    ("cigna health", "cigna"),
    ("kaiser permanente", "kaiser"),
)


def standardize_payer(col: Column, title: bool = True, aliases=PAYER_ALIASES) -> Column:
    """Map a payer spelling to its standard name.

    The trimmed, lower-cased name is tested against ``aliases`` in order; the
    first substring found wins.  NULL becomes ``unknown``; a name matching no
    alias stays as its lower-cased form.  With ``title`` the result is title-cased.
    """
    lowered = F.lower(F.trim(col))
    result = F.when(lowered.isNull(), F.lit("unknown"))
    for needle, standard in aliases:
        result = result.when(lowered.contains(needle), F.lit(standard))
    result = result.otherwise(lowered)
    return title_case(result) if title else result
