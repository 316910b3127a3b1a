"""Cleaning and standardising charge rows.

Every operator here is a projection (one ``select``), except the final
de-duplication, which is one hash aggregate over all columns with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.functions import (
    address_city,
    address_state,
    address_street,
    address_zip,
    normalize_address,
    parse_decimal,
    parse_update_date,
    standardize_payer,
    title_case,
)
from chargeyard.schemas import MEASURES


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _numeric_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _replace(df: DataFrame, exprs: Mapping[str, F.Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def drop_exact_duplicates(df: DataFrame, together: Iterable[str] = ()) -> DataFrame:
    """One row per distinct record; NULLs compare equal.

    Records equal in the columns ``together`` end up in one partition, side by side as they came. Later shuffles and files
    of them are much smaller then, as neighbours share most of their text.
    """
    together = list(together)
    return (df.repartition(*together) if together else df).distinct()


def trim_strings(df: DataFrame, lower: bool = False) -> DataFrame:
    """Trim spaces from every text column; optionally lower-case it too."""
    exprs = {}
    for c in _string_cols(df):
        e = F.trim(F.col(c))
        exprs[c] = F.lower(e) if lower else e
    return _replace(df, exprs)


def title_case_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Title-case the named columns."""
    return _replace(df, {c: title_case(F.col(c)) for c in cols})


def cast_measures(df: DataFrame, cols: Iterable[str] = MEASURES) -> DataFrame:
    """Read whichever of ``cols`` exist as doubles; text that is not a decimal number is NULL."""
    types = dict(df.dtypes)
    exprs = {}
    for c in cols:
        if c in types:
            exprs[c] = parse_decimal(F.col(c)) if types[c] == "string" else F.col(c).cast("double")
    return _replace(df, exprs)


def normalize_date(df: DataFrame, col: str, as_text: bool = False) -> DataFrame:
    """Parse ``col`` with the publishers' date formats; keep a date or ``yyyy-MM-dd`` text."""
    parsed = parse_update_date(F.col(col))
    return _replace(df, {col: F.date_format(parsed, "yyyy-MM-dd") if as_text else parsed})


def standardize_payers(df: DataFrame, col: str = "payer_name", title: bool = True) -> DataFrame:
    """Replace ``col`` by its standard payer name."""
    return _replace(df, {col: standardize_payer(F.col(col), title=title)})


def normalize_addresses(df: DataFrame, col: str = "hospital_location") -> DataFrame:
    """Give address lines one separator style: ', '."""
    return _replace(df, {col: normalize_address(F.col(col))})


def split_address(df: DataFrame, col: str = "hospital_location", normalize: bool = True) -> DataFrame:
    """Add street, city, state and ZIP taken from the normalised address line."""
    n = normalize_address(F.col(col))
    out = df.select(
        "*",
        address_street(n).alias("hospital_street"),
        address_city(n).alias("hospital_city"),
        address_state(n).alias("hospital_state"),
        address_zip(n).alias("hospital_zip"),
    )
    return normalize_addresses(out, col) if normalize else out


def fill_nulls_by_type(df: DataFrame, text: str = "NA", number=0) -> DataFrame:
    """NULL text becomes ``text`` and NULL numbers become ``number``."""
    exprs = {c: F.coalesce(F.col(c), F.lit(text)) for c in _string_cols(df)}
    for c in _numeric_cols(df):
        exprs[c] = F.coalesce(F.col(c), F.lit(number).cast(dict(df.dtypes)[c]))
    return _replace(df, exprs)


PLACEHOLDERS = {"payer_name": "Unknown", "plan_name": "Unknown", "standard_charge_methodology": "Not Provided"}


def fill_placeholders(df: DataFrame, values: Mapping[str, str] = PLACEHOLDERS) -> DataFrame:
    """Put readable placeholders into NULLs of the named columns; empty text stays."""
    return _replace(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if c in df.columns})


def null_negatives(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Negative values become NULL; zero, positives and NULL stay."""
    return _replace(df, {c: F.when(~(F.col(c) < 0), F.col(c)) for c in cols if c in df.columns})


def stamp_ingestion(df: DataFrame, at: datetime, col: str = "ingested_on") -> DataFrame:
    """Add the ingestion time ``at``, passed in so reruns repeat; the clock is never read."""
    return df.withColumn(col, F.lit(at).cast("timestamp"))


def double_text(col: F.Column) -> F.Column:
    """A double as the shortest text that reads back to it.

    Magnitudes of 10^7 or more, or below 10^-3, use scientific form
    (``1.0E7``, ``1.0E-4``); others plain decimals with at least one digit
    after the point (``1500.0``).
    """
    small = (col != 0) & (F.abs(col) < 1e-3)
    return F.when(small, F.format_string("%s", col)).otherwise(col.cast("string"))


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to text so tables with drifting types stack together."""
    types = dict(df.dtypes)
    return df.select(
        *[(double_text(F.col(c)) if types[c] in ("double", "float") else F.col(c).cast("string")).alias(c) for c in df.columns]
    )


def clean_current(df: DataFrame) -> DataFrame:
    """The current stage cleaning of silver rows.

    Text trimmed; hospital title-cased; update date as ``yyyy-MM-dd`` text;
    payers standardised and title-cased; street, city, state and ZIP split
    from the address, which keeps its normalised form; duplicates removed
    last so copies differing only in padding or date format collapse.
    """
    t = trim_strings(df)
    t = title_case_columns(t, ["hospital_name"])
    t = normalize_date(t, "last_updated_on", as_text=True)
    t = standardize_payers(t, "payer_name", title=True)
    t = split_address(t, "hospital_location")
    return drop_exact_duplicates(t)


def clean_filled(df: DataFrame) -> DataFrame:
    """The older profile: trimmed, lower-case standard payers, NULLs filled with 'NA' or 0."""
    t = trim_strings(df)
    t = standardize_payers(t, "payer_name", title=False)
    t = fill_nulls_by_type(t, "NA", 0)
    return drop_exact_duplicates(t)


def clean_guarded(df: DataFrame) -> DataFrame:
    """The guarded profile: trimmed, ISO dates as dates, negatives removed, placeholders filled."""
    t = trim_strings(df)
    t = _replace(t, {"last_updated_on": F.try_to_date(F.col("last_updated_on"), "yyyy-MM-dd")})
    t = null_negatives(t, MEASURES)
    t = fill_placeholders(t, PLACEHOLDERS)
    return drop_exact_duplicates(t)


IDENTITY = ("hospital_name", "hospital_location", "last_updated_on")


def clean_identity(identity: DataFrame) -> DataFrame:
    """The current profile applied to per-file hospital identity.

    ``identity`` has one row per file: ``file_path`` (kept as is, it is the
    join key) and the hospital name, location and update date.  Cleaning
    these once per file instead of once per charge row keeps the regular
    expressions and date parsing off the large table.
    """
    t = _replace(identity, {c: F.trim(F.col(c)) for c in IDENTITY})
    t = title_case_columns(t, ["hospital_name"])
    t = normalize_date(t, "last_updated_on", as_text=True)
    return split_address(t, "hospital_location")


def clean_current_rows(df: DataFrame) -> DataFrame:
    """The current profile for rows whose identity columns were cleaned by :func:`clean_identity`."""
    done = set(IDENTITY) | {"hospital_street", "hospital_city", "hospital_state", "hospital_zip"}
    t = _replace(df, {c: F.trim(F.col(c)) for c in _string_cols(df) if c not in done})
    t = standardize_payers(t, "payer_name", title=True)
    return drop_exact_duplicates(t, ["file_path", "cpt_code", "description"])


PROFILES = {"current": clean_current, "filled": clean_filled, "guarded": clean_guarded}


def clean_charges(df: DataFrame, profile: str = "current") -> DataFrame:
    """Clean silver rows with one of the profiles ``current``, ``filled`` or ``guarded``."""
    return PROFILES[profile](df)
