"""Layout adapters: published records of each layout -> canonical CPT charge rows.

Each adapter keeps ``file_path`` and stamps rows with their file's hospital
identity from the per-file table.  The per-file table is small (one row per
published file), so the planner broadcasts it and the adapters stay a single
narrow pass over the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeyard.functions import code_in_slot, parse_decimal, slot_of_type
from chargeyard.operators import documents, reshape
from chargeyard.schemas import MEASURES, SILVER

FILE_IDENTITY = ("hospital_name", "hospital_location", "last_updated_on")


def file_identity(source_files: DataFrame) -> DataFrame:
    """``file_path`` with the hospital name, location and update date published in the file."""
    return source_files.select("file_path", *FILE_IDENTITY)


def stamp_source(rows: DataFrame, source_files: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """Add the file's hospital identity; rows of unknown files are dropped.

    ``identity`` (one row per file, keyed by ``file_path``) replaces the
    identity published in ``source_files``, for example one cleaned once per
    file instead of once per row.
    """
    ident = file_identity(source_files) if identity is None else identity
    return rows.join(ident, "file_path", "inner")


def _target(identity: DataFrame | None) -> list[str]:
    extra = [] if identity is None else [c for c in identity.columns if c not in SILVER]
    return [*SILVER, *extra]


def conform(df: DataFrame, columns: Sequence[str] = SILVER, defaults: dict | None = None) -> DataFrame:
    """Select ``columns`` in order, adding NULL (or a default) for missing ones."""
    defaults = defaults or {}
    present = set(df.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c))
        else:
            out.append(F.lit(defaults.get(c)).alias(c))
    return df.select(*out)


def select_code(
    df: DataFrame, code_type: str = "CPT", slots: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    """Keep rows with a slot whose type equals ``code_type`` exactly; add ``cpt_code`` and ``cpt_slot``.

    The lowest qualifying slot wins; its code may be NULL.
    """
    return (
        df.withColumn("cpt_slot", slot_of_type(code_type, slots))
        .filter(F.col("cpt_slot").isNotNull())
        .withColumn("cpt_code", code_in_slot(code_type, slots))
    )


_TEXT_PRICE = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
    "standard_charge_methodology",
    "standard_charge_min",
    "standard_charge_max",
]


def adapt_tall(
    rows: DataFrame, source_files: DataFrame, slots: Sequence[int] = (1, 2, 3, 4), identity: DataFrame | None = None
) -> DataFrame:
    """Tall records -> canonical rows, all text, CPT rows only."""
    picked = select_code(rows, "CPT", slots).select(
        "file_path", "description", "cpt_code", "setting", "payer_name", "plan_name", *_TEXT_PRICE
    )
    return conform(stamp_source(picked, source_files, identity), _target(identity))


def adapt_typed(
    rows: DataFrame, source_files: DataFrame, slots: Sequence[int] = (1, 2, 3), identity: DataFrame | None = None
) -> DataFrame:
    """Typed records -> canonical rows; measures read with their declared double type."""
    picked = select_code(rows, "CPT", slots).select(
        "file_path",
        "description",
        "cpt_code",
        "setting",
        "payer_name",
        "plan_name",
        *[parse_decimal(F.col(c)).alias(c) if c in MEASURES else F.col(c) for c in _TEXT_PRICE],
    )
    return conform(stamp_source(picked, source_files, identity), _target(identity))


def adapt_wide(wide_rows: DataFrame, source_files: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """Wide records -> canonical rows, one per record and payer-plan group, all text."""
    groups = reshape.wide_groups(wide_rows, source_files)
    picked = select_code(groups, "CPT", (1, 2)).select(
        "file_path",
        "description",
        "cpt_code",
        "setting",
        F.col("payer").alias("payer_name"),
        F.col("plan").alias("plan_name"),
        "standard_charge_gross",
        "standard_charge_discounted_cash",
        F.col("negotiated_dollar").alias("standard_charge_negotiated_dollar"),
        F.col("negotiated_percentage").alias("standard_charge_negotiated_percentage"),
        F.col("negotiated_algorithm").alias("standard_charge_negotiated_algorithm"),
        "estimated_amount",
        F.col("methodology").alias("standard_charge_methodology"),
        "standard_charge_min",
        "standard_charge_max",
    )
    return conform(stamp_source(picked, source_files, identity), _target(identity))


def adapt_wide_single_plan(
    wide_rows: DataFrame, source_files: DataFrame, plan: str = "Commercial"
) -> DataFrame:
    """Canonical rows from one chosen plan's columns of each wide file; payer and plan become 'All …'."""
    chosen = reshape.wide_single_plan(wide_rows, source_files, plan)
    picked = select_code(chosen, "CPT", (1, 2)).select(
        "file_path",
        "description",
        "cpt_code",
        "setting",
        F.lit("All Payers").alias("payer_name"),
        F.lit("All Plans").alias("plan_name"),
        "standard_charge_gross",
        "standard_charge_discounted_cash",
        F.col("negotiated_dollar").alias("standard_charge_negotiated_dollar"),
        F.col("negotiated_percentage").alias("standard_charge_negotiated_percentage"),
        F.col("negotiated_algorithm").alias("standard_charge_negotiated_algorithm"),
        "estimated_amount",
        F.col("methodology").alias("standard_charge_methodology"),
        "standard_charge_min",
        "standard_charge_max",
    )
    return conform(stamp_source(picked, source_files))


def adapt_labelled(
    rows: DataFrame, source_files: DataFrame, code_type: str = "CPT", identity: DataFrame | None = None
) -> DataFrame:
    """Labelled records -> canonical rows.

    The publisher's methodology describes how the rate is computed, so it
    feeds the algorithm column; methodology, cash and estimate are unknown
    and stay NULL rather than 0.
    """
    picked = rows.filter(F.col("code_type") == code_type).select(
        "file_path",
        "description",
        F.col("code").alias("cpt_code"),
        "setting",
        "payer_name",
        "plan_name",
        F.col("gross_charge").alias("standard_charge_gross"),
        F.lit(None).cast("double").alias("standard_charge_discounted_cash"),
        F.col("standard_charge").alias("standard_charge_negotiated_dollar"),
        F.col("charge_percent").alias("standard_charge_negotiated_percentage"),
        F.col("methodology").alias("standard_charge_negotiated_algorithm"),
        F.lit(None).cast("double").alias("estimated_amount"),
        F.lit(None).cast("string").alias("standard_charge_methodology"),
        F.col("min_charge").alias("standard_charge_min"),
        F.col("max_charge").alias("standard_charge_max"),
    )
    return conform(stamp_source(picked, source_files, identity), _target(identity))


def document_identity(docs: DataFrame) -> DataFrame:
    """``file_path`` with the hospital identity a document states (first address as location)."""
    return docs.select(
        "file_path",
        "hospital_name",
        documents.first_address(F.col("hospital_address")).alias("hospital_location"),
        "last_updated_on",
    )


def adapt_documents(docs: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """Nested documents -> canonical rows (identity from the document itself, or ``identity``)."""
    rows = documents.cpt_charge_rows(docs)
    if identity is not None:
        # Both sides come from the same files, so their estimated sizes don't tell which is small: the one with a row per file.
        rows = rows.drop(*FILE_IDENTITY).join(F.broadcast(identity), "file_path", "inner")
    return conform(rows, _target(identity))


def type_measures(df: DataFrame) -> DataFrame:
    """Silver typing: text measures read as decimal numbers, numeric ones cast to double."""
    types = dict(df.dtypes)
    return df.select(
        *[
            (parse_decimal(F.col(c)) if types[c] == "string" else F.col(c).cast("double")).alias(c)
            if c in MEASURES
            else F.col(c)
            for c in df.columns
        ]
    )


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns by ``mapping``; others pass through.

    Without a mapping, pipes in published headers become underscores.
    Headers may hold dots, commas and brackets, so the rename is one
    ``toDF`` over the full name list rather than column references.
    """
    if mapping is None:
        names = [c.replace("|", "_") for c in df.columns]
    else:
        names = [mapping.get(c, c) for c in df.columns]
    return df.toDF(*names)


def drop_columns(df: DataFrame, names) -> DataFrame:
    """Drop the named columns; names not present are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def lookup(df: DataFrame, distinct: bool = False, **equals) -> DataFrame:
    """Rows whose columns equal the given values (pushed to the scan as filters)."""
    out = df
    for col, value in equals.items():
        out = out.filter(F.col(col).isNull() if value is None else F.col(col) == F.lit(value))
    return out.distinct() if distinct else out


def require_present(df: DataFrame, cols) -> DataFrame:
    """Rows where every named column (or nested field path) is not NULL."""
    out = df
    for c in cols:
        out = out.filter(F.col(c).isNotNull())
    return out
