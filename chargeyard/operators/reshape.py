"""Reshaping wide-layout records.

A wide file has base columns and then one column group per payer and plan,
named inside the header (``standard_charge|<payer>|<plan>|negotiated_dollar``,
``estimated_amount|<payer>|<plan>`` ...).  Records carry their cells as an
array aligned with the file's header.

Each header is parsed once per file, on the small per-file table, into a
plan of cell positions: base columns by name and, per payer-plan group, the
position of each rate attribute.  Records are then joined to their file's
plan and reshaped with ``inline`` over that plan, so the whole reshape is
one narrow pass over the records with no shuffle and no pivot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header prefixes of payer-specific columns.
PAYER_PREFIXES = ("standard_charge|", "estimated_amount|", "additional_payer_notes|")
# Charge columns that share the standard_charge| prefix but are not payer columns.
BASE_CHARGE_HEADERS = (
    "standard_charge|gross",
    "standard_charge|discounted_cash",
    "standard_charge|min",
    "standard_charge|max",
)
# Rate attributes of a payer-plan group, as named in the header.
ATTRIBUTES = (
    "negotiated_dollar",
    "negotiated_percentage",
    "negotiated_algorithm",
    "methodology",
    "estimated_amount",
    "additional_payer_notes",
)
# Base cells of a wide record: published header -> column name.
BASE_COLUMNS = (
    ("description", "description"),
    ("code|1", "code_1"),
    ("code|1|type", "code_1_type"),
    ("code|2", "code_2"),
    ("code|2|type", "code_2_type"),
    ("setting", "setting"),
    ("standard_charge|gross", "standard_charge_gross"),
    ("standard_charge|discounted_cash", "standard_charge_discounted_cash"),
    ("standard_charge|min", "standard_charge_min"),
    ("standard_charge|max", "standard_charge_max"),
    ("additional_generic_notes", "additional_generic_notes"),
)


def _is_payer_column(h: Column, parts: Column) -> Column:
    prefixed = F.lit(False)
    for p in PAYER_PREFIXES:
        prefixed = prefixed | h.startswith(p)
    return prefixed & (F.size(parts) >= 3) & ~h.isin(*BASE_CHARGE_HEADERS)


def payer_columns(header: Column) -> Column:
    """Array of the header's payer columns in order: pos (1-based), header, charge_type, payer, plan, attribute."""
    indexed = F.transform(
        header,
        lambda h, i: F.struct(
            (i + 1).alias("pos"), h.alias("header"), F.split(h, r"\|", -1).alias("parts")
        ),
    )
    chosen = F.filter(indexed, lambda x: F.coalesce(_is_payer_column(x["header"], x["parts"]), F.lit(False)))
    return F.transform(
        chosen,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            x["header"].alias("header"),
            x["parts"].getItem(0).alias("charge_type"),
            x["parts"].getItem(1).alias("payer"),
            x["parts"].getItem(2).alias("plan"),
            F.when(F.size(x["parts"]) == 3, x["parts"].getItem(0))
            .otherwise(x["parts"].getItem(3))
            .alias("attribute"),
        ),
    )


def _header_pos(header: Column, name: str) -> Column:
    return F.nullif(F.array_position(header, F.lit(name)), F.lit(0)).cast("int")


def payer_groups(header: Column) -> Column:
    """The header's payer-plan groups in order, each with the position of every rate attribute (NULL if absent)."""
    columns = payer_columns(header)
    groups = F.array_distinct(F.transform(columns, lambda x: F.struct(x["payer"].alias("payer"), x["plan"].alias("plan"))))

    def attr_pos(g: Column, attr: str) -> Column:
        match = F.filter(columns, lambda x: (x["payer"] == g["payer"]) & (x["plan"] == g["plan"]) & (x["attribute"] == attr))
        return F.try_element_at(match, F.lit(1))["pos"]

    return F.transform(
        groups,
        lambda g: F.struct(g["payer"].alias("payer"), g["plan"].alias("plan"), *[attr_pos(g, a).alias(f"{a}_pos") for a in ATTRIBUTES]),
    )


def header_plan(source_files: DataFrame) -> DataFrame:
    """Per wide file: base cell positions and its payer-plan groups with attribute positions.

    Runs on the per-file table only; the result has one row per file.
    """
    wide = source_files.filter(F.col("layout") == "wide").filter(F.col("header").isNotNull())
    return wide.select(
        "file_path",
        "header",
        payer_columns(F.col("header")).alias("payer_cols"),
        payer_groups(F.col("header")).alias("groups"),
        *[_header_pos(F.col("header"), h).alias(f"{c}_pos") for h, c in BASE_COLUMNS],
    )


def cell(cells: Column, pos: Column) -> Column:
    """The cell at 1-based ``pos``; empty cells and missing positions give NULL."""
    value = F.try_element_at(cells, pos)
    return F.when(value != "", value)


def _records_with_plan(wide_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    plan = header_plan(source_files)
    # One row per wide file: the planner broadcasts it by its estimated size.
    return wide_rows.select("file_path", "cells").join(plan, "file_path")


def _base_cells(prefix: str = "") -> list[Column]:
    return [cell(F.col("cells"), F.col(f"{c}_pos")).alias(f"{prefix}{c}") for _, c in BASE_COLUMNS]


def melt_payer_columns(wide_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """One row per record and payer column: file_path, description, payer_col, value (NULLs kept)."""
    joined = _records_with_plan(wide_rows, source_files)
    return joined.select(
        "file_path",
        cell(F.col("cells"), F.col("description_pos")).alias("description"),
        F.inline(
            F.transform(
                F.col("payer_cols"),
                lambda x: F.struct(
                    x["header"].alias("payer_col"), cell(F.col("cells"), x["pos"]).alias("value")
                ),
            )
        ),
    )


def split_payer_headers(source_files: DataFrame) -> DataFrame:
    """Distinct payer headers of wide files split into charge type, payer, plan and attribute."""
    wide = source_files.filter(F.col("layout") == "wide").filter(F.col("header").isNotNull())
    return (
        wide.select(F.inline(payer_columns(F.col("header"))))
        .select("header", "charge_type", "payer", "plan", "attribute")
        .dropDuplicates(["header"])
    )


def _group_struct(g: Column) -> Column:
    return F.struct(
        g["payer"].alias("payer"),
        g["plan"].alias("plan"),
        *[cell(F.col("cells"), g[f"{a}_pos"]).alias(a) for a in ATTRIBUTES],
    )


def pivot_payer_attributes(wide_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """One row per record and payer-plan group with one column per rate attribute."""
    joined = _records_with_plan(wide_rows, source_files)
    return joined.select(
        "file_path",
        cell(F.col("cells"), F.col("description_pos")).alias("description"),
        F.inline(F.transform(F.col("groups"), _group_struct)),
    )


def wide_to_tall(wide_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Every wide record as tall records, one per payer-plan group, with all base cells.

    A file without payer columns gives one row per record with NULL payer,
    plan and attributes.
    """
    joined = _records_with_plan(wide_rows, source_files)
    return joined.select(
        "file_path",
        *_base_cells(),
        F.inline_outer(F.transform(F.col("groups"), _group_struct)),
    ).select(
        "file_path",
        *[c for _, c in BASE_COLUMNS],
        "payer",
        "plan",
        *ATTRIBUTES,
    )


def choose_plan_group(groups: Column, plan: str) -> Column:
    """First group whose plan, without surrounding brackets and spaces, equals ``plan`` ignoring case."""
    wanted = plan.lower()
    match = F.filter(
        groups,
        lambda g: F.lower(F.regexp_replace(g["plan"], r"^[\[\] ]+|[\[\] ]+$", "")) == F.lit(wanted),
    )
    return F.try_element_at(match, F.lit(1))


def wide_single_plan(wide_rows: DataFrame, source_files: DataFrame, plan: str = "Commercial") -> DataFrame:
    """Each record with the cells of one chosen plan group (files without it give no rows)."""
    joined = _records_with_plan(wide_rows, source_files)
    chosen = joined.withColumn("_g", choose_plan_group(F.col("groups"), plan)).filter(F.col("_g").isNotNull())
    return chosen.select(
        "file_path",
        *_base_cells(),
        F.col("_g")["payer"].alias("payer"),
        F.col("_g")["plan"].alias("plan"),
        *[cell(F.col("cells"), F.col("_g")[f"{a}_pos"]).alias(a) for a in ATTRIBUTES],
    )


def wide_groups(wide_rows: DataFrame, source_files: DataFrame) -> DataFrame:
    """Records × payer-plan groups of their file (files without groups give no rows), base cells kept."""
    joined = _records_with_plan(wide_rows, source_files)
    return joined.select(
        "file_path",
        *_base_cells(),
        F.inline(F.transform(F.col("groups"), _group_struct)),
    )
