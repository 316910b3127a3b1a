"""Flattening nested charge documents.

A document is one row per published JSON file.  Items are exploded first
and the exploded items are spread over the cluster by (file, item position)
before the deeper explodes multiply them, so one large document does not
keep all of its codes × charges × payers in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-spread exploded items; adaptive execution sizes the partition count to the data."""
    return df.repartition(*cols)


def explode_items(docs: DataFrame, outer: bool = False, *keep: str) -> DataFrame:
    """One row per document and standard-charge item: item_pos and item, plus ``keep`` columns."""
    gen = F.posexplode_outer if outer else F.posexplode
    items = docs.select("file_path", *keep, gen("standard_charge_information").alias("item_pos", "item"))
    return _spread(items, "file_path", "item_pos")


def flatten_charges(docs: DataFrame, outer: bool = False) -> DataFrame:
    """One row per document × item × code entry × charge entry (any code type).

    With ``outer`` a NULL or empty list gives one row of NULLs instead of none.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    items = explode_items(docs, outer, "hospital_name")
    codes = items.select("*", gen("item.code_information").alias("code_pos", "code_entry"))
    charges = codes.select("*", gen("item.standard_charges").alias("charge_pos", "charge"))
    return charges


def flatten_document_charges(docs: DataFrame, outer: bool = False) -> DataFrame:
    """Items, codes and standard charges of the documents as flat rows."""
    c = flatten_charges(docs, outer)
    return c.select(
        "file_path",
        "hospital_name",
        F.col("item.description").alias("description"),
        F.col("code_entry.code").alias("code"),
        F.col("code_entry.type").alias("code_type"),
        F.col("item.drug_information.unit").alias("drug_unit"),
        F.col("item.drug_information.type").alias("drug_type"),
        F.col("charge.gross_charge").alias("gross_charge"),
        F.col("charge.discounted_cash").alias("discounted_cash"),
        F.col("charge.minimum").alias("minimum"),
        F.col("charge.maximum").alias("maximum"),
        F.col("charge.setting").alias("setting"),
        F.col("charge.billing_class").alias("billing_class"),
        F.col("charge.additional_generic_notes").alias("additional_generic_notes"),
    )


def flatten_payer_rates(docs: DataFrame) -> DataFrame:
    """Every payer rate with the item, code and charge it belongs to."""
    c = flatten_charges(docs).select("*", F.explode("charge.payers_information").alias("payer"))
    return c.select(
        "file_path",
        F.col("item.description").alias("description"),
        F.col("code_entry.code").alias("code"),
        F.col("code_entry.type").alias("code_type"),
        F.col("charge.setting").alias("setting"),
        *[F.col(f"payer.{f}").alias(f) for f in _PAYER_FIELDS],
    )


_PAYER_FIELDS = (
    "payer_name",
    "plan_name",
    "standard_charge_dollar",
    "standard_charge_percentage",
    "standard_charge_algorithm",
    "estimated_amount",
    "methodology",
    "additional_payer_notes",
)


def flatten_modifiers(docs: DataFrame) -> DataFrame:
    """Billing modifiers with each payer-specific treatment."""
    mods = docs.select("file_path", F.explode("modifier_information").alias("m"))
    pay = mods.select("file_path", "m", F.explode("m.modifier_payer_information").alias("p"))
    return pay.select(
        "file_path",
        F.col("m.code").alias("modifier_code"),
        F.col("m.description").alias("modifier_description"),
        F.col("p.payer_name").alias("payer_name"),
        F.col("p.plan_name").alias("plan_name"),
        F.col("p.description").alias("payer_description"),
    )


def flatten_hospital(docs: DataFrame) -> DataFrame:
    """Each location × address pairing of a document with its affirmation, licence and aid policy."""
    loc = docs.select("*", F.explode("hospital_location").alias("location"))
    addr = loc.select("*", F.explode("hospital_address").alias("address"))
    return addr.select(
        "file_path",
        "hospital_name",
        "location",
        "address",
        F.col("affirmation.confirm_affirmation").alias("confirm_affirmation"),
        F.col("license_information.license_number").alias("license_number"),
        F.col("license_information.state").alias("license_state"),
        "financial_aid_policy",
    )


def flatten_document(docs: DataFrame) -> DataFrame:
    """Outer-explode every array into one wide table; sibling arrays multiply.

    Every document gives at least one row.  The row count is the product of
    the sibling list lengths, so this is for inspection; pipelines use the
    section flatteners instead.
    """
    d = docs.select(
        "file_path",
        F.explode_outer("hospital_location").alias("location"),
        "hospital_address",
        "modifier_information",
        "standard_charge_information",
    )
    d = d.select("*", F.explode_outer("hospital_address").alias("address")).drop("hospital_address")
    d = d.select("*", F.explode_outer("modifier_information").alias("m")).drop("modifier_information")
    d = d.select("*", F.explode_outer("m.modifier_payer_information").alias("mp"))
    d = d.select("*", F.posexplode_outer("standard_charge_information").alias("item_pos", "item")).drop(
        "standard_charge_information"
    )
    d = _spread(d, "file_path", "item_pos")
    d = d.select("*", F.explode_outer("item.code_information").alias("code_entry"))
    d = d.select("*", F.explode_outer("item.standard_charges").alias("charge"))
    d = d.select("*", F.explode_outer("charge.payers_information").alias("payer"))
    return d.select(
        "file_path",
        "location",
        "address",
        F.col("m.code").alias("modifier_code"),
        F.col("mp.payer_name").alias("modifier_payer_name"),
        F.col("item.description").alias("description"),
        F.col("code_entry.code").alias("code"),
        F.col("code_entry.type").alias("code_type"),
        F.col("charge.setting").alias("setting"),
        F.col("charge.gross_charge").alias("gross_charge"),
        F.col("payer.payer_name").alias("payer_name"),
        F.col("payer.plan_name").alias("plan_name"),
        F.col("payer.standard_charge_dollar").alias("standard_charge_dollar"),
        F.col("payer.standard_charge_percentage").alias("standard_charge_percentage"),
        F.col("payer.methodology").alias("methodology"),
    )


def combine_sections(docs: DataFrame) -> DataFrame:
    """Charge rows with the payer rates of the very same charge, or NULLs where it has none.

    A charge holds its own rates, so both sections are flattened in one pass. Equal text in two charges or two documents
    never pairs their payers, and no rate leaves its task.
    """
    rows = flatten_charges(docs).select("*", F.explode_outer("charge.payers_information").alias("payer"))
    return rows.select(
        "file_path",
        F.col("item.description").alias("description"),
        F.col("code_entry.code").alias("code"),
        F.col("code_entry.type").alias("code_type"),
        F.col("charge.setting").alias("setting"),
        F.col("charge.gross_charge").alias("gross_charge"),
        F.col("charge.discounted_cash").alias("discounted_cash"),
        *[F.col(f"payer.{f}").alias(f) for f in ("payer_name", "plan_name", "standard_charge_dollar", "standard_charge_percentage", "methodology")],
    )


def cpt_charge_rows(docs: DataFrame, code_type: str = "CPT") -> DataFrame:
    """Canonical charge rows: item × CPT code entry × charge × payer (charges without payers kept once)."""
    items = explode_items(docs, False, "hospital_name", "last_updated_on", "hospital_address")
    codes = items.select("*", F.explode("item.code_information").alias("code_entry")).filter(
        F.col("code_entry.type") == code_type
    )
    charges = codes.select("*", F.explode("item.standard_charges").alias("charge"))
    payers = charges.select("*", F.explode_outer("charge.payers_information").alias("payer"))
    return payers.select(
        "file_path",
        "hospital_name",
        F.try_element_at("hospital_address", F.lit(1)).alias("hospital_location"),
        "last_updated_on",
        F.col("item.description").alias("description"),
        F.col("code_entry.code").alias("cpt_code"),
        F.col("charge.setting").alias("setting"),
        F.col("payer.payer_name").alias("payer_name"),
        F.col("payer.plan_name").alias("plan_name"),
        F.col("charge.gross_charge").alias("standard_charge_gross"),
        F.col("charge.discounted_cash").alias("standard_charge_discounted_cash"),
        F.col("payer.standard_charge_dollar").alias("standard_charge_negotiated_dollar"),
        F.col("payer.standard_charge_percentage").alias("standard_charge_negotiated_percentage"),
        F.col("payer.standard_charge_algorithm").alias("standard_charge_negotiated_algorithm"),
        F.col("payer.estimated_amount").alias("estimated_amount"),
        F.col("payer.methodology").alias("standard_charge_methodology"),
        F.col("charge.minimum").alias("standard_charge_min"),
        F.col("charge.maximum").alias("standard_charge_max"),
    )


def first_address(addresses: Column) -> Column:
    """First element of an address list, NULL when the list is NULL or empty."""
    return F.try_element_at(addresses, F.lit(1))
