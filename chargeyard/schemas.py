"""Column lists and schemas shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven price measures of a canonical charge row, in canonical order.
MEASURES = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "estimated_amount",
    "standard_charge_min",
    "standard_charge_max",
]

# The nine price columns (measures plus algorithm and methodology), in canonical order.
PRICE_COLUMNS = [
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

# Canonical charge row: identity, item, payer and the nine price columns.
CANONICAL = [
    "hospital_name",
    "hospital_location",
    "last_updated_on",
    "description",
    "cpt_code",
    "setting",
    "payer_name",
    "plan_name",
    *PRICE_COLUMNS,
]

# Silver rows keep the file they came from in front of the canonical columns.
SILVER = ["file_path", *CANONICAL]

ADDRESS_PARTS = ["hospital_street", "hospital_city", "hospital_state", "hospital_zip"]


def silver_schema(text_measures: bool = False) -> T.StructType:
    """Schema of silver rows; measures are doubles unless ``text_measures``."""
    measure_type = T.StringType() if text_measures else T.DoubleType()
    return T.StructType(
        [T.StructField(c, measure_type if c in MEASURES else T.StringType()) for c in SILVER]
    )


# Published header of the tall layout, in file order.
TALL_HEADER = [
    "description",
    "code|1", "code|1|type",
    "code|2", "code|2|type",
    "code|3", "code|3|type",
    "code|4", "code|4|type",
    "setting",
    "drug_unit_of_measurement", "drug_type_of_measurement",
    "standard_charge|gross", "standard_charge|discounted_cash",
    "payer_name", "plan_name", "modifiers",
    "standard_charge|negotiated_dollar", "standard_charge|negotiated_percentage",
    "standard_charge|negotiated_algorithm", "estimated_amount",
    "standard_charge|methodology", "standard_charge|min", "standard_charge|max",
    "additional_generic_notes",
]

# Published header of the typed layout (already underscore names), in file order.
TYPED_HEADER = [
    "description",
    "code_1", "code_1_type",
    "code_2", "code_2_type",
    "code_3", "code_3_type",
    "modifiers", "setting",
    "drug_unit_of_measurement", "drug_type_of_measurement",
    "standard_charge_gross", "standard_charge_discounted_cash",
    "payer_name", "plan_name",
    "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm", "estimated_amount",
    "standard_charge_methodology", "standard_charge_min", "standard_charge_max",
]

# Tall-layout measure columns: (published header, row-table column, canonical name).
TALL_MEASURES = [
    ("standard_charge|gross", "standard_charge_gross", "standard_charge_gross"),
    ("standard_charge|discounted_cash", "standard_charge_discounted_cash", "standard_charge_discounted_cash"),
    ("standard_charge|negotiated_dollar", "standard_charge_negotiated_dollar", "standard_charge_negotiated_dollar"),
    ("standard_charge|negotiated_percentage", "standard_charge_negotiated_percentage", "standard_charge_negotiated_percentage"),
    ("estimated_amount", "estimated_amount", "estimated_amount"),
    ("standard_charge|min", "standard_charge_min", "standard_charge_min"),
    ("standard_charge|max", "standard_charge_max", "standard_charge_max"),
]

# Declared schema of a nested charge document.
_PAYER = T.StructType([
    T.StructField("payer_name", T.StringType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("standard_charge_dollar", T.DoubleType()),
    T.StructField("standard_charge_percentage", T.DoubleType()),
    T.StructField("standard_charge_algorithm", T.StringType()),
    T.StructField("estimated_amount", T.DoubleType()),
    T.StructField("methodology", T.StringType()),
    T.StructField("additional_payer_notes", T.StringType()),
])
_CHARGE = T.StructType([
    T.StructField("gross_charge", T.DoubleType()),
    T.StructField("discounted_cash", T.DoubleType()),
    T.StructField("minimum", T.DoubleType()),
    T.StructField("maximum", T.DoubleType()),
    T.StructField("setting", T.StringType()),
    T.StructField("billing_class", T.StringType()),
    T.StructField("additional_generic_notes", T.StringType()),
    T.StructField("modifiers", T.StringType()),
    T.StructField("payers_information", T.ArrayType(_PAYER)),
])
_ITEM = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("drug_information", T.StructType([
        T.StructField("unit", T.StringType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("code_information", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("type", T.StringType()),
    ]))),
    T.StructField("standard_charges", T.ArrayType(_CHARGE)),
])
_MODIFIER = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("modifier_payer_information", T.ArrayType(T.StructType([
        T.StructField("payer_name", T.StringType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
])
DOCUMENT = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("last_updated_on", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("hospital_location", T.ArrayType(T.StringType())),
    T.StructField("hospital_address", T.ArrayType(T.StringType())),
    T.StructField("financial_aid_policy", T.StringType()),
    T.StructField("affirmation", T.StructType([
        T.StructField("affirmation", T.StringType()),
        T.StructField("confirm_affirmation", T.BooleanType()),
    ])),
    T.StructField("license_information", T.StructType([
        T.StructField("license_number", T.StringType()),
        T.StructField("state", T.StringType()),
    ])),
    T.StructField("modifier_information", T.ArrayType(_MODIFIER)),
    T.StructField("standard_charge_information", T.ArrayType(_ITEM)),
])

# Layout name -> row table holding its records.
LAYOUT_TABLES = {
    "tall": "tall_charge_rows",
    "typed": "typed_charge_rows",
    "wide": "wide_charge_rows",
    "labelled": "labelled_charge_rows",
    "json": "charge_documents",
}
