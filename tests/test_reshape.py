"""Wide-record reshaping on a hand-made file with awkward payer headers."""

from __future__ import annotations

import datetime as dt

from chargeyard.operators import adapters, reshape

# A made-up wide file: bracketed payer and plan names with commas and dots, three-part headers.
HEADER = [
    "description", "code|1", "code|1|type", "code|2", "code|2|type", "setting",
    "drug_unit_of_measurement", "drug_type_of_measurement", "standard_charge|gross",
    "standard_charge|discounted_cash", "modifiers",
    "standard_charge|[Acme, Inc.]|[Commercial]|negotiated_dollar",
    "standard_charge|[Acme, Inc.]|[Commercial]|negotiated_percentage",
    "standard_charge|[Acme, Inc.]|[Commercial]|negotiated_algorithm",
    "estimated_amount|[Acme, Inc.]|[Commercial]",
    "standard_charge|[Acme, Inc.]|[Commercial]|methodology",
    "additional_payer_notes|[Acme, Inc.]|[Commercial]",
    "standard_charge|B.C. Health|PPO|negotiated_dollar",
    "estimated_amount|B.C. Health|PPO",
    "standard_charge|min", "standard_charge|max", "additional_generic_notes",
]


def _inputs(spark):
    sf = spark.createDataFrame(
        [(1, "w.csv", "wide", dt.datetime(2024, 1, 1), "Test General", "1/2/2024", "1", "1 Main St", HEADER),
         (2, "t.csv", "tall", dt.datetime(2024, 1, 1), "Other", "1/2/2024", "1", "2 Main St", ["description"])],
        "file_id long, file_path string, layout string, received_at timestamp, hospital_name string, "
        "last_updated_on string, version string, hospital_location string, header array<string>",
    )
    cells = ["MRI", "30001", "CDM", "73721", "CPT", "outpatient", None, None, "100", "80", None,
             "70", "", None, "65", "fee schedule", None, None, "50", "10", "200", "note"]
    rows = spark.createDataFrame([("w.csv", cells), ("w.csv", cells)], "file_path string, cells array<string>")
    return sf, rows


def test_headers_split(spark):
    sf, _ = _inputs(spark)
    got = {r.header: (r.charge_type, r.payer, r.plan, r.attribute) for r in reshape.split_payer_headers(sf).collect()}
    assert got["estimated_amount|[Acme, Inc.]|[Commercial]"] == (
        "estimated_amount", "[Acme, Inc.]", "[Commercial]", "estimated_amount"
    )
    assert got["standard_charge|B.C. Health|PPO|negotiated_dollar"] == (
        "standard_charge", "B.C. Health", "PPO", "negotiated_dollar"
    )
    assert "standard_charge|gross" not in got and len(got) == 8


def test_melt_keeps_empty_cells_as_null(spark):
    sf, rows = _inputs(spark)
    melted = reshape.melt_payer_columns(rows, sf).collect()
    assert len(melted) == 2 * 8
    values = {r.payer_col: r.value for r in melted}
    assert values["standard_charge|[Acme, Inc.]|[Commercial]|negotiated_percentage"] is None
    assert "None" not in {r.value for r in melted}


def test_wide_to_tall_and_canonical(spark):
    sf, rows = _inputs(spark)
    tall = reshape.wide_to_tall(rows, sf).collect()
    assert len(tall) == 4
    acme = [r for r in tall if r.payer == "[Acme, Inc.]"][0]
    assert (acme.negotiated_dollar, acme.estimated_amount, acme.methodology) == ("70", "65", "fee schedule")
    bc = [r for r in tall if r.payer == "B.C. Health"][0]
    assert (bc.negotiated_dollar, bc.estimated_amount, bc.negotiated_percentage) == (None, "50", None)
    canonical = adapters.adapt_wide(rows, sf).collect()
    assert {r.cpt_code for r in canonical} == {"73721"} and len(canonical) == 4
    single = adapters.adapt_wide_single_plan(rows, sf, "commercial").collect()
    assert len(single) == 2 and {r.payer_name for r in single} == {"All Payers"}
    assert {r.standard_charge_negotiated_dollar for r in single} == {"70"}
