"""Nested charge documents read from JSON with the declared schema."""

from __future__ import annotations

import json
import os

from chargeyard.operators import adapters, documents
from chargeyard.sources import read_charge_json

# A made-up price document for the test: two codes x two charges on one item, an item without codes,
# a charge without payers, empty and missing arrays.
DOC = {
    "hospital_name": "Test General",
    "last_updated_on": "2024-05-01",
    "version": "2.0",
    "hospital_location": ["Main Campus"],
    "hospital_address": ["1 Main St, Town, CA 90001", "2 Side St, Town, CA 90002"],
    "financial_aid_policy": "policy",
    "affirmation": {"affirmation": "yes", "confirm_affirmation": True},
    "license_information": {"license_number": "L1", "state": "CA"},
    "modifier_information": [
        {"code": "50", "description": "bilateral", "modifier_payer_information": [
            {"payer_name": "Aetna", "plan_name": "PPO", "description": "150%"}]},
        {"code": "51", "description": "multiple", "modifier_payer_information": []},
    ],
    "standard_charge_information": [
        {
            "description": "MRI knee",
            "code_information": [{"code": "73721", "type": "CPT"}, {"code": "0610", "type": "RC"}],
            "standard_charges": [
                {"gross_charge": 1000.0, "discounted_cash": 800.0, "setting": "outpatient",
                 "payers_information": [
                     {"payer_name": "Aetna", "plan_name": "PPO", "standard_charge_dollar": 700.0},
                     {"payer_name": "Cigna", "plan_name": "HMO", "standard_charge_percentage": 60.0},
                 ]},
                {"gross_charge": 1500.0, "setting": "inpatient", "payers_information": []},
            ],
        },
        {"description": "no codes", "code_information": [], "standard_charges": [{"gross_charge": 5.0}]},
        {"description": "drug", "drug_information": {"unit": "1", "type": "ML"},
         "code_information": [{"code": "J1100", "type": "HCPCS"}]},
    ],
}


def _docs(spark, folder):
    path = os.path.join(folder, "doc.json")
    with open(path, "w") as f:
        json.dump(DOC, f, indent=2)
    return read_charge_json(spark, path).withColumn("file_path", documents.F.lit("doc.json"))


def test_canonical_rows(spark, scratch_dir):
    rows = adapters.adapt_documents(_docs(spark, scratch_dir)).collect()
    got = sorted((r.cpt_code, r.setting, r.payer_name, r.standard_charge_negotiated_dollar) for r in rows)
    assert got == sorted([
        ("73721", "outpatient", "Aetna", 700.0),
        ("73721", "outpatient", "Cigna", None),
        ("73721", "inpatient", None, None),
    ])
    assert {r.hospital_location for r in rows} == {"1 Main St, Town, CA 90001"}


def test_sections_and_whole_document(spark, scratch_dir):
    docs = _docs(spark, scratch_dir)
    assert documents.flatten_document_charges(docs).count() == 4
    assert documents.flatten_document_charges(docs, outer=True).count() == 6
    assert documents.flatten_payer_rates(docs).count() == 4
    assert documents.flatten_modifiers(docs).count() == 1
    assert documents.flatten_hospital(docs).count() == 2
    combined = documents.combine_sections(docs).collect()
    assert len(combined) == 2 * 3
    assert documents.flatten_document(docs).count() >= len(combined)
