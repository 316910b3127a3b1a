"""Repairs of a star warehouse and the price history, with expected rows worked out by hand on made-up charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from chargeyard.operators.history import load_price_history
from chargeyard.operators.repairs import merge_hospitals, record_sources, withdraw_files
from chargeyard.operators.warehouse import TableStore, load_star, read_star, star_facts_with_keys
from chargeyard.plans.common import STAGE_SCHEMA


def _charges(spark, *rows):
    """Made-up charges: file, hospital, code, negotiated rate, and optionally the file's update date."""
    values = []
    for file, hospital, code, rate, *updated in rows:
        given = {
            "file_path": file, "hospital_name": hospital, "cpt_code": code, "description": "d", "payer_name": "x", "plan_name": None, "setting": "both",
            "standard_charge_negotiated_dollar": rate, "last_updated_on": updated[0] if updated else None,
        }
        values.append(tuple(given.get(f.name) for f in STAGE_SCHEMA.fields))
    return spark.createDataFrame(values, STAGE_SCHEMA)


def _facts(star):
    rows = star_facts_with_keys(star).select("charge_id", "hospital_name", "cpt_code", "standard_charge_negotiated_dollar").collect()
    return sorted(map(tuple, rows))


def test_spellings_merge_and_files_are_withdrawn(spark, scratch_dir):
    store, merged, reduced = (TableStore(spark, f"{scratch_dir}/{name}") for name in ("star", "merged", "reduced"))
    rows = _charges(spark, ("f1", "A B", "1", 1.0), ("f2", "A-b", "1", 1.0), ("f2", "A-b", "1", 2.0), ("f3", "C", "1", 1.0), ("f3", None, "1", 1.0), ("f3", "--", "1", 1.0))
    load_star(rows, store)
    record_sources(rows, store)
    assert [fact[1:] for fact in _facts(read_star(store))] == [
        (None, "1", 1.0), ("--", "1", 1.0), ("A B", "1", 1.0), ("A-b", "1", 1.0), ("A-b", "1", 2.0), ("C", "1", 1.0)
    ]
    found = _facts(merge_hospitals(store, merged))
    assert found == [(1, None, "1", 1.0), (2, "--", "1", 1.0), (3, "A B", "1", 1.0), (5, "A B", "1", 2.0), (6, "C", "1", 1.0)]
    assert [tuple(row) for row in merged.read("merged_hospital").collect()] == [(4, 3)]

    # The first price of A B is now supplied by both files, the second by f2 alone.
    files = spark.createDataFrame([("f2",), ("unknown",)], "file_path string")
    assert _facts(withdraw_files(merged, files, reduced)) == [fact for fact in found if fact[0] != 5]
    again = rows.where("file_path = 'f2'").withColumn("hospital_name", F.lit("A B"))
    assert [fact[1:] for fact in _facts(load_star(again, reduced))][-1] == ("A B", "1", 2.0)


def test_price_history_in_any_order(spark, scratch_dir):
    files = [
        [("f1", "A", "1", 5.0, "2024-01-01"), ("f1", "A", "1", 7.0, "2024-01-01"), ("f1", "A", "2", None, "2024-01-01")],
        [("f2", "A", "1", 5.0, "2024-02-01")],
        [("f3", "A", "1", 6.0, "2024-03-01"), ("f3", "A", "2", None, "2024-03-01"), ("g", None, "1", 1.0)],
    ]
    expected = {
        ("A", "1", "f1", date(2024, 1, 1), date(2024, 3, 1), False, 5.0, 2), ("A", "1", "f3", date(2024, 3, 1), None, True, 6.0, 1),
        ("A", "2", "f1", date(2024, 1, 1), date(2024, 2, 1), False, None, 1), ("A", "2", "f3", date(2024, 3, 1), None, True, None, 1),
        (None, "1", "g", None, None, True, 1.0, 1),
    }
    for name, order in (("late", (2, 0, 1, 1)), ("once", (None,))):
        store = TableStore(spark, f"{scratch_dir}/{name}")
        for i in order:
            batch = files[i] if i is not None else [row for file in files for row in file]
            history = load_price_history(_charges(spark, *batch).withColumn("received_at", F.lit(None).cast("timestamp")), store)
        columns = ("hospital_name", "cpt_code", "first_file", "valid_from", "valid_to", "is_current", "rate", "n_files")
        assert {tuple(row) for row in history.select(*columns).collect()} == expected and history.count() == len(expected)
