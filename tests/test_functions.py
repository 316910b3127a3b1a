"""Column functions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargeyard.functions import (
    address_city,
    address_state,
    address_street,
    address_zip,
    hash_key,
    hash_key_long,
    normalize_address,
    parse_decimal,
    parse_update_date,
    safe_name,
    standardize_payer,
    title_case,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_update_dates(spark):
    got = _one_col(
        spark,
        ["6/25/2024", "02/07/2025", "11-25-2024", "2024-12-03", "2/30/2024", "TBD", None, " 3/4/2024 ", "1-5-2024"],
        parse_update_date,
    )
    assert got == [
        dt.date(2024, 6, 25), dt.date(2025, 2, 7), dt.date(2024, 11, 25), dt.date(2024, 12, 3),
        None, None, None, dt.date(2024, 3, 4), None,
    ]


def test_prices(spark):
    got = _one_col(spark, ["1234.5", " 1234.50 ", "$1,234.50", "N/A", "", "0", "-12", "1e3", "NaN", "1d", None], parse_decimal)
    assert got == [1234.5, 1234.5, None, None, None, 0.0, -12.0, 1000.0, None, None, None]


def test_payers(spark):
    names = [
        "Blue Cross Blue Shield of X", "BCBS PPO", "Aetna Health Inc", "United Healthcare", "UHC Choice",
        "Cigna Health", "Kaiser Permanente", "UnitedHealthcare", None, "  Other Plan  ", "bcbs and uhc",
    ]
    got = _one_col(spark, names, lambda c: standardize_payer(c, title=False))
    assert got == [
        "blue cross", "blue cross", "aetna", "unitedhealth", "unitedhealth", "cigna", "kaiser",
        "unitedhealthcare", "unknown", "other plan", "blue cross",
    ]
    assert _one_col(spark, ["uhc", None], standardize_payer) == ["Unitedhealth", "Unknown"]


def test_title_case(spark):
    assert _one_col(spark, ["ST._XYZ medical", "AB_CD  ef", None], title_case) == ["St._xyz Medical", "Ab_cd  Ef", None]


def test_addresses(spark):
    lines = [
        "12 Oak St,Springfield,CA 90001",
        "12 Oak St, Springfield, CA, 90001",
        "12 Oak St; Springfield; CA 90001",
        "12 Oak St, Springfield, NV\t90001-1234",
        "12 Oak St, Springfield, California 90001",
        "12 Oak St Springfield CA 90001",
    ]
    norm = _one_col(spark, lines, normalize_address)
    assert norm[0] == "12 Oak St, Springfield, CA 90001"
    assert norm[2] == "12 Oak St, Springfield, CA 90001"
    assert _one_col(spark, norm, normalize_address) == norm
    assert _one_col(spark, norm, address_street) == ["12 Oak St"] * 5 + ["12 Oak St Springfield Ca 90001"]
    assert _one_col(spark, norm, address_city) == ["Springfield"] * 5 + [None]
    assert _one_col(spark, norm, address_state) == ["CA", "CA", "CA", "NV", None, "CA"]
    assert _one_col(spark, norm, address_zip) == ["90001", "90001", "90001", "90001-1234", "90001", "90001"]


def test_safe_names(spark):
    got = _one_col(
        spark,
        ["code|1|type", "Charge %", "standard_charge|[Acme, Inc.]|[PPO]|negotiated_dollar"],
        safe_name,
    )
    assert got == ["code_1_type", "charge", "standard_charge_acme_inc_ppo_negotiated_dollar"]


def test_hash_keys_tell_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    hexes = [r[0] for r in df.select(hash_key(F.col("x"), F.col("y"))).collect()]
    assert hexes[0] != hexes[1] and all(len(h) == 64 for h in hexes)
    longs = [r[0] for r in df.select(hash_key_long(F.col("x"), F.col("y"))).collect()]
    assert all(0 <= v < 2**60 for v in longs)
    assert longs[0] == int(hexes[0][:15], 16)


def test_small_operators(spark):
    from chargeyard.operators import adapters, quality

    df = spark.createDataFrame([("a", 1, None), ("b", None, 2)], "`code|1` string, `Charge %` int, x int")
    renamed = adapters.rename_columns(df)
    assert renamed.columns == ["code_1", "Charge %", "x"]
    assert adapters.rename_columns(df, {"Charge %": "charge"}).columns == ["code|1", "charge", "x"]
    assert adapters.drop_columns(renamed, ["x", "absent"]).columns == ["code_1", "Charge %"]
    assert adapters.lookup(renamed, code_1="b").count() == 1
    assert adapters.require_present(renamed, ["Charge %"]).count() == 1
    assert quality.missing_keys(renamed, ["Charge %", "x"]).count() == 2
    assert [r[0] for r in quality.preview(renamed, 1, [renamed["code_1"].desc()]).collect()] == ["b"]
