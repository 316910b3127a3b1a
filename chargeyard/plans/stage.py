"""Silver -> stage: the cleaning profiles, and the column-level cleaning jobs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.functions import (
    address_city,
    address_state,
    address_street,
    address_zip,
    code_in_slot,
    is_decimal_text,
    normalize_address,
    parse_update_date,
    safe_name,
    standardize_payer,
    title_case,
)
from chargeyard.operators import adapters, cleaning
from chargeyard.plans.common import STAGE_SCHEMA, silver_rows, stage_rows, store_by_hospital, tables
from chargeyard.runtime import new_run_dir
from chargeyard.schemas import ADDRESS_PARTS, MEASURES, SILVER, TALL_MEASURES, silver_schema
from chargeyard.sinks import rewrite_table, write_by_source, write_layer

GUARDED_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "last_updated_on" else f.dataType) for f in silver_schema().fields]
)


def clean_charges_current(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows cleaned with the current profile, stored one folder per hospital."""
    t = tables(spark, root)
    return store_by_hospital(spark, stage_rows(t), "stage_current", STAGE_SCHEMA)


def clean_charges_filled(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows cleaned with the older profile (NULLs filled), stored one folder per hospital."""
    t = tables(spark, root)
    return store_by_hospital(spark, cleaning.clean_filled(silver_rows(t)), "stage_filled", silver_schema())


def clean_charges_guarded(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows cleaned with the guarded profile, stored one folder per hospital."""
    t = tables(spark, root)
    return store_by_hospital(spark, cleaning.clean_guarded(silver_rows(t)), "stage_guarded", GUARDED_SCHEMA)


def repair_dates(df: DataFrame) -> DataFrame:
    """Stored update-date text becomes a real date; address parts are dropped."""
    out = df.drop(*ADDRESS_PARTS, "partition_key")
    return out.withColumn("last_updated_on", parse_update_date(F.col("last_updated_on")))


def backfill_stage_dates(spark: SparkSession, root: str) -> DataFrame:
    """Store the filled stage table, then rewrite it with repaired dates into a new location."""
    t = tables(spark, root)
    src = new_run_dir(spark, "stage_filled")
    write_by_source(cleaning.clean_filled(silver_rows(t)), src)
    dst = new_run_dir(spark, "stage_backfilled")
    stored_schema = T.StructType(list(silver_schema().fields) + [T.StructField("partition_key", T.StringType())])
    out = rewrite_table(spark, src, dst, repair_dates, schema=stored_schema)
    return out.select(*SILVER)


def tall_cpt_code(slots=(1, 2, 3, 4)) -> F.Column:
    return code_in_slot("CPT", slots)


def unparsable_prices(tall_rows: DataFrame) -> DataFrame:
    """Published price cells that are present but do not read as decimal numbers."""
    cells = F.array(
        *[F.struct(F.lit(header).alias("column_name"), F.col(col).alias("raw_value")) for header, col, _ in TALL_MEASURES]
    )
    exploded = tall_rows.select("file_path", tall_cpt_code().alias("cpt_code"), F.inline(cells))
    return exploded.filter(F.col("raw_value").isNotNull() & ~is_decimal_text(F.col("raw_value")))


def quarantine_unparsable_prices(spark: SparkSession, root: str) -> DataFrame:
    """Set aside unreadable price cells in their own table so they are seen, not lost."""
    t = tables(spark, root)
    path = new_run_dir(spark, "quarantine_prices")
    write_layer(unparsable_prices(t.tall_rows), path)
    return spark.read.parquet(path)


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tall records with the number of copies of each."""
    t = tables(spark, root)
    rows = t.tall_rows
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    return counted.select(
        "file_path", "description", "code_1", "code_2", "code_3", "payer_name", "plan_name",
        "setting", "standard_charge_gross", "standard_charge_negotiated_dollar", "n_copies",
    )


def trim_text_columns(spark: SparkSession, root: str, lower: bool = False) -> DataFrame:
    """Typed records with every text value trimmed (optionally lower-cased)."""
    t = tables(spark, root)
    out = cleaning.trim_strings(t.typed_rows, lower=lower)
    return out.select(
        "file_path", "description", "setting", "payer_name", "plan_name", "standard_charge_gross", "code_3_type"
    )


def title_case_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct published hospital names with their title-cased form."""
    t = tables(spark, root)
    names = t.source_files.select("hospital_name").filter(F.col("hospital_name").isNotNull()).distinct()
    return names.select("hospital_name", title_case(F.trim("hospital_name")).alias("title_name"))


def cast_price_measures(spark: SparkSession, root: str) -> DataFrame:
    """Tall records with the seven price texts read as numbers."""
    t = tables(spark, root)
    out = cleaning.cast_measures(t.tall_rows, MEASURES)
    return out.select("file_path", "description", *MEASURES)


def normalize_update_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each file's published update date as a date and as ``yyyy-MM-dd`` text."""
    t = tables(spark, root)
    d = parse_update_date(F.col("last_updated_on"))
    return t.source_files.select(
        "file_id", "last_updated_on", d.alias("updated_date"), F.date_format(d, "yyyy-MM-dd").alias("updated_text")
    )


def standardize_payer_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct published payer spellings with their standard payer."""
    t = tables(spark, root)
    payers = t.tall_rows.select("payer_name").distinct()
    return payers.select("payer_name", standardize_payer(F.col("payer_name"), title=True).alias("standard_payer"))


def _distinct_locations(t) -> DataFrame:
    return t.source_files.select("hospital_location").filter(F.col("hospital_location").isNotNull()).distinct()


def normalize_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address lines with one separator style."""
    t = tables(spark, root)
    return _distinct_locations(t).select(
        "hospital_location", normalize_address(F.col("hospital_location")).alias("normalized_location")
    )


def split_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address lines split into street, city, state and ZIP."""
    t = tables(spark, root)
    n = normalize_address(F.col("hospital_location"))
    return _distinct_locations(t).select(
        "hospital_location",
        address_street(n).alias("hospital_street"),
        address_city(n).alias("hospital_city"),
        address_state(n).alias("hospital_state"),
        address_zip(n).alias("hospital_zip"),
    )


def fill_nulls_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with NULL text as 'NA' and NULL numbers as 0."""
    return cleaning.fill_nulls_by_type(tables(spark, root).labelled_rows, "NA", 0)


LABELLED_PLACEHOLDERS = {"payer_name": "Unknown", "plan_name": "Unknown", "methodology": "Not Provided"}
LABELLED_PRICES = ["gross_charge", "standard_charge", "charge_percent", "min_charge", "max_charge"]


def fill_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with readable placeholders for missing payer, plan and methodology."""
    return cleaning.fill_placeholders(tables(spark, root).labelled_rows, LABELLED_PLACEHOLDERS)


def null_negative_prices(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with negative prices treated as missing."""
    return cleaning.null_negatives(tables(spark, root).labelled_rows, LABELLED_PRICES)


INGESTED_AT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def stamp_ingestion_time(spark: SparkSession, root: str, at: datetime = INGESTED_AT) -> DataFrame:
    """Typed records stamped with the ingestion time passed in."""
    t = tables(spark, root)
    out = cleaning.stamp_ingestion(t.typed_rows, at)
    return out.select("file_path", "description", "payer_name", "standard_charge_gross", "ingested_on")


def stringify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Labelled records with every column as text."""
    return cleaning.stringify(tables(spark, root).labelled_rows)


def rename_header_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every published header element with its safe column name."""
    t = tables(spark, root)
    pos = t.source_files.filter(F.col("header").isNotNull()).select(
        "file_id", F.posexplode("header").alias("p", "original")
    )
    return pos.select(
        "file_id", (F.col("p") + 1).cast("int").alias("position"), "original", safe_name(F.col("original")).alias("safe_name")
    )


def select_cpt_rows(spark: SparkSession, root: str, code_type: str = "CPT", slots=(1, 2, 3, 4)) -> DataFrame:
    """Tall records carrying a code of ``code_type`` in any slot, with the code and its slot."""
    t = tables(spark, root)
    out = adapters.select_code(t.tall_rows, code_type, slots)
    return out.select(
        "file_path", "description", "cpt_code", F.col("cpt_slot").cast("int").alias("cpt_slot"),
        "payer_name", "plan_name", "standard_charge_gross",
    )


def require_present_prices(spark: SparkSession, root: str) -> DataFrame:
    """Tall records whose negotiated dollar rate reads as a number."""
    t = tables(spark, root)
    cast = cleaning.cast_measures(t.tall_rows, MEASURES)
    kept = adapters.require_present(cast, ["standard_charge_negotiated_dollar"])
    return kept.select(
        "file_path", "description", "standard_charge_gross", "standard_charge_negotiated_dollar", "estimated_amount"
    )
