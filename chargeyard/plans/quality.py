"""Profiling and data-quality jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.functions import is_decimal_text, parse_update_date, slot_of_type
from chargeyard.operators import quality
from chargeyard.plans.common import silver_rows, tables
from chargeyard.schemas import LAYOUT_TABLES, MEASURES, TALL_HEADER, TALL_MEASURES, TYPED_HEADER


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL and empty values per column of the tall records."""
    return quality.null_counts(tables(spark, root).tall_rows)


def duplicate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per published file: records, distinct records and repeats."""
    t = tables(spark, root)
    parts = []
    for name in ("tall_charge_rows", "typed_charge_rows", "labelled_charge_rows"):
        counted = quality.row_counts(t.table(name), by=["file_path"])
        parts.append(counted.withColumn("source_table", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "file_path", "source_table",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.col("n_repeated").cast("long").alias("n_repeated"),
    )


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each silver price measure."""
    return quality.describe_columns(silver_rows(tables(spark, root)), MEASURES)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """The distinct care-setting spellings publishers use."""
    return quality.distinct_values(tables(spark, root).tall_rows, "setting")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per published payer name and its share."""
    return quality.value_counts(tables(spark, root).tall_rows, "payer_name")


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Records pointing to no published file of their layout, and files without records."""
    t = tables(spark, root)
    sf = t.source_files.select("file_path", "layout")
    out = None
    for layout, name in LAYOUT_TABLES.items():
        per_path = t.table(name).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
        files = sf.filter(F.col("layout") == layout).select("file_path")
        orphans = per_path.join(files, "file_path", "left_anti").select(
            F.lit(name).alias("table_name"), "file_path", F.lit("orphan_records").alias("problem"), "n_rows"
        )
        empty = files.join(per_path, "file_path", "left_anti").select(
            F.lit(name).alias("table_name"), "file_path", F.lit("file_without_records").alias("problem"),
            F.lit(0).cast("long").alias("n_rows"),
        )
        part = orphans.unionByName(empty)
        out = part if out is None else out.unionByName(part)
    return out


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tall or typed file and measure: header match, values and uncastable values."""
    t = tables(spark, root)
    sf = t.source_files
    parts = []
    layouts = {
        "tall": (t.tall_rows, TALL_HEADER, [(h, c) for h, c, _ in TALL_MEASURES]),
        "typed": (t.typed_rows, TYPED_HEADER, [(c, c) for c in MEASURES]),
    }
    for layout, (rows, header, measures) in layouts.items():
        cells = F.array(*[F.struct(F.lit(h).alias("column_name"), F.col(c).alias("v")) for h, c in measures])
        counts = (
            rows.select("file_path", F.inline(cells))
            .groupBy("file_path", "column_name")
            .agg(
                F.count("v").alias("n_values"),
                F.count_if(F.col("v").isNotNull() & ~is_decimal_text(F.col("v"))).alias("n_uncastable"),
            )
        )
        files = sf.filter(F.col("layout") == layout).select(
            "file_id", "file_path", "layout",
            F.coalesce(F.col("header") == F.array(*[F.lit(h) for h in header]), F.lit(False)).alias("header_matches"),
        )
        names = F.array(*[F.lit(h) for h, _ in measures])
        grid = files.select("*", F.explode(names).alias("column_name"))
        parts.append(
            grid.join(counts, ["file_path", "column_name"], "left").select(
                "file_id", "layout", "column_name", "header_matches",
                F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
                F.coalesce("n_uncastable", F.lit(0)).cast("long").alias("n_uncastable"),
            )
        )
    return parts[0].unionByName(parts[1])


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per tall file: size, repeats, missing CPT, unreadable gross, date checks."""
    t = tables(spark, root)
    rows = t.tall_rows
    per_record = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    no_cpt = slot_of_type("CPT", (1, 2, 3, 4)).isNull()
    bad_gross = F.col("standard_charge_gross").isNotNull() & ~is_decimal_text(F.col("standard_charge_gross"))
    per_file = per_record.groupBy("file_path").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(no_cpt, F.col("_copies")).otherwise(0)).alias("n_without_cpt"),
        F.sum(F.when(bad_gross, F.col("_copies")).otherwise(0)).alias("n_bad_gross"),
    )
    files = t.source_files.filter(F.col("layout") == "tall")
    d = parse_update_date(F.col("last_updated_on"))
    joined = files.join(per_file, "file_path", "left")
    late = F.coalesce(F.col("received_at") > F.timestamp_add("DAY", F.lit(30), d.cast("timestamp")), F.lit(False))
    return joined.select(
        "file_id",
        "file_path",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_distinct", F.lit(0))).cast("long").alias("n_repeated"),
        F.coalesce("n_without_cpt", F.lit(0)).cast("long").alias("n_without_cpt"),
        F.coalesce("n_bad_gross", F.lit(0)).cast("long").alias("n_bad_gross"),
        d.isNotNull().alias("date_ok"),
        (d.isNotNull() & late).alias("late"),
    )


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` published files by arrival time, then file id."""
    sf = tables(spark, root).source_files
    return quality.preview(
        sf.select("file_id", "file_path", "layout", "received_at", "hospital_name"),
        n,
        [F.col("received_at").asc_nulls_last(), F.col("file_id").asc_nulls_last()],
    )


def price_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per published file, how many rows hold prices that contradict each other."""
    return quality.price_contradictions(silver_rows(tables(spark, root)), MEASURES)
