"""Shared inputs of the jobs: landing tables, silver and stage rows, arrival batches."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeyard.operators import adapters, cleaning
from chargeyard.runtime import new_run_dir
from chargeyard.schemas import ADDRESS_PARTS, SILVER, silver_schema
from chargeyard.sinks import read_by_source, write_by_source
from chargeyard.sources import ChargeTables

# Files received before this instant form the first load; later files the second.
BATCH_CUTOFF = datetime(2024, 10, 1, tzinfo=timezone.utc)


def tables(spark: SparkSession, root: str) -> ChargeTables:
    return ChargeTables(spark, root)


def silver_rows(t: ChargeTables, file_identity=None, document_identity=None) -> DataFrame:
    """Canonical CPT rows of all five layouts, measures typed as doubles, repeats kept.

    ``file_identity`` and ``document_identity`` optionally replace the
    published hospital identity of files and documents (one row per file).
    """
    parts = [
        adapters.adapt_tall(t.tall_rows, t.source_files, identity=file_identity),
        adapters.adapt_typed(t.typed_rows, t.source_files, identity=file_identity),
        adapters.adapt_wide(t.wide_rows, t.source_files, identity=file_identity),
        adapters.adapt_labelled(t.labelled_rows, t.source_files, identity=file_identity),
        adapters.adapt_documents(t.documents, identity=document_identity),
    ]
    out = None
    for p in parts:
        typed = adapters.type_measures(p)
        out = typed if out is None else out.unionByName(typed)
    return out


def stage_rows(t: ChargeTables) -> DataFrame:
    """Silver rows cleaned with the current profile.

    The hospital identity (name, address, update date) is cleaned once per
    file on the per-file tables.  Rows carry only a short mark of it while
    duplicates are removed, so its texts are neither shuffled nor kept in
    memory for every row, and get it afterwards.  The result equals
    ``clean_current`` applied to the silver rows.
    """
    files = _marked(cleaning.clean_identity(adapters.file_identity(t.source_files)))
    documents = _marked(cleaning.clean_identity(adapters.document_identity(t.documents)))
    marks = [identity.select("file_path", "identity_mark") for identity in (files, documents)]
    rows = cleaning.clean_current_rows(silver_rows(t, *marks).drop(*adapters.FILE_IDENTITY))
    identities = files.unionByName(documents).distinct()
    return rows.join(F.broadcast(identities), ["file_path", "identity_mark"]).select(*STAGE_COLUMNS)


def _marked(identity: DataFrame) -> DataFrame:
    """Per-file identity with a mark that tells the identities of one file apart; JSON keeps NULL apart from text."""
    return identity.withColumn("identity_mark", F.xxhash64(F.to_json(F.struct(*identity.columns))))


def with_received_at(df: DataFrame, t: ChargeTables) -> DataFrame:
    """Add the arrival time of each row's file (NULL for unknown files)."""
    arrivals = t.source_files.select("file_path", "received_at")
    return df.join(arrivals, "file_path", "left")


def split_batches(df_with_arrival: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of files received before the cutoff, and the rest (unknown arrival included)."""
    early = F.coalesce(F.col("received_at") < F.lit(BATCH_CUTOFF), F.lit(False))
    return df_with_arrival.filter(early), df_with_arrival.filter(~early)


STAGE_COLUMNS = [*SILVER, *ADDRESS_PARTS]
SIDE_BY_SIDE = ["file_path", "cpt_code", "description", "setting", "standard_charge_gross"]
STAGE_SCHEMA = T.StructType(
    list(silver_schema().fields) + [T.StructField(c, T.StringType()) for c in ADDRESS_PARTS]
)


def store_by_hospital(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType, target: str | None = None) -> DataFrame:
    """Write ``df`` one folder per hospital into ``target``, replacing those hospitals, or into a fresh folder; read it back."""
    path = target or new_run_dir(spark, name)
    write_by_source(df, path, key="hospital_name")
    return read_by_source(spark, path, schema).select(*[f.name for f in schema.fields])


def materialized_stage(spark: SparkSession, t: ChargeTables, name: str = "stage") -> DataFrame:
    """Stage rows with their file's arrival time, written once and read back.

    Loads run several small actions (id maxima, numbering, appends); reading
    the stored stage keeps each of them from recomputing the raw pipeline.
    Charges of one procedure are stored side by side: they share texts and
    prices, so that later shuffles of them are smaller.
    """
    path = new_run_dir(spark, name)
    with_received_at(stage_rows(t), t).sortWithinPartitions(*SIDE_BY_SIDE).write.parquet(path)
    return spark.read.parquet(path)
