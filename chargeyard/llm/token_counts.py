"""Token totals by source, language and tokenizer version, kept current by signed changes.

A store is a folder with two tables, both split by batch: ``counts`` holds the token count of every document and tokenizer
a batch touched, ``totals`` the signed differences the batch makes to the totals. A batch is committed once its differences
are written. Applying it again changes nothing, and a batch that broke off is simply applied anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.llm.encoding import word_encoder
from chargeyard.runtime import list_versions, path_exists

GROUP = ["source", "lang", "tokenizer"]
_COUNTED = "key string, source string, lang string, tokenizer string, tokens long"


def count_tokens(documents: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """Each document's number of tokens under a tokenizer; an empty or NULL text has none.

    ``key`` is the document's id. Documents without an id are told apart by their source, language and text.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                counts = pa.array([len(ids) // 4 for ids in encoder.encode(part.column(3).to_pylist())], pa.int64())
                names = pa.array([version] * part.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], names, counts], ["key", *GROUP, "tokens"])

    columns = [F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")]
    content = F.concat(F.lit("text:"), F.sha2(F.to_json(F.struct(*columns)), 256))
    return documents.select(F.coalesce(F.col("doc_id").cast("string"), content).alias("key"), *columns).mapInArrow(counted, _COUNTED)


def committed_batches(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the batches whose differences are fully written."""
    return [b for b in list_versions(spark, f"{store}/totals", "batch=") if path_exists(spark, f"{store}/totals/batch={b}/_SUCCESS")]


def _read(spark: SparkSession, store: str, table: str, batches: list[int]) -> DataFrame:
    return spark.read.option("basePath", f"{store}/{table}").parquet(*[f"{store}/{table}/batch={b}" for b in batches])


def apply_changes(spark: SparkSession, store: str, batch: int, changed: DataFrame, deleted: DataFrame, tokenizer_file: str, version: str) -> None:
    """Commit one batch: ``changed`` holds new or revised documents, ``deleted`` ids of withdrawn ones.

    Batch numbers rise with time: a committed one is left as it is, and one below it is an error. A revised document first
    takes back its former count under the same tokenizer, and a withdrawn one its counts under all tokenizers. Of a document
    repeated within a batch the row with the most tokens counts, and a change wins over a deletion. Deleting an unknown
    document does nothing.
    """
    done = committed_batches(spark, store)
    if batch in done:
        return
    if done and batch < done[-1]:
        raise ValueError(f"batch {batch} comes after batch {done[-1]}, which is committed")
    rows = count_tokens(changed, tokenizer_file, version)
    if done:
        stored = _read(spark, store, "counts", done)
        gone = stored.join(deleted.select(F.col("doc_id").cast("string").alias("key")), "key", "left_semi").select("key", "tokenizer").distinct()
        rows = rows.unionByName(gone, allowMissingColumns=True)
    latest = rows.groupBy("key", "tokenizer").agg(F.max(F.struct("tokens", "source", "lang")).alias("now")).select("key", "tokenizer", "now.*")
    latest.write.mode("overwrite").parquet(f"{store}/counts/batch={batch}")
    now = spark.read.parquet(f"{store}/counts/batch={batch}")
    signed = now.select(*GROUP, "tokens", F.lit(1).alias("sign"))
    if done:
        former = stored.join(now.select("key", "tokenizer"), ["key", "tokenizer"], "left_semi")
        former = former.groupBy("key", "tokenizer").agg(F.max_by(F.struct(*GROUP, "tokens"), "batch").alias("was")).select("was.*")
        signed = signed.union(former.select(*GROUP, "tokens", F.lit(-1)))
    signed = signed.where("tokens is not null").groupBy(*GROUP)
    signed.agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")).write.mode(
        "overwrite"
    ).parquet(f"{store}/totals/batch={batch}")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches."""
    done = committed_batches(spark, store)
    if not done:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    sums = [F.sum(c).alias(c) for c in ("documents", "tokens")]
    return _read(spark, store, "totals", done).groupBy(*GROUP).agg(*sums).where("documents != 0 or tokens != 0")
