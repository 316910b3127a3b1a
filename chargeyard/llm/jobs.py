"""The corpus jobs: each takes ``(spark, root)`` with the tables below ``root`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeyard.llm import archives, collocations, decontamination, mixing, personal_data, quality, ranked_search, similarity, token_files, top_k, toxicity
from chargeyard.llm.encoding import default_tokenizer
from chargeyard.llm.training import held_out
from chargeyard.runtime import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def score_toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    documents = _table(spark, root, "documents")
    model = toxicity.train_toxicity(documents, _table(spark, root, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from pairs of labelled ones that are not held out."""
    documents = _table(spark, root, "documents")
    scored = quality.score_quality(documents, quality.train_quality(documents, _table(spark, root, "labels")))
    good = F.col("score") >= quality.CUT_SCORE
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", good.cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    chosen = mixing.plan_mix(spark, _table(spark, root, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' tokens to files and list what the files hold for each document."""
    files = token_files.write_token_files(_table(spark, root, "documents"), new_run_dir(spark, "tokens"), default_tokenizer())
    return token_files.read_token_files(spark, files)


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similarity.similar_documents(spark, _table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a checksum of the base kinds' spans."""
    found = personal_data.personal_data(_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in personal_data.BASE_KINDS]
    counts = [count.cast("long").alias(f"n_{kind}") for count, kind in zip(counts, personal_data.BASE_KINDS, strict=True)]
    checksum = F.sha2(personal_data.written_spans(base).cast("binary"), 256)
    return found.select("doc_id", *counts, checksum.alias("base_sha256"), personal_data.written_spans(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    return archives.read_archives(spark, archives.write_archives(_table(spark, root, "pages"), new_run_dir(spark, "archives")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, root, "embeddings")
    return top_k.nearest(spark, vectors, vectors.where("vec_id % 50 = 0"), 5)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and how well it matches."""
    documents = _table(spark, root, "documents")
    return decontamination.find_leaks(documents, decontamination.index_benchmark(documents, _table(spark, root, "benchmark")))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations.collocations(spark, _table(spark, root, "documents"))


def rank_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.ranked_search(spark, _table(spark, root, "documents"), _table(spark, root, "benchmark"))
