"""Labelled documents for the classifiers, with a fixed fifth of the documents held out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fifth of all, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_ids(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and 0/1 ``mark`` of every labelled document, never of held-out ones."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("mark"))
    return known.where(~held_out(F.col("doc_id")) & F.col("mark").isin(0, 1))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[pa.Array, np.ndarray, list]:
    """Texts, 0/1 marks and languages of at most ``per_class`` labelled documents of each class, never held-out ones.

    The sample is the first by a hash of the id, so reruns agree. Its size is bounded by ``per_class``, which is why
    it may be broadcast and gathered.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("mark"))
    known = known.where(~held_out(F.col("doc_id")))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    sample = known.where("mark = 0").orderBy(*order).limit(per_class).union(known.where("mark = 1").orderBy(*order).limit(per_class))
    rows = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"), F.col("lang").cast("string"))
        .join(F.broadcast(sample), "doc_id")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("text", "ascending")])
    )
    return rows["text"].combine_chunks(), rows["mark"].to_numpy().astype(np.float32), rows["lang"].to_pylist()
