"""Labelled documents for training: held-out rows and a bounded sample of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of up to ``rows`` documents that are not held out.

    The sample is the same in every run.  It is small by its bound and therefore
    broadcast, so the texts are not shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(f"{label} in (0, 1)")
    known = known.where(~is_held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")
