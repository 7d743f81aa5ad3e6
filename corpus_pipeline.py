"""Prepare a text corpus for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; ``run``
writes each result as Parquet and reads it again as the next stage's documents.
All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dayloom.llm import quality
from dayloom.llm.bpe import encoded
from dayloom.llm.jaccard import similar_groups
from dayloom.llm.mixing import mixed_copies
from dayloom.llm.queries import QUALITY_CUT, vocabulary_file
from dayloom.llm.secrets import redacted, secret_findings
from dayloom.llm.tables import attach
from dayloom.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.trained(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    good = quality.quality_scores(docs, model).where(F.col("score") >= QUALITY_CUT).select("doc_id")
    return attach(docs, materialize(good, "good"), "doc_id", "left_semi")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    firsts = similar_groups(docs, length=5, percent=80).where("doc_id = component_id").select("doc_id")
    return attach(docs, materialize(firsts, "firsts"), "doc_id", "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in all texts, and count the characters anew."""
    clean = redacted(docs, secret_findings(docs, path="source"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources give words at weights 5, 2, 1."""
    copies = mixed_copies(docs, weights=(5, 2, 1), share=1.5, limit=2).where("copies > 0")
    copies = materialize(copies.select("doc_id", F.col("copies").alias("__copies")), "copies")
    taken = attach(docs, copies, "doc_id", "inner")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode all texts with the default vocabulary."""
    return encoded(docs, vocabulary_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
