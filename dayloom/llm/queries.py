"""One function per corpus job, taking (spark, folder of tables) and returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from dayloom.llm import quality, toxicity
from dayloom.llm.bpe import round_trip_digests
from dayloom.llm.clusters import clustered
from dayloom.llm.collocations import collocations
from dayloom.llm.fingerprints import fingerprinted_edits
from dayloom.llm.jaccard import similar_groups
from dayloom.llm.licenses import license_findings
from dayloom.llm.mixing import mixed_copies
from dayloom.llm.neighbours import nearest_vectors
from dayloom.llm.repeats import without_repeats
from dayloom.llm.secrets import secret_findings
from dayloom.llm.token_files import read_token_files, write_token_files

QUALITY_CUT = 0.3
TOXICITY_CUT = 0.5


def vocabulary_file() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every long string in the documents that could be a secret."""
    return secret_findings(_documents(spark, folder), path="source")


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; those below 0.3 are predicted to be bad."""
    documents = _documents(spark, folder)
    scored = quality.quality_scores(documents, quality.trained(documents, _labels(spark, folder)))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def toxicity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; those from 0.5 are predicted to be toxic."""
    documents = _documents(spark, folder)
    scored = toxicity.toxicity_scores(documents, toxicity.trained(documents, _labels(spark, folder)))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_CUT).cast("int"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find the known licences in every document."""
    return license_findings(_documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    return round_trip_digests(_documents(spark, folder), vocabulary_file())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, its half-replaced text and its successor, with their likeness."""
    return fingerprinted_edits(_documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Digest each document's words that are left without passages of 50 words held by an earlier one."""
    return without_repeats(_documents(spark, folder), length=50).drop("kept_text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes at weights 5, 2, 1."""
    return mixed_copies(_documents(spark, folder), weights=(5, 2, 1), share=1.5, limit=2).drop("source", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 per cent of their four-word shingles."""
    return similar_groups(_documents(spark, folder), length=4, percent=85)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Put all embeddings into 16 clusters."""
    return clustered(spark.read.parquet(f"{folder}/embeddings.parquet"), k=16, rounds=3, dimensions=64, scale=64)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into token files, read these back, and check-sum each document's ids."""
    read = read_token_files(write_token_files(_documents(spark, folder), vocabulary_file(), end=2))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Find each language's 2,000 strongest phrases of 2 to 5 words."""
    return collocations(_documents(spark, folder), top=2000)
