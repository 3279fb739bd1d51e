"""The operators of this package over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import alignment, bpe, licenses, mixing, neighbours, packing, quality, simhash, substrings, toxicity, whitening

BYTE_LEVEL_FILE, WORD_LEVEL_FILE = "byte_bpe_50k.json", "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
CONTEXT = 1024  # tokens


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scores = toxicity.toxicity_scores(_documents(spark, root), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, and which documents are longer than a context."""
    counts = bpe.count_tokens(_documents(spark, root), tokenizer_file(BYTE_LEVEL_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with close SimHash fingerprints."""
    groups = simhash.near_duplicates(_documents(spark, root))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return substrings.without_repeats(_documents(spark, root)).drop("kept_text", "text_id")


def encoded(docs: DataFrame) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_file(WORD_LEVEL_FILE)
    both = bpe.decode(bpe.encode(docs, path), path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_decode_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded."""
    return encoded(_documents(spark, root))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan_licenses(_documents(spark, root))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The order in which documents are used, by softened shares of their sources."""
    return mixing.mix(_documents(spark, root).select("doc_id", "source"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judged(_documents(spark, root))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.piece_digests(packing.pack(_documents(spark, root), tokenizer_file(WORD_LEVEL_FILE)))


def whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """The whitened embeddings, fitted on each distinct vector once."""
    return whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"))


def alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary meet in each document."""
    return alignment.align(_documents(spark, root), tokenizer_file(BYTE_LEVEL_FILE), tokenizer_file(PIECE_FILE))
