"""From raw documents to encoded training texts, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import bpe, jobs, mixing, quality, simhash, substrings
from bazaar.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; texts of which nothing is left go."""
    left = substrings.without_repeats(docs).where("n_words > n_removed or n_words = 0").select(F.col("doc_id").alias("of"), "text_id", "kept_text").dropDuplicates(["of", "text_id"])
    rows = docs.withColumn("_text", F.xxhash64("text")).drop("text").join(left, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("_text") == F.col("text_id")))
    return rows.withColumnsRenamed({"kept_text": "text"}).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the source mix, small sources again where their weight asks for it."""
    return mixing.in_mixed_order(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, with their language and source: doc_id, ids, lang and source."""
    return bpe.encode(docs, jobs.tokenizer_file(jobs.WORD_LEVEL_FILE), ("lang", "source"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", unrepeated_texts),
    ("source mix", mixed_sources),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; each writes its result to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
