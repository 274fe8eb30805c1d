"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, documents, folder of the tables). What it returns is
written as Parquet before the next stage reads it, so a lost executor costs one stage's work
at most. All stages but the last return the columns of the documents they got.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from keyflux.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a quality rule rejects; null texts are among them."""
    return quality_rules.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that ten or more documents share, and count the characters anew."""
    kept = line_dedup.drop_frequent_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows with one id are one document, and rows without an id are never dropped.
    """
    found = simhash_dedup.near_duplicates(docs, shingle=3, max_bits=2)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark; rows without an id are never dropped."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packing.pack(docs, length=2048)


STAGES = [
    ("quality rules", keep_good),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the documents of a folder and return the packed sequences."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, root)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
