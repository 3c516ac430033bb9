"""From raw documents to training batches: clean, de-duplicate, mask secrets, mix sources, pack.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it
kept. All stages but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import mixing, packing, quality, secrets, simhash
from gridledger.llm.scratch import passing, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.scored(docs, labels).where("good_quality").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return simhash.without_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mask and ``n_chars`` counted anew."""
    masked = secrets.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts in pieces, each with its training batch and place in it."""
    return packing.pack(docs, with_text=True)


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; what each stage returns is written before the next one reads it.

    Tables that a stage needed are deleted once its result is written, and so is its input. Only
    the last stage's result stays in the shared folder.
    """
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        with passing(spark) as made:
            docs = written(stage(spark, docs, tables_dir), name)
            result = made.pop()
            if before:
                made.append(before)
        before = result
    return docs
