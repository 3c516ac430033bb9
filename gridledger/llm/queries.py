"""Corpus queries over a folder of tables: documents, embeddings, pages and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import lexical, licences, mixing, packing, quality, repeats, secrets, simhash, spherical, tokens, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its length bucket, training batch and place in it."""
    return packing.pack(_table(spark, tables_dir, "documents"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          tokens.token_count(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turn."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return spherical.near_duplicates(_table(spark, tables_dir, "embeddings"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough, learnt from the labels that aren't held out."""
    rows = quality.scored(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "labels"))
    return rows.select("doc.doc_id", "quality_score", "good_quality").select("doc_id", quality.held_out().alias("held_out"), F.col("quality_score").alias("score"),
                       F.col("good_quality").cast("int").alias("predicted"))


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document holds or refers to."""
    return _table(spark, tables_dir, "documents").select("doc_id", licences.licences(F.col("text")).alias("licences"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each basic kind, a digest of their places, and all spans."""
    rows = secrets.with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    return rows.select("doc.doc_id", *map(number, secrets.BASE_KINDS), F.sha2(secrets.named_spans(base), 256).alias("base_sha256"),
                       secrets.named_spans(F.col("spans")).alias("spans"))


def warc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written web archives gives it back."""
    return warc.archived(_table(spark, tables_dir, "pages")).drop("url", "html")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere for 400 bytes or more, and a digest of what is left without it."""
    rows = repeats.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select("doc.doc_id", F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical.ranked(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
