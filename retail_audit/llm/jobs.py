"""One query per corpus operator over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit.llm import (
    decontamination,
    languages,
    line_dedup,
    near_dedup,
    packing,
    passages,
    quality,
    resampling,
    secrets,
    sharding,
    token_files,
)
from retail_audit.llm.encoding import tokenizer_path
from retail_audit.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in 1024-token training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_path())


def write_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as binary token files and read back."""
    docs = _table(spark, tables_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path(), token_files.token_folder(spark)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it is in."""
    return near_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with its share of the text."""
    return languages.identify_languages(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality.apply_rules(_table(spark, tables_dir, "documents")).drop("rejected_by")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, with their places."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without line runs that an earlier document has, and how many lines went."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents copy from others."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place in it of every document, for 40 shards of equal size, with a checksum of its text."""
    sharded = sharding.shard_documents(_table(spark, tables_dir, "documents"))
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", "size", checksum, law, "shard", "slot", grown)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents drawn by their likeness to the benchmark texts, with the weights of all."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
