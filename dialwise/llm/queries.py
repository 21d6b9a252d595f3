"""One job per corpus operator, each over the whole table it is made for.

Every function takes (spark, tables_dir), where the folder holds the tables as
``<name>.parquet``, and returns the job's report as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialwise.llm import bpe, exact, language, mixing, passages, quality, sharding, simhash, spotsigs, warc, wordpiece
from dialwise.sources.workspace import new_run_dir

SHARDS = 8
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "word_bpe_49k.json"
HELD_OUT_REMAINDER = 2
LEAST_GOOD_SCORE = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _tokenizer_file(name: str) -> str:
    """A tokenizer file by its name in the folder that TOKENIZER_DIR names, as a path Spark can read."""
    return f"file://{os.path.join(os.environ['TOKENIZER_DIR'], name)}"


def _is_held_out() -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_REMAINDER


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that a quarter of the documents was kept from."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_on(docs, trainable=~_is_held_out())
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _is_held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and how well it survives an edit of half the text."""
    return spotsigs.compare_with_edits(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat an earlier one in this or another document."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-piece count of every document."""
    return wordpiece.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer_file(PIECE_FILE))


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard after one more is added."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, good ones more readily than bad ones."""
    docs = _table(spark, tables_dir, "documents")
    quality = mixing.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return mixing.mix_sources(docs, quality=quality).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record after writing the pages to WARC archives and reading them back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoded_digests(_table(spark, tables_dir, "documents"))


def encoded_digests(docs: DataFrame, *more: str) -> DataFrame:
    """``encoded_documents`` for any table of documents, with ``more`` columns of the encoder."""
    return bpe.encode_documents(docs, _tokenizer_file(RANK_FILE)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group, survivor and digest of every document."""
    return exact.exact_groups(_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that a quarter of the documents was kept from."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_on(docs, _table(spark, tables_dir, "labels"), trainable=~_is_held_out())
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(_is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_GOOD_SCORE).cast("int").alias("predicted"),
    )
