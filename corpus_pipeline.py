"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as a table and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialwise.llm import exact, language, mixing, queries, simhash
from dialwise.sources.workspace import materialize_result

# Documents whose best language is less probable than this are rejected.
LEAST_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or with a language that the model cannot tell."""
    # The row travels as one value, so its column names cannot clash with the prediction's.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language.identify_languages(rows, language.fit_on(docs))
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the largest id of every group of equal texts."""
    return exact.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their shares, bad ones being dropped first."""
    quality = mixing.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, quality=quality))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mix, with digests of the ids and the decoded text."""
    return queries.encoded_digests(docs, "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``tables_dir``.

    Each stage's documents stay as a table in the shared folder; what a stage
    writes on the way to them is deleted.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize_result(spark, partial(stage, spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
