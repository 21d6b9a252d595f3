"""Exact duplicates by a tree merge of sorted digest runs.

Every text is reduced to its SHA-256 digest, its length and a second,
independent hash; two texts count as equal only when all three agree.  The
digests start in ``radix ** rounds`` runs, dealt out by row id, so the copies of
a very common text are spread over all runs.  In round k, runs that differ only
in digit k exchange entries: each entry moves to the run whose digit k is digit
k of its digest's slice.  Every run sorts and merges what it receives, keeping
one entry per digest.  After the last round all entries of a digest have met,
and at no point does one run hold more than its share of the digests.

The answers then travel back through the first runs, so that the join to the
rows has at most one run's share of a common text under one key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.operators.joins import broadcast_checked
from dialwise.sources.workspace import materialize

RADIX = 8
# Dropped or chosen ids up to this number are sent to every executor (8 bytes each).
MAX_BROADCAST_IDS = 1_000_000
# Marked rows up to this number are sent to every executor (an id and a digest each).
MAX_BROADCAST_ROWS = 500_000

_ENTRY = ["digest", "length", "check"]


def merge_rounds(partitions: int, radix: int = RADIX) -> int:
    """Rounds needed for at least ``partitions`` runs."""
    return max(1, math.ceil(math.log(max(partitions, 2), radix) - 1e-9))


def _moved(run: Column, target: Column, k: int, radix: int) -> Column:
    """``run`` with its k-th digit replaced by that of ``target``."""
    unit = radix**k

    def digit(c: Column) -> Column:
        return F.pmod(F.floor(c / F.lit(unit)), F.lit(radix))

    return (run + (digit(target) - digit(run)) * F.lit(unit)).cast("int")


def _merged(entries: DataFrame, keep_largest: bool) -> DataFrame:
    """Each run sorted by digest and merged: the surviving id and the number of rows.

    A run receives at most one entry per digest from each of the runs it
    exchanges with.  Equal digests stand next to each other in its order; the
    first of them takes over what the others bring.
    """
    ids = F.col("keep_id")
    order = ids.desc_nulls_last() if keep_largest else ids.asc_nulls_last()
    equal = Window.partitionBy("run", *_ENTRY)
    return (
        entries.repartition("run")
        .withColumn("place", F.row_number().over(equal.orderBy(order)))
        .withColumn("n", F.sum("n").over(equal))
        .where("place = 1")
        .drop("place")
    )


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = True
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``keep_id`` is the largest (or smallest) id among the rows with the same
    text.  A null text counts as empty.  Rows without an id belong to their
    group but never survive unless the whole group has none; rows that repeat
    the surviving id are all marked kept.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rounds = merge_rounds(int(spark.conf.get("spark.sql.shuffle.partitions")))
    runs = RADIX**rounds
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.pmod(F.xxhash64(F.col(id_col)), F.lit(runs)).cast("int").alias("run"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("length"),
            F.xxhash64(text).alias("check"),
        ),
        "digests",
    )
    survivor = F.max("id") if keep_largest else F.min("id")
    first_runs = materialize(
        rows.groupBy("run", *_ENTRY).agg(survivor.alias("keep_id"), F.count(F.lit(1)).alias("n")), "runs"
    )
    target = F.pmod(F.xxhash64("digest"), F.lit(runs))
    entries = first_runs
    for k in range(rounds):
        entries = _merged(entries.withColumn("run", _moved(F.col("run"), target, k, RADIX)), keep_largest)
    found = materialize(entries.select(*_ENTRY, "keep_id", F.col("n").alias("group_size")), "merged_digests")
    per_run = materialize(first_runs.select("run", *_ENTRY).join(found, _ENTRY), "answers")
    return rows.join(per_run, ["run", *_ENTRY]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of a text as bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def keep_marked(docs: DataFrame, rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``rows`` (id, digest, kept) marks as kept, each once.

    A row is known by its id and the digest of its text, so ids may repeat or be
    null.  Of rows that agree in both, one stays.  The marks are broadcast while
    they are few, so the texts are not shuffled; beyond ``MAX_BROADCAST_ROWS`` a
    shuffle join takes over.
    """
    marks = rows.select(F.col("id").alias("_marked_id"), F.col("digest").alias("_marked_digest"), "kept")
    key = ["_marked_id", "_marked_digest"]
    dropped = materialize(marks.where(~F.col("kept")).select(key).distinct(), "dropped_rows")
    repeated = materialize(
        marks.where("kept").groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(key),
        "repeated_rows",
    )
    # The row travels as one value, so its column names cannot clash with the marks'.
    marked = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("_digest"))
    same = F.col("_id").eqNullSafe(F.col("_marked_id")) & (F.col("_digest") == F.col("_marked_digest"))
    left = marked.join(broadcast_checked(dropped, MAX_BROADCAST_ROWS), same, "left_anti")
    if not repeated.isEmpty():
        repeated = broadcast_checked(repeated, MAX_BROADCAST_ROWS)
        once = left.join(repeated, same, "left_semi").dropDuplicates(["_id", "_digest"])
        left = left.join(repeated, same, "left_anti").unionByName(once)
    return left.select("_row.*")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, that with the largest id."""
    copies = exact_groups(docs, id_col, text_col).where(F.col("group_size") > 1)
    rows = materialize(
        copies.select(F.col(id_col).alias("id"), F.unhex("text_sha256").alias("digest"), "kept"), "exact_copies"
    )
    return keep_marked(docs, rows, id_col, text_col)
