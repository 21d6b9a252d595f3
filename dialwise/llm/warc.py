"""WARC archives: writing pages as records and finding the records again.

Archives are written and read with Spark's text source, whose line separator is
set to the record separator for writing and to the version line for reading.
Reading therefore splits large archives over many tasks, and every piece that
starts with the version line is a candidate record.

A payload can hold the version line itself, so candidates are verified by
boundary chains.  A candidate's header says where the next record must start.
From the start of each file, pointer jumping follows these successors, twice as
far in every round, and only candidates that are reached are records.
"""

from __future__ import annotations

import base64
import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialwise.llm.exact import MAX_BROADCAST_IDS, exact_groups
from dialwise.operators.joins import broadcast_checked
from dialwise.sources.workspace import materialize

VERSION_LINE = "WARC/1.1\r\n"
END_OF_HEADER = "\r\n\r\n"
END_OF_RECORD = "\r\n\r\n"
RECORD_ID = "urn:page:"
WRITTEN_AT = "2026-01-01T00:00:00Z"


@F.pandas_udf(T.StringType())
def payload_digest(payload: pd.Series) -> pd.Series:
    """Base32 SHA-1 of a payload's bytes."""
    return payload.map(lambda p: None if p is None else base64.b32encode(hashlib.sha1(p).digest()).decode())


def _field(name: str, value: Column) -> Column:
    """A header line, left out (empty) when ``value`` is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per page into WARC files under ``path``.

    Of the pages with the same payload of at least ``least_bytes`` bytes, the
    one with the largest id is written in full; the others become revisit
    records that name it and carry the payload's length and digest but not the
    payload.  A null payload counts as empty.  Line breaks in URLs are removed.
    """
    groups = exact_groups(pages, id_col, payload_col)
    revisits = materialize(
        groups.where(~F.col("kept")).select(F.col(id_col), F.col("keep_id").alias("_original")), "revisits"
    )
    text = F.coalesce(F.col(payload_col), F.lit(""))
    joined = pages.join(broadcast_checked(revisits.distinct(), MAX_BROADCAST_IDS), id_col, "left")
    original = F.when(F.octet_length(text) >= least_bytes, F.col("_original"))
    body = F.when(original.isNull(), text).otherwise(F.lit(""))
    record = F.concat(
        F.lit(VERSION_LINE),
        _field("WARC-Type", F.when(original.isNull(), F.lit("response")).otherwise(F.lit("revisit"))),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.col(id_col).cast("string"), F.lit(">"))),
        _field("WARC-Date", F.lit(WRITTEN_AT)),
        _field("WARC-Target-URI", F.regexp_replace(F.col(url_col), r"[\r\n]+", "")),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), original.cast("string"), F.lit(">"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(text.cast("binary")))),
        _field("Payload-Length", F.octet_length(text)),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        F.lit("Content-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(END_OF_HEADER),
        body,
    )
    joined.select(record.alias("value")).write.option("lineSep", END_OF_RECORD).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between version lines, with the file, the split and the order inside it."""
    return (
        spark.read.option("lineSep", VERSION_LINE)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            "value",
        )
    )


def _header(value: Column, name: str) -> Column:
    found = F.regexp_extract(F.substring_index(value, END_OF_HEADER, 1), rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(found, F.lit(""))


def _payload(value: Column, start: Column, length: Column) -> Column:
    return F.substring(value.cast("binary"), start + 1, length)


def reachable(candidates: DataFrame) -> DataFrame:
    """(file, at) of the candidates that chains from the start of each file reach.

    ``candidates`` has one row per (file, at) with its successor ``next``,
    null when its header names none.  One that does not lie further on, as a
    damaged length can say, ends the chain.  Every round doubles the distance
    that ``next`` spans and marks what the marked rows point to.
    """
    onward = F.when(F.col("next") > F.col("at"), F.col("next")).alias("next")
    current = materialize(candidates.select("file", "at", onward, (F.col("at") == 0).alias("reached")), "chain")
    while True:
        marked = (
            current.where(F.col("reached") & F.col("next").isNotNull())
            .select("file", F.col("next").alias("at"), F.lit(True).alias("hit"))
            .distinct()
        )
        jumps = current.select("file", F.col("at").alias("next"), F.col("next").alias("jump"))
        following = materialize(
            current.join(jumps, ["file", "next"], "left")
            .join(marked, ["file", "at"], "left")
            .select("file", "at", F.col("jump").alias("next"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")),
            "chain",
        )
        current = following
        if current.where(F.col("reached") & F.col("next").isNotNull()).isEmpty():
            return current.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest) per record under ``path``.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload of
    response records and checked names of revisit records, whose payload
    stands elsewhere.  Bytes that no chain reaches are no records.
    """
    value = F.col("value")
    start = F.octet_length(F.substring_index(value, END_OF_HEADER, 1)) + F.lit(len(END_OF_HEADER))
    length = _header(value, "Content-Length").try_cast("bigint")
    pieces = _pieces(spark, path)
    parsed = materialize(
        pieces.select(
            "file",
            "split",
            "place",
            F.octet_length(value).cast("bigint").alias("bytes"),
            start.cast("bigint").alias("start"),
            length.alias("length"),
            _header(value, "WARC-Type").alias("record_type"),
            _header(value, "WARC-Record-ID").alias("record_id"),
            _header(value, "WARC-Refers-To").alias("refers_to"),
            _header(value, "WARC-Target-URI").alias("url"),
            _header(value, "Payload-Length").try_cast("bigint").alias("named_bytes"),
            F.regexp_replace(_header(value, "WARC-Payload-Digest"), "^sha1:", "").alias("named_digest"),
            payload_digest(_payload(value, start, length.cast("int"))).alias("found_digest"),
        ),
        "pieces",
    )
    magic = F.lit(len(VERSION_LINE))
    taken = F.col("bytes") + magic
    splits = parsed.groupBy("file", "split").agg(F.sum(taken).alias("taken"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("taken").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # A piece starts behind its version line; what precedes the first one is no candidate.
    at = F.col("offset") + F.coalesce(F.sum(taken).over(inside), F.lit(0)) - magic
    placed = materialize(parsed.join(splits, ["file", "split"]).withColumn("at", at).where(F.col("at") >= 0), "placed")
    successor = F.col("at") + magic + F.col("start") + F.col("length") + F.lit(len(END_OF_RECORD))
    found = materialize(reachable(placed.select("file", "at", successor.alias("next"))), "reached")
    records = placed.join(found, ["file", "at"])
    cut = F.col("start") + F.col("length") > F.col("bytes")
    repaired = _digests_of_cut_payloads(pieces, placed, materialize(records.where(cut), "cut_records"))
    response = F.col("record_type") == "response"
    return records.join(repaired, ["file", "at"], "left").select(
        _id_of("record_id").alias("page_id"),
        "url",
        "record_type",
        _id_of("refers_to").alias("refers_to"),
        F.when(response, F.col("length")).otherwise(F.col("named_bytes")).alias("payload_bytes"),
        F.when(response, F.coalesce("whole_digest", "found_digest"))
        .otherwise(F.col("named_digest"))
        .alias("payload_digest"),
    )


def _id_of(col: str) -> Column:
    return F.regexp_extract(col, rf"^<{RECORD_ID}(-?\d+)>$", 1).try_cast("bigint")


def _digests_of_cut_payloads(pieces: DataFrame, placed: DataFrame, cut: DataFrame) -> DataFrame:
    """(file, at, whole_digest) of records whose payload holds version lines and so spans several pieces."""
    schema = "file string, at bigint, whole_digest string"
    if cut.isEmpty():
        return pieces.sparkSession.createDataFrame([], schema)
    owner = cut.select(
        "file", F.col("at").alias("record"), "start", "length", (F.col("at") + F.col("start") + F.col("length")).alias("end")
    )
    # A piece lies in the last cut record that starts at or before it.
    line = placed.select("file", "at", "split", "place").join(
        cut.select("file", "at", F.col("at").alias("own")), ["file", "at"], "left"
    )
    upto = Window.partitionBy("file").orderBy("at")
    inside = line.withColumn("record", F.last("own", ignorenulls=True).over(upto)).join(owner, ["file", "record"])
    inside = inside.where(F.col("at") < F.col("end") + F.lit(len(VERSION_LINE)))
    parts = pieces.join(inside, ["file", "split", "place"]).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"),
        F.first("start").alias("start"),
        F.first("length").alias("length"),
    )
    whole = F.array_join(F.transform("parts", lambda p: p["value"]), VERSION_LINE)
    digest = payload_digest(_payload(whole, F.col("start").cast("int"), F.col("length").cast("int")))
    return parts.select("file", F.col("record").alias("at"), digest.alias("whole_digest"))
