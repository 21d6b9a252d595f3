"""The dial queue between two scoring runs, kept current by the calls that stream in.

Calls are counted per (client, phone) as a stateful aggregate.  After every
batch the clients it touched are looked up in the queue again: those who
answered leave it, the others move to their next untried phone.  Only these clients
are published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialwise.functions.columns import ntz, rtrim_spaces
from dialwise.streaming.changelog import latest_by_key, read_log, write_epoch

PAIR = ["client_id", "phone"]
_QUEUE = ["client_id", "client_code", "phone", "phone_rank", "final_score", "grade"]
_ROW = ["client_id", "client_code", "status", "calls", "phone_rank", "phone", "final_score", "grade"]


def publish_queue(scores: DataFrame, path: str) -> DataFrame:
    """The scored phones of every client, written once for all batches to read."""
    scores.select(_QUEUE).write.mode("errorifexists").parquet(path)
    return scores.sparkSession.read.parquet(path)


def calls_per_pair(stream: DataFrame, as_of, until=None) -> DataFrame:
    """Calls after ``as_of`` and whether one was answered, per (client, trimmed phone)."""
    start = ntz(as_of)
    end = F.timestamp_add("DAY", F.lit(1), start) if until is None else ntz(until)
    timed = stream.where(F.col("client_id").isNotNull() & (F.col("called_at") > start) & (F.col("called_at") <= end))
    return (
        timed.withColumn("phone", rtrim_spaces("phone"))
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("calls"), F.max(F.coalesce("connected", F.lit(False))).alias("reached"))
    )


def queue_state(queue: DataFrame, called: DataFrame) -> DataFrame:
    """One row per client of ``queue``: its status after the ``called`` pairs, and the phone to dial next."""
    tried = called.select(F.col("client_id").alias("_client"), F.col("phone").alias("_phone"))
    same = (F.col("client_id") == F.col("_client")) & F.col("phone").eqNullSafe(F.col("_phone"))
    following = F.min(F.struct("phone_rank", "phone", "final_score", "grade")).alias("next")
    untried = queue.join(tried, same, "left_anti").groupBy("client_id").agg(following)
    totals = called.groupBy("client_id").agg(F.sum("calls").alias("calls"), F.max("reached").alias("reached"))
    clients = queue.where(F.col("phone_rank") == 1).select("client_id", "client_code")
    joined = clients.join(totals, "client_id", "left").join(untried, "client_id", "left")
    reached = F.coalesce("reached", F.lit(False))
    status = F.when(reached, "reached").when(F.col("next").isNull(), "exhausted").otherwise("open")
    phone = [F.when(~reached, F.col(f"next.{c}")).alias(c) for c in ("phone_rank", "phone", "final_score", "grade")]
    return joined.select("client_id", "client_code", status.alias("status"), F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"), *phone)


def _publish_changes(batch: DataFrame, epoch: int, queue: DataFrame, output_dir: str) -> None:
    spark = batch.sparkSession
    pairs = os.path.join(output_dir, "pairs")
    write_epoch(batch, epoch, pairs, PAIR)
    log = read_log(spark, pairs)
    if log is None:
        return
    changed = log.where(F.col("epoch") == epoch).select("client_id").distinct()
    called = latest_by_key(log, PAIR).join(changed, "client_id", "left_semi")
    rows = queue_state(queue.join(changed, "client_id", "left_semi"), called)
    write_epoch(rows, epoch, os.path.join(output_dir, "clients"), ["client_id"])


def start_live_queue(
    stream: DataFrame, queue: DataFrame, as_of, output_dir: str, checkpoint_dir: str, until=None, available_now: bool = True
) -> StreamingQuery:
    """Publish the clients that each batch of calls changes to the changelog at ``output_dir``."""
    writer = calls_per_pair(stream, as_of, until).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    writer = writer.foreachBatch(lambda batch, epoch: _publish_changes(batch, epoch, queue, output_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_live_queue(queue: DataFrame, output_dir: str) -> DataFrame:
    """The whole queue as it stands: published changes, and all other clients on their best phone."""
    log = read_log(queue.sparkSession, os.path.join(output_dir, "clients"))
    untouched = queue.where(F.col("phone_rank") == 1)
    if log is not None:
        changed = latest_by_key(log, ["client_id"]).select(_ROW)
        untouched = untouched.join(changed.select("client_id"), "client_id", "left_anti")
    rest = untouched.withColumns({"status": F.lit("open"), "calls": F.lit(0).cast("bigint")}).select(_ROW)
    return rest if log is None else changed.unionByName(rest)
