"""Streaming views of the call log: running pair totals, hourly counts and fatigue alerts.

The call log arrives as Parquet files in a landing folder (the dialler files
them in call_id order).  Each job keeps its progress in a checkpoint folder,
so a restarted query continues after the last committed batch and neither
loses nor double-counts rows.  No watermark is set: every late-filed row still
counts, and the state stays bounded by the number of pairs or clock hours.

What is known of a pair is its newest row in the published changelog.  A batch
reads the rows of its own pairs and writes them anew, all pairs at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialwise.functions.columns import clock_micros, rtrim_spaces
from dialwise.sources.schemas import CALLS_SCHEMA
from dialwise.sources.workspace import materialize
from dialwise.streaming.changelog import earlier_rows, latest_by_key, read_log, write_epoch


def call_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The call log files of ``landing_dir`` as a stream, ``files_per_batch`` files per batch."""
    return spark.readStream.schema(CALLS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(query_builder, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# -- running totals per pair -------------------------------------------------

PAIR_KEYS = ["client_id", "phone"]


def pair_totals(calls: DataFrame) -> DataFrame:
    """Totals per (client, trimmed phone)."""
    connected = F.coalesce(F.col("connected"), F.lit(False))
    return (
        calls.where(F.col("client_id").isNotNull())
        .withColumn("phone", rtrim_spaces("phone"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(connected).alias("answered"),
            F.min("called_at").alias("first_call"),
            F.max("called_at").alias("last_call"),
            F.sum(F.when(connected, F.col("talk_seconds").cast("bigint"))).alias("talk_seconds_total"),
        )
    )


def add_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Totals of the calls behind ``a`` and ``b`` together."""
    return (
        a.unionByName(b)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("answered").alias("answered"),
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.sum("talk_seconds_total").alias("talk_seconds_total"),
        )
    )


def start_pair_totals(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Publish the updated totals of every batch's pairs to the changelog at ``output_dir``."""

    def publish(batch: DataFrame, epoch: int) -> None:
        part = materialize(pair_totals(batch), "pair_totals")
        earlier = earlier_rows(part, epoch, output_dir, PAIR_KEYS)
        write_epoch(part if earlier is None else add_totals(part, earlier), epoch, output_dir, PAIR_KEYS)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint_dir, available_now)


def read_pair_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    log = read_log(spark, output_dir)
    latest = latest_by_key(log, PAIR_KEYS)
    return latest.select(
        *PAIR_KEYS,
        "attempts",
        "answered",
        "first_call",
        "last_call",
        F.coalesce(F.col("talk_seconds_total"), F.lit(0)).cast("bigint").alias("talk_seconds_total"),
    )


# -- attempts per clock hour -------------------------------------------------


def hourly_counts_update(stream: DataFrame) -> DataFrame:
    connected = F.coalesce(F.col("connected"), F.lit(False))
    timed = stream.where(F.col("called_at").isNotNull())
    return timed.groupBy(F.window("called_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(connected).alias("answered")
    )


def start_hourly_counts(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    builder = hourly_counts_update(stream).writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: write_epoch(batch, epoch, output_dir, ["window_start"])
    )
    return _run(builder, checkpoint_dir, available_now)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return latest_by_key(read_log(spark, output_dir), ["window_start"]).select("window_start", "attempts", "answered")


# -- fatigue alerts ------------------------------------------------------------

DAY_MICROS = 86_400_000_000


def first_full_window(times: np.ndarray, threshold: int, span: int) -> tuple[int, int] | None:
    """Earliest of the sorted ``times`` with at least ``threshold`` of them in the ``span`` up to it, and how many."""
    upto = np.searchsorted(times, times, "right")
    inside = upto - np.searchsorted(times, times - span, "left")
    full = np.flatnonzero(inside >= threshold)
    return (int(times[full[0]]), int(inside[full[0]])) if len(full) else None


def attempt_times(calls: DataFrame) -> DataFrame:
    """The instants of every pair's attempts, in microseconds."""
    timed = calls.where(F.col("client_id").isNotNull() & F.col("called_at").isNotNull())
    micros = clock_micros(F.col("called_at"))
    return timed.groupBy("client_id", rtrim_spaces("phone").alias("phone")).agg(F.collect_list(micros).alias("times"))


def judge_fatigue(attempts: DataFrame, threshold: int = 6, window_days: int = 30) -> DataFrame:
    """Every pair's alert, null without one, and the attempts that can still matter to it.

    Those are the attempts up to the alert: a later one can neither move the alert
    earlier nor change its count.  Before an alert fewer than ``threshold`` attempts fit in
    any window, so what is kept of a pair does not grow with its volume.  Late
    attempts of any age still count.
    """
    span = window_days * DAY_MICROS

    @F.pandas_udf("times array<bigint>, alert_micros bigint, attempts_in_window bigint")
    def judged(pairs: pd.Series) -> pd.DataFrame:
        rows = []
        for times in pairs:
            found = None
            if len(times) >= threshold:
                times = np.sort(times)
                found = first_full_window(times, threshold, span)
            rows.append((times[times <= found[0]], *found) if found else (times, None, None))
        found = pd.DataFrame(rows, columns=["times", "alert_micros", "attempts_in_window"])
        return found.astype({"alert_micros": "Int64", "attempts_in_window": "Int64"})

    return attempts.select(*PAIR_KEYS, judged("times").alias("j")).select(*PAIR_KEYS, "j.*")


def start_fatigue_alerts(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    threshold: int = 6,
    window_days: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the alerts of every batch's pairs to the changelog at ``output_dir``."""

    def publish(batch: DataFrame, epoch: int) -> None:
        attempts = materialize(attempt_times(batch), "attempt_times")
        earlier = earlier_rows(attempts, epoch, output_dir, PAIR_KEYS)
        if earlier is not None:
            both = attempts.unionByName(earlier.select(attempts.columns))
            attempts = both.groupBy(*PAIR_KEYS).agg(F.flatten(F.collect_list("times")).alias("times"))
        write_epoch(judge_fatigue(attempts, threshold, window_days), epoch, output_dir, PAIR_KEYS)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint_dir, available_now)


def read_fatigue_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    log = read_log(spark, output_dir)
    if log is None:
        return spark.createDataFrame([], "client_id bigint, phone string, alert_at timestamp_ntz, attempts_in_window bigint")
    latest = latest_by_key(log.drop("times"), PAIR_KEYS).where(F.col("alert_micros").isNotNull())
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    alert_at = F.timestamp_add("MICROSECOND", F.col("alert_micros"), start)
    return latest.select(*PAIR_KEYS, alert_at.alias("alert_at"), "attempts_in_window")
