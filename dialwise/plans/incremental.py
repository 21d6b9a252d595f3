"""Pair metrics kept current batch by batch instead of recomputed from all history.

State: one row per (client, phone, clock hour, whether the call fell exactly
on the hour, process type) with mergeable partial aggregates - counts, first
and last call, talk sums and the sets of campaigns and mailings.  Merging two
states is a union followed by a grouping, so late-filed calls simply land in
their own hour.  Reading the metrics at an instant selects hours (and the on-the-hour
calls of the boundary hour) and rolls them up; the few hours that a bound cuts in
two are read from the call log, so the result is exactly that of the raw calls.  Right-party counts
are derived at read time from the current outcome configuration.

The state is laid out by the day of its hour.  A batch merges and rewrites
only the days its calls fall on (the current day plus the days of late-filed
calls); every other day keeps its folder, so a batch costs its own volume and
those days, not the whole history.  Each applied batch is committed as a new
version named by the highest call_id it covers, so re-applying a batch is a
no-op and a stopped run resumes from the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig, as_text
from dialwise.functions.columns import midnights_between, ntz, ratio_or_zero, rtrim_spaces, window_start
from dialwise.operators.scope import right_party_types
from dialwise.sources.schemas import CALLS_SCHEMA
from dialwise.sources.sinks import DAY, current_days, day_key, publish_days, read_days
from dialwise.sources.workspace import materialize

STATE_KEY = ["client_id", "phone", "hour_start", "on_the_hour", "outcome_id"]


def partial_state(calls: DataFrame) -> DataFrame:
    """Mergeable partial aggregates of calls with a known client."""
    hour = F.window("called_at", "1 hour").start
    connected = F.coalesce(F.col("connected"), F.lit(False))
    talk = F.when(connected, F.col("talk_seconds"))
    return (
        calls.where(F.col("client_id").isNotNull() & F.col("called_at").isNotNull())
        .withColumn("phone", rtrim_spaces("phone"))
        .withColumn("hour_start", hour)
        .withColumn("on_the_hour", F.col("called_at") == F.col("hour_start"))
        .groupBy(*STATE_KEY)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(connected).alias("answered"),
            F.min("called_at").alias("first_call"),
            F.max("called_at").alias("last_call"),
            F.sum(talk.cast("bigint")).alias("talk_sum"),
            F.count(talk).alias("talk_n"),
            F.collect_set("campaign_id").alias("campaigns"),
            F.collect_set("mailing_id").alias("mailings"),
        )
    )


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial states (an associative, commutative merge)."""
    return _merged(a.unionByName(b), STATE_KEY)


def _by_day(state: DataFrame) -> DataFrame:
    """``state`` with its day, laid out so that a task holds a run of days or a part of a busy one.

    Each day then gets few files, however many tasks write.
    """
    return state.withColumn(DAY, day_key("hour_start")).repartitionByRange(DAY, "client_id", "phone")


def _merged(states: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key`` from the rows of several partial states."""
    return (
        states.groupBy(*key)
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("answered").alias("answered"),
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.sum("talk_sum").alias("talk_sum"),
            F.sum("talk_n").alias("talk_n"),
            F.array_distinct(F.flatten(F.collect_list("campaigns"))).alias("campaigns"),
            F.array_distinct(F.flatten(F.collect_list("mailings"))).alias("mailings"),
        )
    )


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(root, "_commits"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def applied_upto(spark: SparkSession, root: str) -> tuple[int | None, str | None]:
    """Highest call_id already applied and the folder of that state version."""
    log = _commits(spark, root)
    if log is None:
        return None, None
    row = log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    if row is None:
        return None, None
    return int(row["version"].split("-")[1]), os.path.join(root, row["version"])


def state_schema(spark: SparkSession):
    """Schema of the partial state (derived from the plan, no data read)."""
    return partial_state(spark.createDataFrame([], CALLS_SCHEMA)).schema


def apply_batch(calls: DataFrame, root: str, upto_call_id: int) -> bool:
    """Apply calls with last applied < call_id <= upto_call_id; False if already applied."""
    spark = calls.sparkSession
    done, _ = applied_upto(spark, root)
    if done is not None and upto_call_id <= done:
        return False
    batch = calls.where(F.col("call_id") <= F.lit(upto_call_id))
    if done is not None:
        batch = batch.where(F.col("call_id") > F.lit(done))
    part = materialize(partial_state(batch), "state_batch")
    # At most one row per day of history.
    days = sorted(r[DAY] for r in part.select(day_key("hour_start").alias(DAY)).distinct().collect())
    manifest = current_days(spark, root)
    if manifest:
        # Equal keys share their day, client and phone, so the layout serves the grouping too.
        stored = read_days(spark, root, manifest, state_schema(spark), days)
        laid_out = _merged(_by_day(stored.unionByName(part)), [DAY, *STATE_KEY])
    else:
        laid_out = _by_day(part)
    publish_days(laid_out, root, f"upto-{upto_call_id:020d}", manifest, days)
    return True


def read_state(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    """The applied state, optionally only the days in [first_day, last_day]."""
    manifest = current_days(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no applied batch under {root}")
    lo = "" if first_day is None else dt.date.fromisoformat(str(first_day)[:10]).isoformat()
    hi = "~" if last_day is None else dt.date.fromisoformat(str(last_day)[:10]).isoformat()
    days = [d for d in manifest if lo <= d <= hi]
    return read_days(spark, root, manifest, state_schema(spark), days)


def _cut_hours(instants: Iterable[str]) -> list[dt.datetime]:
    """The clock hours that one of ``instants`` falls inside of."""
    times = [dt.datetime.fromisoformat(i) for i in instants]
    hours = {t.replace(minute=0, second=0, microsecond=0) for t in times}
    return sorted(hours - set(times))


def metrics_at(
    state: DataFrame,
    outcome_flags: DataFrame,
    as_of,
    since=None,
    cfg: ScoreConfig = DEFAULT_CONFIG,
    calls: DataFrame | None = None,
) -> DataFrame:
    """The thirteen pair metrics at ``as_of`` over calls since ``since``, from the state.

    The state knows whole hours.  Hours that ``as_of``, ``since`` or the start of the
    trailing window cut in two (three at most) are read from ``calls``, the applied call log.
    """
    since = cfg.since if since is None else since
    now, start = ntz(as_of), ntz(since)
    opened = window_start(now, cfg.window_days)
    opened_at = dt.datetime.fromisoformat(as_text(as_of)) - dt.timedelta(days=cfg.window_days)
    cut = _cut_hours([as_text(as_of), as_text(since), str(opened_at)])
    if cut and calls is None:
        raise ValueError(f"{as_of} and {since} cut hours in two; pass the call log to read those from")
    hour = F.col("hour_start")
    in_scope = (hour >= start) & ((hour < now) | ((hour == now) & F.col("on_the_hour")))
    whole = ~hour.isin([ntz(h) for h in cut]) if cut else F.lit(True)
    state = state.where(in_scope & whole).withColumn("recent", hour >= opened)
    for h in cut:
        t = F.col("called_at")
        inside = calls.where((t >= ntz(h)) & (t < ntz(h + dt.timedelta(hours=1))) & (t >= start) & (t <= now))
        for recent, side in ((True, t >= opened), (False, t < opened)):
            state = state.unionByName(partial_state(inside.where(side)).withColumn("recent", F.lit(recent)))
    recent = F.col("recent")
    flagged = F.broadcast(right_party_types(outcome_flags, cfg).withColumn("_rp", F.lit(True)))
    rows = state.join(flagged, "outcome_id", "left")
    agg = rows.groupBy("client_id", "phone").agg(
        F.sum("attempts").alias("phone_attempts"),
        F.sum("answered").alias("phone_answered"),
        F.sum(F.when(F.col("_rp"), F.col("answered")).otherwise(0)).alias("phone_right_party"),
        F.min("first_call").alias("phone_first_call"),
        F.max("last_call").alias("phone_last_call"),
        F.sum(F.when(recent, F.col("attempts")).otherwise(0)).alias("phone_recent_attempts"),
        F.sum(F.when(recent, F.col("answered")).otherwise(0)).alias("phone_recent_answered"),
        F.size(F.array_distinct(F.flatten(F.collect_list("campaigns")))).cast("bigint").alias("phone_campaigns"),
        F.size(F.array_distinct(F.flatten(F.collect_list("mailings")))).cast("bigint").alias("phone_mailings"),
        F.sum("talk_sum").alias("_talk_sum"),
        F.sum("talk_n").alias("_talk_n"),
    )
    return agg.select(
        "client_id",
        "phone",
        F.col("phone_attempts").cast("bigint").alias("phone_attempts"),
        F.col("phone_answered").cast("bigint").alias("phone_answered"),
        F.col("phone_right_party").cast("bigint").alias("phone_right_party"),
        ratio_or_zero(F.col("phone_answered"), F.col("phone_attempts")).alias("phone_answer_rate"),
        ratio_or_zero(F.col("phone_right_party"), F.col("phone_answered")).alias("phone_right_party_rate"),
        "phone_first_call",
        "phone_last_call",
        midnights_between(now, F.col("phone_last_call")).cast("int").alias("phone_days_idle"),
        F.col("phone_recent_attempts").cast("bigint").alias("phone_recent_attempts"),
        F.col("phone_recent_answered").cast("bigint").alias("phone_recent_answered"),
        "phone_campaigns",
        "phone_mailings",
        F.coalesce(F.expr("_talk_sum div nullif(_talk_n, 0)"), F.lit(0)).cast("bigint").alias("phone_avg_talk_seconds"),
    )
