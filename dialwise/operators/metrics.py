"""Behaviour metrics per (client, phone) pair and per client."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig
from dialwise.functions.columns import midnights_between, ntz, ratio_or_zero, window_start
from dialwise.sources.workspace import materialize

PAIR_KEY = ["client_id", "phone"]

PHONE_METRIC_COLUMNS = [
    "phone_attempts",
    "phone_answered",
    "phone_right_party",
    "phone_answer_rate",
    "phone_right_party_rate",
    "phone_first_call",
    "phone_last_call",
    "phone_days_idle",
    "phone_recent_attempts",
    "phone_recent_answered",
    "phone_campaigns",
    "phone_mailings",
    "phone_avg_talk_seconds",
]

CLIENT_METRIC_COLUMNS = [
    "client_attempts",
    "client_answered",
    "client_right_party",
    "client_answer_rate",
    "client_days_idle",
    "client_recent_attempts",
    "client_recent_answered",
    "client_phones",
]


# Column holding the scoring instant when several instants are scored at once.
AS_OF_KEY = "as_of"


def phone_metrics(labelled: DataFrame, as_of, cfg: ScoreConfig = DEFAULT_CONFIG, keys=()) -> DataFrame:
    """Thirteen metrics per (client, phone) over labelled, scoped calls.

    One hash aggregate with a map-side partial step.  Grouping on the pair
    (not the client) spreads a placeholder client with very many numbers over
    many tasks.  Distinct campaign and mailing counts use ``collect_set``,
    whose per-pair sets are small, instead of two distinct aggregates that
    would expand every row three times.

    ``keys`` are extra leading grouping columns; with ``("as_of",)`` each row
    carries its own scoring instant and ``as_of`` is ignored, which scores
    several instants in one job.
    """
    now = F.col(AS_OF_KEY) if AS_OF_KEY in keys else ntz(as_of)
    recent = F.col("called_at") >= window_start(now, cfg.window_days)
    connected = F.coalesce(F.col("connected"), F.lit(False))
    talk = F.when(connected, F.col("talk_seconds"))
    agg = labelled.groupBy(*keys, *PAIR_KEY).agg(
        F.count(F.lit(1)).alias("phone_attempts"),
        F.count_if(connected).alias("phone_answered"),
        F.count_if(F.col("is_right_party")).alias("phone_right_party"),
        F.min("called_at").alias("phone_first_call"),
        F.max("called_at").alias("phone_last_call"),
        F.count_if(recent).alias("phone_recent_attempts"),
        F.count_if(connected & recent).alias("phone_recent_answered"),
        F.size(F.collect_set("campaign_id")).cast("bigint").alias("phone_campaigns"),
        F.size(F.collect_set("mailing_id")).cast("bigint").alias("phone_mailings"),
        F.sum(talk.cast("bigint")).alias("_talk_sum"),
        F.count(talk).alias("_talk_n"),
    )
    return _pair_metric_columns(agg, now, keys)


def phone_metrics_at(labelled: DataFrame, stamps: Sequence[Column], cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """``phone_metrics`` at several instants in one job, keyed by ``as_of``.

    ``labelled`` holds the calls up to the last instant.  A call's bucket
    says which instants see it (those at or after it: the i-th instant sees
    it when fewer than i instants precede it) and for which it is recent
    (those whose trailing window starts at or before it).  Calls are
    aggregated once per (pair, bucket) into mergeable partials - counts,
    first and last call, talk sums and small sets of campaigns and mailings -
    and only these partials, far fewer than the calls, are expanded to the
    instants that see them and merged per (instant, pair).  No call row is
    copied per instant.
    """
    k = len(stamps)
    instants = F.array(*stamps)
    starts = F.array(*[window_start(t, cfg.window_days) for t in stamps])
    called = F.col("called_at")
    connected = F.coalesce(F.col("connected"), F.lit(False))
    talk = F.when(connected, F.col("talk_seconds"))
    partials = (
        labelled.withColumn("_before", F.size(F.filter(instants, lambda t: t < called)))
        .withColumn("_recent_upto", F.size(F.filter(starts, lambda w: w <= called)))
        .where(F.col("_before") < F.lit(k))
        .groupBy(*PAIR_KEY, "_before", "_recent_upto")
        .agg(
            F.count(F.lit(1)).alias("_attempts"),
            F.count_if(connected).alias("_answered"),
            F.count_if(F.col("is_right_party")).alias("_right_party"),
            F.min("called_at").alias("_first"),
            F.max("called_at").alias("_last"),
            F.sum(talk.cast("bigint")).alias("_talk_sum"),
            F.count(talk).alias("_talk_n"),
            F.collect_set("campaign_id").alias("_campaigns"),
            F.collect_set("mailing_id").alias("_mailings"),
        )
    )
    # A pair's partials meet before they are expanded, so the grouping per instant shuffles nothing.
    met = partials.repartition(*PAIR_KEY)
    seen = met.withColumn("_i", F.explode(F.sequence(F.col("_before") + F.lit(1), F.lit(k))))
    recent = F.col("_i") <= F.col("_recent_upto")
    agg = (
        seen.withColumn(AS_OF_KEY, F.element_at(instants, F.col("_i")))
        .groupBy(AS_OF_KEY, *PAIR_KEY)
        .agg(
            F.sum("_attempts").alias("phone_attempts"),
            F.sum("_answered").alias("phone_answered"),
            F.sum("_right_party").alias("phone_right_party"),
            F.min("_first").alias("phone_first_call"),
            F.max("_last").alias("phone_last_call"),
            F.sum(F.when(recent, F.col("_attempts")).otherwise(F.lit(0))).alias("phone_recent_attempts"),
            F.sum(F.when(recent, F.col("_answered")).otherwise(F.lit(0))).alias("phone_recent_answered"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_campaigns")))).cast("bigint").alias("phone_campaigns"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_mailings")))).cast("bigint").alias("phone_mailings"),
            F.sum("_talk_sum").alias("_talk_sum"),
            F.sum("_talk_n").alias("_talk_n"),
        )
    )
    return _pair_metric_columns(agg, F.col(AS_OF_KEY), (AS_OF_KEY,))


def _pair_metric_columns(agg: DataFrame, now: Column, keys) -> DataFrame:
    """The thirteen pair metrics in their order and types, from the aggregates."""
    return agg.select(
        *keys,
        *PAIR_KEY,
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
        # Mean of an integer column truncated toward zero, 0 when nothing was answered.
        F.coalesce(F.expr("_talk_sum div nullif(_talk_n, 0)"), F.lit(0)).cast("bigint").alias(
            "phone_avg_talk_seconds"
        ),
    )


def client_metrics(pairs: DataFrame, keys=()) -> DataFrame:
    """Roll pair metrics up to one row per client (ratio of sums, freshest activity)."""
    agg = pairs.groupBy(*keys, "client_id").agg(
        F.sum("phone_attempts").alias("client_attempts"),
        F.sum("phone_answered").alias("client_answered"),
        F.sum("phone_right_party").alias("client_right_party"),
        F.min("phone_days_idle").alias("client_days_idle"),
        F.sum("phone_recent_attempts").alias("client_recent_attempts"),
        F.sum("phone_recent_answered").alias("client_recent_answered"),
        F.count(F.lit(1)).alias("client_phones"),
    )
    return agg.select(
        *keys,
        "client_id",
        "client_attempts",
        "client_answered",
        "client_right_party",
        ratio_or_zero(F.col("client_answered"), F.col("client_attempts")).alias("client_answer_rate"),
        F.col("client_days_idle").cast("int").alias("client_days_idle"),
        "client_recent_attempts",
        "client_recent_answered",
        "client_phones",
    )


def with_client_metrics(pairs: DataFrame, keys=(), cfg: ScoreConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach each client's metrics to all of its pairs.

    The client roll-up is a partial-then-final aggregate, written once.
    Clients with more than ``cfg.hot_group_rows`` pairs, such as a placeholder
    client, are few (at most all pairs divided by that number): their rows are
    broadcast to their pairs, which stay where they are.  All other pairs meet
    their client in a join on client_id.
    """
    on = [*keys, "client_id"]
    clients = materialize(client_metrics(pairs, keys), "client_metrics")
    is_hot = F.col("client_phones") > F.lit(cfg.hot_group_rows)
    hot = clients.where(is_hot)
    if hot.isEmpty():
        return pairs.join(clients, on, "inner")
    ordinary = pairs.join(F.broadcast(hot.select(on)), on, "left_anti").join(clients.where(~is_hot), on, "inner")
    return ordinary.unionByName(pairs.join(F.broadcast(hot), on, "inner"))
