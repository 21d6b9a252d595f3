"""The manual's KPIs replayed at several past instants in one pass.

All instants are scored together (``score_instants``: calls aggregated once
into partials that know which instants see them, everything keyed by
instant).  Later calls are aggregated the same way, per pair and run of
instants whose horizon holds them, then per (instant, client, phone) before
any join, and every KPI is a grouping by instant.  Each row equals what the
single-instant KPIs give at that instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialwise.config import DEFAULT_CONFIG, ScoreConfig, as_text
from dialwise.functions.columns import ntz, rtrim_spaces
from dialwise.operators.scope import label_calls
from dialwise.plans.publishing import score_instants


def _instant_range(stamps, lower_days: int, upper_days: int) -> tuple[Column, Column]:
    """1-based first and last instant t with t - lower < called_at <= t + upper.

    ``stamps`` are ascending, so the instants a call falls near form one
    contiguous run; an empty run has first > last.
    """
    c = F.col("called_at")
    instants = F.array(*stamps)
    too_early = F.size(F.filter(instants, lambda t: F.timestamp_add("DAY", F.lit(upper_days), t) < c))
    reached = F.size(F.filter(instants, lambda t: F.timestamp_add("DAY", F.lit(-lower_days), t) < c))
    return too_early + F.lit(1), reached


def _to_instants(partials: DataFrame, stamps) -> DataFrame:
    """Each partial row once per instant of its run, with that instant as ``as_of``."""
    return partials.withColumn("_i", F.explode(F.sequence(F.col("_from"), F.col("_to")))).withColumn(
        "as_of", F.element_at(F.array(*stamps), F.col("_i"))
    )


def kpi_backtest(
    calls: DataFrame,
    outcome_flags: DataFrame,
    clients: DataFrame,
    instants,
    horizon_days: int = 30,
    cfg: ScoreConfig = DEFAULT_CONFIG,
) -> DataFrame:
    spark = calls.sparkSession
    stamps = [ntz(t) for t in sorted({as_text(t) for t in instants})]
    scores = score_instants(calls, outcome_flags, clients, instants, cfg).select(
        "as_of", "client_id", "phone", "phone_rank", "grade"
    )
    # Later calls of known clients, aggregated per pair and run of instants
    # they follow (no call is copied per instant), then per instant.
    # Plain bounds around all instants, which the scan can prune by.
    near = calls.where(
        (F.col("called_at") >= F.timestamp_add("DAY", F.lit(-horizon_days), stamps[0]))
        & (F.col("called_at") <= F.timestamp_add("DAY", F.lit(horizon_days), stamps[-1]))
    )
    later = near.where(F.col("client_id").isNotNull()).withColumn("phone", rtrim_spaces("phone"))
    first, last = _instant_range(stamps, 0, horizon_days)
    connected = F.coalesce(F.col("connected"), F.lit(False))
    later_runs = (
        label_calls(later, outcome_flags, cfg)
        .withColumn("_from", first)
        .withColumn("_to", last)
        .where(F.col("_from") <= F.col("_to"))
        .groupBy("client_id", "phone", "_from", "_to")
        .agg(
            F.count(F.lit(1)).alias("_attempts"),
            F.count_if(connected).alias("_hits"),
            F.count_if(F.col("is_right_party")).alias("_right_party"),
        )
    )
    outcomes = _to_instants(later_runs, stamps).groupBy("as_of", "client_id", "phone").agg(
        F.sum("_attempts").alias("later_attempts"),
        F.sum("_hits").alias("later_hits"),
        F.sum("_right_party").alias("later_right_party"),
    )
    o = outcomes.select(
        F.col("as_of").alias("_o_as_of"), F.col("client_id").alias("_o_client"), F.col("phone").alias("_o_phone"),
        "later_attempts", "later_hits", "later_right_party",
    )
    same_pair = (
        (F.col("as_of") == F.col("_o_as_of"))
        & (F.col("client_id") == F.col("_o_client"))
        & F.col("phone").eqNullSafe(F.col("_o_phone"))
    )
    matched = scores.join(o, same_pair, "inner")
    per_grade = matched.groupBy("as_of", "grade").agg(
        (F.sum("later_hits") / F.sum("later_attempts")).alias("hit_rate")
    )
    lift = per_grade.groupBy("as_of").agg(
        F.max(F.when(F.col("grade") == "A", F.col("hit_rate"))).alias("hit_rate_a"),
        F.max(F.when(F.col("grade") == "E", F.col("hit_rate"))).alias("hit_rate_e"),
    ).withColumn("lift", F.when(F.col("hit_rate_e") != 0, F.col("hit_rate_a") / F.col("hit_rate_e")))
    # Attempts in the periods before and after each instant, every row counted.
    first, last = _instant_range(stamps, horizon_days, horizon_days)
    # Instants strictly before the call: the call is after instant i when i <= _past.
    past = F.size(F.filter(F.array(*stamps), lambda t: t < F.col("called_at")))
    around = (
        near.withColumn("_from", first)
        .withColumn("_to", last)
        .withColumn("_past", past)
        .where(F.col("_from") <= F.col("_to"))
        .groupBy("_from", "_to", "_past")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    after = F.col("_i") <= F.col("_past")
    ratio = (
        _to_instants(around, stamps)
        .groupBy("as_of")
        .agg(
            F.sum(F.when(~after, F.col("_n")).otherwise(F.lit(0))).alias("_before"),
            F.sum(F.when(after, F.col("_n")).otherwise(F.lit(0))).alias("_after"),
        )
        .select("as_of", F.when(F.col("_before") > 0, F.col("_after") / F.col("_before")).alias("attempt_ratio"))
    )
    # Right-party contacts of scored clients and the share on the rank-1 phone.
    best = scores.where(F.col("phone_rank") == 1).select(
        F.col("as_of").alias("_b_as_of"), F.col("client_id").alias("_b_client"), F.col("phone").alias("_best_phone")
    )
    contacts = outcomes.where(F.col("later_right_party") > 0).join(
        best, (F.col("as_of") == F.col("_b_as_of")) & (F.col("client_id") == F.col("_b_client")), "inner"
    )
    accuracy = contacts.groupBy("as_of").agg(
        (
            F.sum(F.when(F.col("phone").eqNullSafe(F.col("_best_phone")), F.col("later_right_party")).otherwise(0))
            / F.sum("later_right_party")
        ).alias("best_phone_accuracy")
    )
    counts = scores.groupBy("as_of").agg(F.count(F.lit(1)).alias("scored_pairs"))
    base = spark.createDataFrame([(t,) for t in sorted({as_text(t) for t in instants})], "as_of string").select(
        F.col("as_of").cast("timestamp_ntz").alias("as_of")
    )
    out = base
    for part in (counts, lift, ratio, accuracy):
        out = out.join(part, "as_of", "left")
    return out.select(
        "as_of",
        F.coalesce(F.col("scored_pairs"), F.lit(0)).cast("bigint").alias("scored_pairs"),
        "hit_rate_a",
        "hit_rate_e",
        "lift",
        "attempt_ratio",
        "best_phone_accuracy",
    )
